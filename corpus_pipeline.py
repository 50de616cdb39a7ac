"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as written, and returns the columns of
``documents``; the last returns packed pieces with their token ids and language. Rows that repeat a ``doc_id``
stay or go together, and documents without an id are never taken for copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews import storage
from changeviews.llm import jaccard_join, language_id, line_dedup, packing, phrase_index

CLEAR = 0.1  # score from which a text's language counts more than its label


def without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The documents whose ``doc_id`` isn't in ``ids``."""
    gone = storage.write_table(ids.select("doc_id").distinct(), storage.run_folder(docs.sparkSession, name))
    return docs.join(line_dedup.small(gone), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and name the language of the others.

    A label gives way where the text clearly speaks another language. Where no document has a label to
    learn from, ``lang`` stays null.
    """
    guess = language_id.identify(language_id.train(docs), spark)
    found = docs.where(F.col("text").rlike(r"\p{L}")).withColumn("_guess", guess("text"))
    read = F.nullif("_guess.lang", F.lit(language_id.UNKNOWN))
    return found.withColumn("lang", F.when(F.col("_guess.score") >= CLEAR, read).otherwise(F.coalesce("lang", read))).drop("_guess")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated lines, and the documents of which nothing else is left."""
    found = line_dedup.without_repeated_lines(docs)
    left = found.where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four in five of their five-word shingles keep the one with the smallest id."""
    found = jaccard_join.similar(docs, k=5, percent=80)
    return without(docs, found.where("doc_id != component_id"), "copies")


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = phrase_index.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, found.where("contaminated"), "contaminated")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into sequences of tokens, each in one language, so that training can weigh languages."""
    return packing.packed(docs, packing.tokenizer_path(), by="lang")


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("copies", one_of_each),
    ("benchmark", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again before the next."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), storage.run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = storage.write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs

"""Token counts of whole texts, without their ids.

A batch of texts is cut at places where the tokenizer's splitting rule always starts anew, so that
a long text is never encoded in one piece. Each distinct stretch is encoded once, in batches of
about equal bytes, and only its number of tokens is kept and leaves the Arrow function.

Defined results: a null or empty text has 0 tokens and 0 bytes; the strings of special tokens count
as the tokenizer takes them by default, as one token; repeated rows are counted each for itself;
an empty table gives no rows; extra columns stay, whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews.llm import texts as tx
from changeviews.llm.tokens import cuts

TOKEN_LIMIT = 1024
SLICE_BYTES = 4 << 20  # of text cut at once
BATCH_BYTES = 256 << 10  # of stretches encoded at once
KEEP = 1_000_000  # stretches whose counts a task remembers


def balanced(sizes: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Consecutive runs of about ``limit`` bytes each; a longer one stands alone."""
    group = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    edges = np.flatnonzero(np.diff(group)) + 1
    for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(sizes)]):
        yield slice(start, stop)


class Counter:
    """Counts the tokens of Arrow arrays of text with a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task on each core
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, stretches: list[bytes]) -> None:
        for part in balanced(np.fromiter(map(len, stretches), np.int64, len(stretches))):
            coded = self.tokenizer.encode_batch_fast([x.decode() for x in stretches[part]], add_special_tokens=False)
            self.known.update(zip(stretches[part], map(len, coded)))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        data, text_starts = tx.joined(texts)
        if not len(data):
            return np.zeros(len(texts), np.int64)
        begins = cuts(data, text_starts)
        codes, distinct = tx.stretches(data, begins)
        names = distinct.to_pylist()
        if new := [x for x in names if x not in self.known]:
            self.learn(new)
        each = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))
        if len(self.known) > KEEP:
            self.known.clear()
        before = np.concatenate([[0], np.cumsum(each[codes])])
        return np.diff(before[np.searchsorted(begins, text_starts)])


def token_count(text: str | Column, tokenizer: str) -> Column:
    """The number of tokens of a text column; ``tokenizer`` is a file that every executor has."""

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(tokenizer)
        for column in columns:
            batch = pa.RecordBatch.from_arrays([column], names=["text"])
            counts = [counter(part.column("text")) for part in tx.slices([batch], "text", SLICE_BYTES)]
            yield pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64))

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` in place of columns so named."""
    return docs.withColumn("n_tokens", token_count("text", tokenizer)).withColumns({
        "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), "over_limit": F.col("n_tokens") > limit})


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")

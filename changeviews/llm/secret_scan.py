"""Finding credentials in text.

Three patterns find values assigned to telling names, access keys and long hexadecimal strings.
Further strings are judged by two character models, one of random strings and one of ordinary
identifiers: a long run of letters and digits counts as a secret if the first explains it much
better. The random samples are made by hashing numbers; the ordinary ones are runs that stand in two
documents or more of a bounded sample, as a secret seldom does, without what the patterns find.

Positions count characters, the end excluded. Defined results: a null text is empty; rows are
scanned each for itself, and extra columns stay.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews.llm.char_models import Alphabet

#: Kind, pattern, the group whose length counts, and its least length; by place in results.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
RUN = r"[A-Za-z0-9+/_=-]{20,}"
SAMPLE_DOCUMENTS = 1000
SAMPLE_STRINGS = 5000
LEAST_RATIO = 12.0  # log-likelihood ratio of a secret

STRINGS = Alphabet((*string.ascii_letters, *string.digits, "/+", "_-="), order=1)


def searchable(pattern: str, group: int, least: int) -> str:
    """Where the whole match counts, a run that is too short can be left out by the pattern itself."""
    return pattern if group else pattern[:-1] + f"{{{least - 4 * pattern.startswith('AKIA')},}}"


def spans(matches: Column, pieces: Column, sizes: Column, least: int) -> Column:
    """Start and end of each match, from the lengths of the matches and of the text between them."""
    steps = F.zip_with(F.slice(pieces, 1, F.size(matches)), F.arrays_zip(matches.alias("m"), sizes.alias("n")),
                       lambda p, m: F.struct(F.length(p).alias("gap"), F.length(m["m"]).alias("length"), (m["n"] >= least).alias("counts")))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(
        steps, F.struct(F.lit(0).alias("end"), empty.alias("found")),
        lambda a, s: F.struct(
            (a["end"] + s.gap + s["length"]).alias("end"),
            F.when(s.counts, F.concat(a.found, F.array(F.struct((a["end"] + s.gap).alias("start"), (a["end"] + s.gap + s["length"]).alias("end")))))
            .otherwise(a.found).alias("found")),
        lambda a: a.found)


def with_spans(docs: DataFrame, name: str, pattern: str, group: int, least: int) -> DataFrame:
    """Add the spans of a pattern. Only texts with a match are searched again for their places."""
    text, matches = F.col("_text"), F.col("_matches")
    found = docs.withColumn("_matches", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    some = F.size(matches) > 0
    found = found.withColumns({
        "_pieces": F.when(some, F.split(text, pattern, -1)),
        "_sizes": F.when(some, F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches, F.length))})
    none = F.array().cast("array<struct<start:int,end:int>>")
    return found.withColumn(name, F.coalesce(spans(matches, F.col("_pieces"), F.col("_sizes"), least), none)).drop("_matches", "_pieces", "_sizes")


def random_ratios(docs: DataFrame) -> Column:
    """Log ratios of random strings against ordinary runs of letters and digits."""
    spark = docs.sparkSession
    every = max(docs.count() // SAMPLE_DOCUMENTS, 1)
    plain = F.col("text")
    for _, pattern, group, least in PATTERNS:
        plain = F.regexp_replace(plain, searchable(pattern, group, least), " ")
    ordinary = docs.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).select(
        F.explode(F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[A-Za-z0-9+/_=-]{6,}"), F.lit(0)))).alias("text"))
    ordinary = ordinary.groupBy("text").count().where("count > 1").select("text", F.lit(False).alias("random"))
    digest = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    strings = spark.range(SAMPLE_STRINGS).select(
        F.explode(F.array(digest, F.base64(F.unhex(digest)), F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)))).alias("text"), F.lit(True).alias("random"))
    return STRINGS.log_ratios(STRINGS.gram_counts(ordinary.union(strings), "random"))


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with arrays of spans: ``assign``, ``access``, ``hex`` and ``random``."""
    ratios = random_ratios(docs)
    found = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    for name, pattern, group, least in PATTERNS:
        found = with_spans(found, name, searchable(pattern, group, least), group, least if group else 0)
    found = with_spans(found, "_runs", RUN, 0, 0)
    value = lambda s: F.substring(F.col("_text"), s.start + 1, s["end"] - s.start)
    known = F.concat(*(F.col(x[0]) for x in PATTERNS))
    apart = lambda s: ~F.exists(known, lambda b: (b.start < s["end"]) & (b["end"] > s.start))
    return found.withColumn("random", F.filter("_runs", lambda s: apart(s) & (STRINGS.score(value(s), ratios) >= LEAST_RATIO))).drop("_runs", "_text")


def listed(*kinds: str) -> Column:
    """The spans as text, by start and then in the order of ``kinds``."""
    def named(i: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s.start.alias("start"), F.lit(i).alias("i"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    parts = [named(i, kind) for i, kind in enumerate(kinds)]
    return F.array_join(F.transform(F.array_sort(F.concat(*parts)), lambda s: F.concat_ws(":", s.kind, s.start, s["end"])), ",")


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each of ``documents``: counts by pattern, a digest of these and all spans."""
    found = scan(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    kinds = [x[0] for x in PATTERNS]
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds),
                        F.sha2(listed(*kinds), 256).alias("base_sha256"), listed(*kinds, "random").alias("spans"))

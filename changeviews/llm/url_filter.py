"""Deciding by its URL whether a page is wanted.

Rules name a host with all its subdomains and the beginning of a path; the longest that fits
decides. Where none fits, two character models decide: one of the URLs that rules allow, one of
those they block. The difference of their log-likelihoods for each character is compared with the
middle between the two groups' means.

Defined results: a null url, or one without ``://``, has an empty host and path and fits no
rule; an empty url is blocked. If the rules allow or block nothing, the group that is there sets the
threshold. Rows are judged each for itself, and extra columns stay.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews.llm.char_models import Alphabet

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

URL = Alphabet((*(c + c.upper() for c in string.ascii_lowercase), string.digits, "/", ".", "-_", "?&=%#"), order=2)


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the models' ``url_score``."""
    host, path = address(F.col("url"))
    named = pages.withColumns({"host": host, "path": path})
    ruled = named.withColumn("fits", fitting(F.col("host"), F.col("path"), rules))
    labelled = ruled.where(F.col("fits").isNotNull()).select(F.col("url").alias("text"), (F.col("fits.verdict") == "allow").alias("allowed"))
    ratios = URL.log_ratios(URL.gram_counts(labelled, "allowed"))
    score = lambda url: URL.score(url, ratios) / F.length(url)
    means = labelled.where("text != ''").groupBy("allowed").agg(F.avg(score(F.col("text"))).alias("mean")).collect()
    threshold = reduce(lambda a, r: a + r["mean"] / len(means), means, 0.0)
    guess = F.when(F.col("url_score") >= threshold, "allow").otherwise("block")
    return ruled.withColumn("url_score", F.when(F.length("url") > 0, score(F.col("url")))).withColumns(
        {"rule": F.col("fits.rule"), "verdict": F.coalesce("fits.verdict", guess)}).drop("fits")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every url of ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", F.round("url_score", 6).alias("url_score"))

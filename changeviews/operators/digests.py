"""Comparing two copies of the view by digests of key ranges.

Each side sums up its rows by range: how many there are, and the exclusive or of a number for each.
Only these few figures need to travel. Where they differ, the ranges are cut into narrower ones,
and rows are compared only within the narrowest ranges that differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeviews.operators.upsert import row_changes
from changeviews.storage import write_table

WIDTHS = (10_000, 100)


def row_number() -> Column:
    """60 bits of a view row's MD5. The first name's length keeps names apart that only differ in where they are split."""
    parts = ("customer_id", "order_count", "last_order_time", "expected_next_order_time", F.length("first_name"), "first_name", "last_name")
    return F.conv(F.substring(F.md5(F.concat_ws("#", *parts)), 1, 15), 16, 10).cast("long")


def range_start(width: int, key: str = "customer_id") -> Column:
    return F.col(key) - F.pmod(F.col(key), F.lit(width))


def range_digests(view: DataFrame, width: int, side: str) -> DataFrame:
    """``start``, and the side's rows and digest, for each range of ``width`` keys that has rows."""
    return view.groupBy(range_start(width).alias("start")).agg(
        F.count("*").alias(f"{side}_rows"), F.bit_xor(row_number()).alias(f"{side}_digest"))


def compare(source: DataFrame, copy: DataFrame, folder: str, widths: Sequence[int] = WIDTHS) -> tuple[DataFrame, DataFrame]:
    """The digests of both sides by range, narrower ranges only where wider ones differ; and what ``copy`` lacks.

    The latter has a row for each key to insert, update or delete in the copy, as ``upsert.row_changes`` lists them.
    ``widths`` fall, each a multiple of the next."""
    found = []
    for width in widths:
        sides = range_digests(source, width, "source").join(range_digests(copy, width, "copy"), "start", "full")
        figures = [F.coalesce(f"{side}_{x}", F.lit(0)).cast("long").alias(f"{side}_{x}") for x in ("rows", "digest") for side in ("source", "copy")]
        same = (F.col("source_rows") == F.col("copy_rows")) & (F.col("source_digest") == F.col("copy_digest"))
        level = sides.select(F.lit(width).alias("width"), "start", *figures).withColumn("equal", same)
        found.append(write_table(level, f"{folder}/digests/width={width}").withColumn("width", F.lit(width)).select(level.columns))
        differing = found[-1].where("NOT equal").select("start")
        source, copy = (x.withColumn("start", range_start(width)).join(differing, "start", "left_semi").drop("start") for x in (source, copy))
    return reduce(DataFrame.unionByName, found), write_table(row_changes(copy, source, "customer_id"), f"{folder}/differences")

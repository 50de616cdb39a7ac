"""Reconcile a maintained view against expected rows.

Expected and actual rows meet in one left join on the key (unique on both sides).
Each expected key yields at most one mismatch: the first differing column in a
fixed order, or 'not found'. Actual rows with no expected key are ignored, as a
checker that looks up known keys would ignore them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeviews.tables import VIEW_COLUMNS

NOT_FOUND = "not found"


def lookup(view: DataFrame, keys: DataFrame, key: str = "customer_id") -> DataFrame:
    """View rows whose key is among ``keys``; keys without a row give nothing."""
    return view.join(keys.select(key).distinct(), key, "left_semi")


def mismatches(
    expected: DataFrame,
    actual: DataFrame,
    key: str = "customer_id",
    columns: Sequence[str] = tuple(VIEW_COLUMNS[1:]),
) -> DataFrame:
    """One row per expected key that is missing from ``actual`` or differs in a column.

    Output: key, column (the first differing one in ``columns`` order, or
    'not found'), expected_value and actual_value as text (null where absent).
    """
    a = actual.select(key, *[F.col(c).alias(f"_act_{c}") for c in columns]).withColumn("_found", F.lit(True))
    both = expected.select(key, *columns).join(a, key, "left")
    column = F.when(F.col("_found").isNull(), F.lit(NOT_FOUND))
    exp_value = F.when(F.col("_found").isNull(), F.lit(None).cast("string"))
    act_value = F.when(F.col("_found").isNull(), F.lit(None).cast("string"))
    for c in columns:
        differs = ~F.col(c).eqNullSafe(F.col(f"_act_{c}"))
        column = column.when(differs, F.lit(c))
        exp_value = exp_value.when(differs, F.col(c).cast("string"))
        act_value = act_value.when(differs, F.col(f"_act_{c}").cast("string"))
    return both.select(
        F.col(key),
        column.alias("column"),
        exp_value.alias("expected_value"),
        act_value.alias("actual_value"),
    ).filter(F.col("column").isNotNull())


def two_sided_summary(expected: DataFrame, found: DataFrame) -> DataFrame:
    """One row: compared (expected rows), differing, not_found and unexpected (rows only in the actual table).

    ``found`` holds what ``upsert.row_changes(expected, actual, key)`` lists."""
    def count(change: str, name: str):
        return F.count_if(F.col("change") == change).alias(name)

    counts = found.agg(count("update", "differing"), count("delete", "not_found"), count("insert", "unexpected"))
    compared = F.lit(expected.count()).cast("long").alias("compared")
    return counts.select(compared, "differing", "not_found", "unexpected")


def summary(expected: DataFrame, found: DataFrame) -> DataFrame:
    """One row: compared (expected rows), mismatches, not_found and differing."""
    tagged = expected.select(F.lit(True).alias("_expected"), F.lit(None).cast("string").alias("column"))
    tagged = tagged.unionByName(found.select(F.lit(False).alias("_expected"), "column"))
    counts = tagged.agg(
        F.count_if("_expected").alias("compared"),
        F.count_if(~F.col("_expected")).alias("mismatches"),
        F.count_if(F.col("column") == F.lit(NOT_FOUND)).alias("not_found"),
    )
    return counts.select(
        F.col("compared").cast("long").alias("compared"),
        F.col("mismatches").cast("long").alias("mismatches"),
        F.col("not_found").cast("long").alias("not_found"),
        (F.col("mismatches") - F.col("not_found")).cast("long").alias("differing"),
    )


def sample(found: DataFrame, k: int = 10, seed: int = 0, key: str = "customer_id") -> DataFrame:
    """At most ``k`` mismatches, chosen by a seeded hash of the key: repeatable for
    one seed, and every row has the same chance. Runs as a distributed top-k, so
    no more than ``k`` rows per task ever reach the final merge."""
    rank = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    return found.orderBy(rank, F.col(key)).limit(k)

"""Keyed writes, lookups and reconciliation, rule by rule on small tables."""

from __future__ import annotations

import pytest

from changeviews.operators import reconcile
from changeviews.plans import shop
from changeviews.tables import VIEW_COLUMNS, VIEW_SCHEMA
from tests.conftest import assert_same_rows

VIEW = [(1, "Ann", "Lee", 3, 30, 37), (2, "", " Bo", 0, 0, 0), (3, "Cy", "Ek", 1, 10, 0)]


def view(spark, rows):
    return spark.createDataFrame(rows, VIEW_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_lookup_gives_each_wanted_row_once(spark):
    keys = spark.createDataFrame([(1,), (1,), (3,), (50,), (None,)], "customer_id long")
    assert_same_rows(rows(reconcile.lookup(view(spark, VIEW), keys)), [VIEW[0], VIEW[2]])


@pytest.mark.parametrize("at", range(1, 6))
def test_first_differing_column_is_reported_with_both_values(spark, at):
    """From column ``at`` on all differ; only that one is named."""
    actual = (1, *VIEW[0][1:at], *("x" if isinstance(v, str) else v + 1 for v in VIEW[0][at:]))
    found = reconcile.mismatches(view(spark, VIEW[:1]), view(spark, [actual]))
    assert rows(found) == [(1, VIEW_COLUMNS[at], str(VIEW[0][at]), str(actual[at]))]


def test_missing_keys_are_reported_and_extra_ones_ignored(spark):
    expected, actual = view(spark, VIEW), view(spark, [VIEW[0], (2, "", "Bo", 9, 0, 0), (77, "No", "one", 0, 0, 0)])
    found = reconcile.mismatches(expected, actual)
    assert_same_rows(rows(found), [(2, "last_name", " Bo", "Bo"), (3, "not found", None, None)])
    assert rows(reconcile.summary(expected, found)) == [(3, 2, 1, 1)]


def test_sample_is_repeatable_bounded_and_fair(spark):
    found = spark.createDataFrame([(i, "last_name", "a", "b") for i in range(200)], "customer_id long, column string, expected_value string, actual_value string")
    first = rows(reconcile.sample(found, 10, seed=1))
    assert len(set(first)) == 10 and first == rows(reconcile.sample(found.repartition(7), 10, seed=1))
    drawn = [r[0] for seed in range(30) for r in reconcile.sample(found, 10, seed).collect()]
    assert len(set(drawn)) > 120 and 80 < sum(drawn) / len(drawn) < 120
    assert len(rows(reconcile.sample(found.limit(4), 10))) == 4


def test_reconciliation_jobs_agree_with_each_other(spark, small_dir):
    found, sample = rows(shop.reconcile_rows(spark, small_dir)), rows(shop.reconcile_sample(spark, small_dir))
    compared, mismatches, not_found, differing = rows(shop.reconcile_summary(spark, small_dir))[0]
    assert mismatches == len(found) == not_found + differing and not_found == sum(r[1] == "not found" for r in found)
    assert len(sample) == min(10, len(found)) and set(sample) <= set(found) and compared == shop.reorder_view_relational(spark, small_dir).count()

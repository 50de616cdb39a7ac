"""Changes derived from two snapshots lead from the one to the other."""

from __future__ import annotations

from changeviews.operators import changes
from changeviews.plans import shop
from changeviews.tables import CUSTOMER, PREFERENCE
from tests.conftest import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_changes_between_snapshots(spark):
    schema = "id long, first_name string, last_name string"
    stored = spark.createDataFrame([(1, "Ann", "Lee"), (2, "Bo", ""), (3, "Cy", "Ek")], schema)
    fresh = spark.createDataFrame([(1, "Ann", "Lee"), (2, "Bo", " "), (4, "Di", "Oh")], schema)
    missed = changes.between_snapshots(stored, fresh, CUSTOMER)
    assert_same_rows(rows(missed.select("key", "op", "a_id", "a_last_name", "b_id")),
                     [(2, "u", 2, " ", 2), (3, "d", None, None, 3), (4, "c", 4, "Oh", None)])
    assert_same_rows(rows(changes.apply_missed(stored, missed, CUSTOMER)), rows(fresh))


def test_preferences_have_no_id(spark):
    none = spark.createDataFrame([], "customer_id long, frequency int")
    some = spark.createDataFrame([(5, 7)], "customer_id long, frequency int")
    found = changes.between_snapshots(none, some, PREFERENCE)
    assert rows(found.select("key", "op", "a_id", "a_customer_id", "a_frequency", "b_customer_id")) == [(5, "c", None, 5, 7, None)]


def test_repair_finds_deletes_of_lost_log(spark, small_dir):
    found = shop.log_gap_repair(spark, small_dir)
    assert found.select("tbl", "key").distinct().count() == found.count()
    assert {r[0] for r in found.select("op").distinct().collect()} == {"c", "u", "d"}

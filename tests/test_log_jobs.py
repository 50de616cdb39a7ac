"""Lost changes, erased names and forecasts, each against a replay or a rule over the same tables."""

from __future__ import annotations

import json
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from changeviews.operators import erase
from changeviews.plans import shop
from changeviews.sources.feed import read_feed, read_table
from changeviews.tables import CUSTOMER, ORDER, PREFERENCE, TABLES
from tests.conftest import assert_same_rows

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])
LIMITS = {"long": 2**63, "int": 2**31}


def row_of(text, table):
    """The table's columns in an image, or None if it lacks a valid value for one."""
    try:
        image = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(image, dict):
        return None
    values = []
    for column, kind in TABLES[table].columns:
        value = image.get(column)
        fits = isinstance(value, str) if kind == "string" else type(value) is int and -LIMITS[kind] <= value < LIMITS[kind]
        if not fits:
            return None
        values.append(value)
    return tuple(values)


def changes_of(spark, data_dir):
    """Per table and key the valid changes in order: seq, op, after and before."""
    found = defaultdict(lambda: [None] * 4)
    for r in sorted(shop.ShopFeed(spark, data_dir).allowed.collect(), key=lambda r: (r.seq, r.arrived_at)):
        change = found[r.seq]
        change[:2] = r.tbl, r.op
        change[2], change[3] = change[2] or row_of(r.after, r.tbl), change[3] or row_of(r.before, r.tbl)
    by_key = defaultdict(list)
    for seq, (table, op, after, before) in sorted(found.items()):
        if (main := before if op == "d" else after):
            by_key[table, main[0]].append((seq, op, after, before))
    return by_key


@FOLDERS
def test_changes_that_contradict_the_log(spark, data_root, folder):
    data_dir, expected = f"{data_root}/{folder}", []
    stored = {(t, r[0]): (0, tuple(r)) for t in TABLES for r in read_table(spark, data_dir, t).collect()}
    for (table, key), changes in changes_of(spark, data_dir).items():
        last, row = stored.get((table, key), (None, None))
        for seq, op, after, before in changes:
            claim = after if op == "r" else before
            if op == "c":
                issue = "exists" if row else None
            else:
                issue = None if claim is None or claim == row else "differs" if row else "missing"
            if issue:
                expected.append((seq, table, key, issue, last))
            last, row = seq, None if op == "d" else after
    assert_same_rows([tuple(r) for r in shop.lost_changes(spark, data_dir).collect()], expected)


def test_a_change_left_out_is_noticed(spark, small_dir, monkeypatch):
    changes = {k: v for k, v in changes_of(spark, small_dir).items() if k[0] == ORDER and len(v) > 1}
    later = next((first[0], second[0]) for first, second, *_ in changes.values() if first[1] == "c" and second[1] in "ud")
    feed = read_feed(spark, small_dir)
    monkeypatch.setattr(shop, "read_feed", lambda *_: feed.where(F.col("seq") != later[0]))
    assert (later[1], "missing", None) in [(r.seq, r.issue, r.last_seq) for r in shop.lost_changes(spark, small_dir).collect()]


@FOLDERS
def test_names_of_deleted_customers_are_gone(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    gone = {key for (table, key), v in changes_of(spark, data_dir).items() if table == CUSTOMER and v[-1][1] == "d"}
    feed, customers = read_feed(spark, data_dir), read_table(spark, data_dir, CUSTOMER)
    for again in range(2):
        fates = erase.customer_fates(feed)
        feed, customers = erase.without_deleted_names(feed, customers, fates)
        feed.write.parquet(f"{tmp_path}/{again}/change_feed.parquet")
        customers.write.parquet(f"{tmp_path}/{again}/customer_tab.parquet")
        feed, customers = read_feed(spark, f"{tmp_path}/{again}"), read_table(spark, f"{tmp_path}/{again}", CUSTOMER)
    once = read_feed(spark, f"{tmp_path}/0")
    assert not once.exceptAll(feed).count() and not feed.exceptAll(once).count()
    for r in shop.ShopFeed(spark, f"{tmp_path}/0").allowed.where(F.col("tbl") == CUSTOMER).collect():
        for image in (r.before, r.after):
            if image and (row := row_of(image, CUSTOMER)) and row[0] in gone:
                assert (r.op, image) == ("d", f'{{"id":{row[0]},"first_name":"","last_name":""}}')
    assert gone and not gone & {r.id for r in customers.collect()}
    for table in (ORDER, PREFERENCE):
        read_table(spark, data_dir, table).write.parquet(f"{tmp_path}/0/{table}.parquet")
    assert_same_rows([tuple(r) for r in shop.ShopFeed(spark, f"{tmp_path}/0").relational().collect()],
                     [tuple(r) for r in shop.ShopFeed(spark, data_dir).relational().collect()])


def test_forecast_beats_the_stored_interval_threefold(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.01"
    found = {r.customer_id: r.predicted_next_order_time for r in shop.next_order_forecast(spark, data_dir).collect()}
    assert set(found) == {r.customer_id for r in shop.view_as_of(spark, data_dir).where("order_count > 0").collect()}
    assert min(found.values()) >= shop.MID_YEAR_MS
    judged = shop.forecast_accuracy(spark, data_dir).where("actual_next_order_time IS NOT NULL").collect()
    stored = statistics.median(abs(r.expected_next_order_time - r.actual_next_order_time) for r in judged)
    assert 3 * statistics.median(abs(found[r.customer_id] - r.actual_next_order_time) for r in judged) <= stored
    # What happened later has no part in it.
    feed = read_feed(spark, data_dir).where(F.col("source.ts_ms") < shop.MID_YEAR_MS)
    monkeypatch.setattr(shop, "read_feed", lambda *_: feed)
    assert found == {r.customer_id: r.predicted_next_order_time for r in shop.next_order_forecast(spark, data_dir).collect()}

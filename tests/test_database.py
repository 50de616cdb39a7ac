"""Keyed database writes: whole and partial rows, deletes, replays, and statements for MySQL."""

from __future__ import annotations

import pytest

from changeviews.plans import shop
from tests.conftest import assert_same_rows

WHOLE = "customer_id long, change string, first_name string, last_name string, order_count int, last_order_time long, expected_next_order_time long"


def test_view_script_has_a_statement_per_customer_and_part(spark, small_dir):
    found = shop.mysql_view_script(spark, small_dir)
    assert found.select("customer_id", "part").distinct().count() == found.count()
    view = shop.reorder_view_accumulating(spark, small_dir)
    assert {r[0] for r in found.select("customer_id").collect()} == {r[0] for r in view.select("customer_id").collect()}


def test_database_table_ends_equal_to_view(spark, small_dir):
    expected = [tuple(r) for r in shop.reorder_view_relational(spark, small_dir).collect()]
    assert_same_rows([tuple(r) for r in shop.jdbc_upsert(spark, small_dir).collect()], expected)

"""Versions of the view against a replay of the log, one position after another."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from changeviews.operators import changes
from changeviews.plans import shop
from changeviews.tables import CUSTOMER, DAY_MS, ORDER, PREFERENCE
from tests.conftest import assert_same_rows


def view_row(customer, orders, frequency):
    last = max(orders, default=0)
    due = last + frequency * DAY_MS if orders and frequency else 0
    return None if customer is None else (*customer, len(orders), last, due)


def replayed(snapshots, changes):
    """Every version of every view row: customer, seq, end_seq, valid_from, valid_to and the five values."""
    names = {r.id: (r.first_name, r.last_name) for r in snapshots[CUSTOMER].collect()}
    orders = {r.id: (r.customer_id, r.order_time) for r in snapshots[ORDER].collect()}
    days = {r.customer_id: r.frequency for r in snapshots[PREFERENCE].collect()}
    of_customer = defaultdict(dict)
    for key, (customer, time) in orders.items():
        of_customer[customer][key] = time

    def now(customer):
        return view_row(names.get(customer), of_customer[customer].values(), days.get(customer, 0))

    open_rows, found = {c: (0, None, now(c)) for c in names}, []
    for r in sorted(changes, key=lambda r: r.seq):
        gone, touched = r.op == "d", {r.key}
        if r.tbl == CUSTOMER:
            names[r.key] = None if gone else (r.a_first_name, r.a_last_name)
        elif r.tbl == PREFERENCE:
            days[r.key] = 0 if gone else r.a_frequency
        else:
            touched = {orders[r.key][0]} if r.key in orders else set()
            for customer in touched:
                del of_customer[customer][r.key], orders[r.key]
            if not gone:
                orders[r.key] = r.a_customer_id, r.a_order_time
                of_customer[r.a_customer_id][r.key] = r.a_order_time
                touched.add(r.a_customer_id)
        for customer in touched:
            seq, at, old = open_rows.get(customer, (None, None, None))
            if (new := now(customer)) != old:
                if old:
                    found.append((customer, seq, r.seq, at, r.commit_ms, *old))
                open_rows[customer] = r.seq, r.commit_ms, new
    return found + [(c, seq, None, at, None, *row) for c, (seq, at, row) in open_rows.items() if row]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backlog_of_daily_batches_ends_at_the_full_view(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = [tuple(r) for r in shop.reorder_view_relational(spark, data_dir).collect()]
    assert_same_rows([tuple(r) for r in shop.incremental_refresh(spark, data_dir).collect()], expected)

"""Worked cases for both view modes, as small typed change histories.

Each case lists changes in log order: '+' insert, '=' snapshot read, '~' update,
'-' delete; rows are C(id, first, last), O(id, customer, day), P(customer, days).
Results are (customer, first, last, count, last day, next day).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changeviews.operators import changes, reorder
from changeviews.tables import CUSTOMER, DAY_MS, ORDER, PREFERENCE, TABLES

OPS = {"+": "c", "=": "r", "~": "u", "-": "d"}

# (case, changes, relational rows, accumulating rows or None when the same)
CASES = [
    ("no orders", "+C1", [(1, "Ann", "Lee", 0, 0, 0)], None),
    ("preference only", "+C1 +P1:7", [(1, "Ann", "Lee", 0, 0, 0)], None),
    ("no preference", "+C1 +O1:1:100", [(1, "Ann", "Lee", 1, 100, 0)], None),
    ("reference workload", "+C1 +O1:1:100 +P1:0 +O2:1:107 ~P1:3 +O3:1:115 ~P1:5",
     [(1, "Ann", "Lee", 3, 115, 120)], None),
    ("snapshot, customer last", "=P1:7 =O1:1:100 =C1 +O2:1:110", [(1, "Ann", "Lee", 2, 110, 117)], None),
    ("late order", "+C1 +P1:7 +O1:1:100 +O2:1:90", [(1, "Ann", "Lee", 2, 100, 107)], None),
    ("rename", "+C1 +O1:1:100 ~C1:Kay", [(1, "Ann", "Kay", 1, 100, 0)], None),
    ("frequency reset", "+C1 +O1:1:100 +P1:7 ~P1:0", [(1, "Ann", "Lee", 1, 100, 0)], None),
    ("order deleted", "+C1 +P1:7 +O1:1:100 +O2:1:110 -O2", [(1, "Ann", "Lee", 1, 100, 107)],
     [(1, "Ann", "Lee", 2, 110, 117)]),
    ("customer deleted", "+C1 +O1:1:100 -C1", [], [(1, "Ann", "Lee", 1, 100, 0)]),
    ("preference deleted", "+C1 +O1:1:100 +P1:7 -P1", [(1, "Ann", "Lee", 1, 100, 0)],
     [(1, "Ann", "Lee", 1, 100, 107)]),
    ("moved earlier", "+C1 +O1:1:100 ~O1:1:90", [(1, "Ann", "Lee", 1, 90, 0)], [(1, "Ann", "Lee", 1, 100, 0)]),
    ("reassigned", "+C1 +C2 +O1:1:100 ~O1:2:100", [(1, "Ann", "Lee", 0, 0, 0), (2, "Bo", "Ng", 1, 100, 0)],
     [(1, "Ann", "Lee", 1, 100, 0), (2, "Bo", "Ng", 0, 100, 0)]),
    ("orphans", "+O1:8:100 +P9:7", [], [(8, "", "", 1, 100, 0), (9, "", "", 0, 0, 0)]),
    ("negative frequency", "+C1 +O1:1:100 +P1:-2", [(1, "Ann", "Lee", 1, 100, 98)], [(1, "Ann", "Lee", 1, 100, 0)]),
    ("before the epoch", "+C1 +O1:1:-5 +P1:7", [(1, "Ann", "Lee", 1, -5, 2)], [(1, "Ann", "Lee", 1, 0, 0)]),
    ("25 days in 64 bits", "+C1 +O1:1:100 +P1:25", [(1, "Ann", "Lee", 1, 100, 125)], None),
    ("inserted again", "+C1 +O1:1:100 -O1 +O1:1:100", [(1, "Ann", "Lee", 1, 100, 0)],
     [(1, "Ann", "Lee", 2, 100, 0)]),
    ("second snapshot", "=C1 =O1:1:100 =O1:1:100", [(1, "Ann", "Lee", 1, 100, 0)], [(1, "Ann", "Lee", 2, 100, 0)]),
]

NAMES = {1: ("Ann", "Lee"), 2: ("Bo", "Ng")}


def history(spark, text: str):
    """Typed changes in the decoded layout, seq following the listed order."""
    rows = []
    for seq, token in enumerate(text.split(), start=1):
        op, kind, rest = OPS[token[0]], token[1], token[2:].split(":")
        a = dict.fromkeys(["id", "first_name", "last_name", "customer_id", "order_time", "create_time", "frequency"])
        if kind == "C":
            key = int(rest[0])
            first, last = NAMES.get(key, ("X", "Y"))
            if len(rest) > 1:
                last = rest[1]
            a.update(id=key, first_name=first, last_name=last)
            tbl = CUSTOMER
        elif kind == "O":
            key = int(rest[0])
            if len(rest) > 1:
                a.update(id=key, customer_id=int(rest[1]), order_time=int(rest[2]) * DAY_MS, create_time=0)
            tbl = ORDER
        else:
            key = int(rest[0])
            if len(rest) > 1:
                a.update(customer_id=key, frequency=int(rest[1]))
            tbl = PREFERENCE
        if op == "d":
            a = dict.fromkeys(a)
        rows.append((seq, tbl, op, key, op in ("c", "r"), seq * 1000,
                     a["id"], a["first_name"], a["last_name"], a["customer_id"], a["order_time"],
                     a["create_time"], a["frequency"]))
    schema = ("seq long, tbl string, op string, key long, is_create boolean, commit_ms long, a_id long, "
              "a_first_name string, a_last_name string, a_customer_id long, a_order_time long, "
              "a_create_time long, a_frequency int")
    return spark.createDataFrame(rows, schema)


def empty(spark, table):
    return spark.createDataFrame([], TABLES[table].schema())


def as_days(rows):
    return sorted((r[0], r[1], r[2], r[3], r[4] // DAY_MS, r[5] // DAY_MS) for r in rows)


@pytest.mark.parametrize("case,text,relational,accumulating", CASES, ids=[c[0] for c in CASES])
def test_both_modes(spark, case, text, relational, accumulating):
    h = history(spark, text)
    live = {t: changes.live(changes.current_rows(empty(spark, t), h, t), t) for t in TABLES}
    rel = reorder.relational_view(live[CUSTOMER], live[ORDER], live[PREFERENCE]).collect()
    assert as_days([tuple(r) for r in rel]) == sorted(relational)
    acc = reorder.accumulating_view(h).collect()
    assert as_days([tuple(r) for r in acc]) == sorted(accumulating if accumulating is not None else relational)


def test_running_metrics_end_at_accumulating_view(spark):
    h = history(spark, "+C1 +O1:1:100 +P1:0 +O2:1:107 ~P1:3 +O3:1:115 ~P1:5 +O4:8:50 ~O4:8:40")
    run = reorder.running_metrics(h, rows_per_bucket=2)
    last = run.groupBy("customer_id").agg(F.max_by(F.struct("order_count", "last_order_time",
                                                            "expected_next_order_time"), "seq").alias("s"))
    acc = {r.customer_id: (r.order_count, r.last_order_time, r.expected_next_order_time)
           for r in reorder.accumulating_view(h).collect()}
    for r in last.collect():
        assert tuple(r.s) == acc[r.customer_id]
    assert run.count() == 8

"""Copies of tables in other systems: loaded in chunks while the log goes on, and compared by digests."""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import xor

from pyspark.sql import functions as F

from changeviews import storage
from changeviews.operators import chunks, digests
from changeviews.plans import shop
from changeviews.tables import DAY_MS, TABLES
from tests.conftest import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_chunks_read_at_any_moment_join_the_log(spark, small_dir, tmp_path):
    """Two chunks, read late and early in their spans, end as the tables stand then, and then as they are now."""
    feed, half = shop.ShopFeed(spark, small_dir), shop.MID_YEAR_MS
    own = F.abs(F.col("key") % 2)
    spans = [(half, half + 40 * DAY_MS), (half + 40 * DAY_MS, half + 90 * DAY_MS)]

    def at(chunk, moment):
        known = feed.decoded_all.where(F.col("commit_ms") < moment)
        return reduce(lambda a, b: a.unionByName(b), (chunks.chunk_rows(feed.live(t, known), t) for t in TABLES)).where(own == chunk)

    def log(chunk, *span):
        return feed.decoded_all.where((own == chunk) & (F.col("commit_ms") >= span[0]) & (F.col("commit_ms") < span[1]))

    loaded = chunks.load(lambda n: at(n, spans[n][1 - n] - n), lambda n: log(n, *spans[n]), 2, str(tmp_path))
    for n, (_, end) in enumerate(spans):
        part = loaded.where(F.col("chunk") == n).drop("chunk")
        assert_same_rows(rows(part), rows(at(n, end).select(part.columns)))
        assert_same_rows(rows(chunks.caught_up(part, log(n, end, 2**62))), rows(at(n, 2**62).select(part.columns)))


def test_digests_lead_to_the_differing_rows(spark):
    schema = "customer_id long, first_name string, last_name string, order_count int, last_order_time long, expected_next_order_time long"
    source = [(i * 37 - 20_000, f"Ann{i}", "Lé#", i, i, 0) for i in range(1500)] + [(2**60, "", "", 0, 0, 0)]
    copy = [r for r in source if r[0] != 20_034]
    copy[5], copy[900] = (*copy[5][:3], 99, 5, 0), (copy[900][0], "A#", copy[900][2], *copy[900][3:])
    copy.append((5_000_001, "Only", "here", 1, 1, 1))
    found, differences = digests.compare(spark.createDataFrame(source, schema), spark.createDataFrame(copy, schema), storage.run_folder(spark, "digest-test"))

    def number(r):
        return int(hashlib.md5("#".join(map(str, (r[0], *r[3:], len(r[1]), r[1], r[2]))).encode()).hexdigest()[:15], 16)

    expected, wider = [], None
    for width in (10_000, 100):
        level = {}
        for side, table in enumerate((source, copy)):
            for r in table:
                if wider is None or r[0] // 10_000 * 10_000 in wider:
                    level.setdefault(r[0] // width * width, ([], []))[side].append(number(r))
        figures = {start: (len(a), len(b), reduce(xor, a, 0), reduce(xor, b, 0)) for start, (a, b) in level.items()}
        wider = {start for start, f in figures.items() if f[0] != f[1] or f[2] != f[3]}
        expected += [(width, start, *f, start not in wider) for start, f in figures.items()]
    assert_same_rows(rows(found), expected)
    assert {(r.customer_id, r.change) for r in differences.collect()} == {
        (source[5][0], "update"), (copy[900][0], "update"), (20_034, "insert"), (5_000_001, "delete")}

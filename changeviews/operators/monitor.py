"""Feed monitoring: volumes, delivery repeats, arrival lag, late records, hot keys.

Everything here is an aggregate with map-side combine or a bucketed scan
(``changeviews.operators.scan``); nothing orders the whole feed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeviews.functions.time import timestamp_ms, utc_date
from changeviews.operators.scan import bucket_of, bucket_width

HOUR_MS = 3_600_000


def daily_counts(feed: DataFrame) -> DataFrame:
    """Per commit day (UTC), database, table and op: rows delivered and distinct seq."""
    return feed.groupBy(
        utc_date(F.col("source.ts_ms")).alias("day"),
        F.col("source.db").alias("db"),
        F.col("source.table").alias("tbl"),
        F.col("op"),
    ).agg(F.count(F.lit(1)).alias("records"), F.count_distinct("seq").alias("changes"))


def feed_counts(feed: DataFrame) -> DataFrame:
    """Per database, table and op: rows delivered and distinct seq."""
    return feed.groupBy(
        F.col("source.db").alias("db"), F.col("source.table").alias("tbl"), F.col("op")
    ).agg(F.count(F.lit(1)).alias("records"), F.count_distinct("seq").alias("changes"))


def arrival_lag(feed: DataFrame, late_after_ms: int = HOUR_MS) -> DataFrame:
    """Per arrival day (UTC): rows, largest and mean commit-to-storage lag, and rows
    over ``late_after_ms`` late. Repeats count as the deliveries they are."""
    lag = timestamp_ms(F.col("arrived_at")) - F.col("source.ts_ms")
    return (
        feed.select(F.col("arrived_at"), lag.alias("lag_ms"))
        .groupBy(utc_date(timestamp_ms(F.col("arrived_at"))).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.count_if(F.col("lag_ms") > F.lit(late_after_ms)).alias("late_records"),
            F.avg("lag_ms").cast("double").alias("mean_lag_ms"),
        )
    )


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Log positions delivered more than once, with the spread of their arrivals."""
    return (
        feed.groupBy("seq")
        .agg(
            F.count(F.lit(1)).cast("int").alias("deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .filter(F.col("deliveries") >= 2)
        .withColumn("same_arrival", F.col("first_arrived_at") == F.col("last_arrived_at"))
    )


def late_changes(deduped: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Changes that landed after a change further on in the log had landed.

    ``deduped`` has one row per seq with ``first_arrived_at``. For each change the
    earliest arrival among all higher seq is a suffix minimum over the log; it is
    taken per seq bucket, then combined across buckets, so the scan is parallel.
    lateness_ms = first_arrived_at minus that minimum, floored to milliseconds.
    """
    width = bucket_width(deduped, "seq", *([rows_per_bucket] if rows_per_bucket else []))
    d = deduped.select("seq", "tbl", "first_arrived_at", bucket_of(F.col("seq"), width).alias("b"))
    later_buckets = Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = d.groupBy("b").agg(F.min("first_arrived_at").alias("bucket_min"))
    # One row per bucket (feed rows / rows_per_bucket): small enough to broadcast
    # at any feed size, and its window runs over that many rows only.
    after_bucket = per_bucket.select("b", F.min("bucket_min").over(later_buckets).alias("after_bucket"))
    later_in_bucket = Window.partitionBy("b").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    scanned = d.withColumn("in_bucket", F.min("first_arrived_at").over(later_in_bucket))
    joined = scanned.join(F.broadcast(after_bucket), "b", "left")
    earliest_later = F.least(F.col("in_bucket"), F.col("after_bucket"))
    micros = F.unix_micros(F.col("first_arrived_at")) - F.unix_micros(earliest_later)
    return joined.filter(earliest_later < F.col("first_arrived_at")).select(
        "seq",
        "tbl",
        "first_arrived_at",
        ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("long").alias("lateness_ms"),
    )


def busiest(routed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer ids with the most changes, ranked by count, then id."""
    counts = routed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), F.col("customer_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("customer_id")))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "changes")


def active_customers(routed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per commit day: approximate distinct customers (HyperLogLog++, relative
    standard deviation ``rsd``) and the exact number of changes."""
    return routed.groupBy(utc_date(F.col("commit_ms")).alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_customers"),
        F.count(F.lit(1)).alias("changes"),
    )

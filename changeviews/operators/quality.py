"""Data-quality reports over the current tables: orphans, odd values, order gaps.

Orphan checks are anti joins on the customer key. The current customer table is
shuffled once on its id; the order side is shuffled on customer_id, where adaptive
execution splits the partition of a hot customer (skew join handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeviews.operators.scan import bucket_of, bucket_width
from changeviews.tables import DAY_MS

# A frequency of this many days or more overflows a 32-bit millisecond product.
OVERFLOW_DAYS = 25
LONG_NAME = 200


def orphans(rows: DataFrame, customers: DataFrame, column: str = "customer_id") -> DataFrame:
    """Rows whose ``column`` is not an id of ``customers``."""
    ids = customers.select(F.col("id").alias(column))
    return rows.join(ids, column, "left_anti")


def preference_anomalies(preferences: DataFrame) -> DataFrame:
    """Preferences with frequency 0 ('zero'), below 0 ('negative') or of 25 days
    or more ('overflow_32bit')."""
    f = F.col("frequency")
    issue = (
        F.when(f == 0, F.lit("zero"))
        .when(f < 0, F.lit("negative"))
        .when(f >= OVERFLOW_DAYS, F.lit("overflow_32bit"))
    )
    return preferences.select("customer_id", "frequency", issue.alias("issue")).filter(F.col("issue").isNotNull())


def order_anomalies(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order and issue: 'no_order_time', 'created_after_due', 'orphan'."""
    ids = customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("_known"))
    o = orders.join(ids, "customer_id", "left")
    issues = F.array_compact(
        F.array(
            F.when(F.col("order_time") == 0, F.lit("no_order_time")),
            F.when((F.col("create_time") > F.col("order_time")) & (F.col("order_time") != 0),
                   F.lit("created_after_due")),
            F.when(F.col("_known").isNull(), F.lit("orphan")),
        )
    )
    return o.select("id", F.explode(issues).alias("issue"), "customer_id", "order_time", "create_time")


def name_anomalies(customers: DataFrame, long_name: int = LONG_NAME) -> DataFrame:
    """One row per customer, name column and issue: 'empty', 'untrimmed' (leading or
    trailing white space) or 'long' (``long_name`` characters or more)."""
    rows = []
    for column in ("first_name", "last_name"):
        v = F.col(column)
        issues = F.array_compact(
            F.array(
                F.when(F.length(v) == 0, F.lit("empty")),
                F.when((F.length(v) > 0) & v.rlike(r"(?U)^\s|\s$"), F.lit("untrimmed")),
                F.when(F.length(v) >= long_name, F.lit("long")),
            )
        )
        rows.append(customers.select("id", F.lit(column).alias("column"), F.explode(issues).alias("issue"),
                                     v.alias("value")))
    return rows[0].unionByName(rows[1])


def order_gaps(orders: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Days between each customer's consecutive orders (by order_time, then id),
    skipping unset times.

    Each order's predecessor is found within its (customer, time bucket); the first
    order of a bucket takes the latest order of the customer's previous non-empty
    bucket. No task sees more than one bucket of one customer. Output: customer_id,
    gap_days (double).
    """
    o = orders.filter(F.col("order_time") != 0).select("customer_id", "id", "order_time")
    width = bucket_width(o, "order_time", *([rows_per_bucket] if rows_per_bucket else []))
    o = o.withColumn("b", bucket_of(F.col("order_time"), width))
    tails = o.groupBy("customer_id", "b").agg(F.max("order_time").alias("tail"))
    prev_bucket = Window.partitionBy("customer_id").orderBy("b")
    tails = tails.select("customer_id", "b", F.lag("tail").over(prev_bucket).alias("before_bucket"))
    within = Window.partitionBy("customer_id", "b").orderBy("order_time", "id")
    o = o.withColumn("_prev", F.lag("order_time").over(within)).join(tails, ["customer_id", "b"])
    prev = F.coalesce(F.col("_prev"), F.col("before_bucket"))
    return o.filter(prev.isNotNull()).select(
        "customer_id", ((F.col("order_time") - prev).cast("double") / F.lit(float(DAY_MS))).alias("gap_days")
    )


def gap_quantiles(gaps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact gap count and approximate 50th, 90th and 99th percentiles; the rank
    error is at most 1/``accuracy`` of the count (a mergeable sketch)."""
    q = F.percentile_approx("gap_days", [0.5, 0.9, 0.99], accuracy)
    return gaps.agg(F.count(F.lit(1)).alias("gaps"), q.alias("q")).select(
        F.col("gaps").cast("long").alias("gaps"),
        F.col("q")[0].cast("double").alias("p50_days"),
        F.col("q")[1].cast("double").alias("p90_days"),
        F.col("q")[2].cast("double").alias("p99_days"),
    )

"""The per-customer reorder view, in its two modes.

``relational_view`` is a function of the current tables: orders are aggregated per
customer first (map-side combine absorbs a hot wholesale customer), then joined to
the customers and their preferences, whose keys are unique -- so both joins are
one-to-one on customer id and never fan out.

``accumulating_view`` is a function of the change history: creates are counted, the
highest order time and the latest frequency kept, deletes ignored. Metrics are
fixed-width aggregates (hash aggregation with partial combine); names are folded in
by a one-to-one full join, the same way two upserting sinks would meet in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeviews.functions.time import day_number, forecast, positive_forecast
from changeviews.operators.scan import bucket_of, bucket_width
from changeviews.tables import CUSTOMER, ORDER, PREFERENCE


def order_stats(orders: DataFrame) -> DataFrame:
    """Per customer id: live order count and first and latest order time."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"),
    )


def relational_view(customers: DataFrame, orders: DataFrame, preferences: DataFrame) -> DataFrame:
    """One row per customer: names as stored, live order count, latest order time
    and forecast next order time. Orphan orders and preferences contribute nothing."""
    stats = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("order_time").alias("last")
    )
    prefs = preferences.select("customer_id", F.col("frequency").alias("freq"))
    joined = (
        customers.select(F.col("id").alias("customer_id"), "first_name", "last_name")
        .join(stats, "customer_id", "left")
        .join(prefs, "customer_id", "left")
    )
    return view_rows(joined)


def view_rows(joined: DataFrame, *also: str) -> DataFrame:
    """Relational view rows of customers with their names, live orders ``n`` (null if none), latest
    order time ``last`` and reorder interval ``freq``; the columns ``also`` stay."""
    has_order = F.col("n").isNotNull()
    last = F.coalesce(F.col("last"), F.lit(0).cast("long"))
    return joined.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        "first_name",
        "last_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("order_count"),
        last.alias("last_order_time"),
        forecast(last, F.col("freq"), has_order).alias("expected_next_order_time"),
        *also,
    )


def _metric_events(history: DataFrame) -> DataFrame:
    """Order and preference images of non-delete changes, keyed by customer id."""
    ev = history.filter((F.col("op") != F.lit("d")) & F.col("tbl").isin(ORDER, PREFERENCE))
    is_order = F.col("tbl") == ORDER
    return ev.select(
        F.col("a_customer_id").alias("customer_id"),
        "seq",
        (is_order & F.col("is_create")).alias("is_order_create"),
        F.when(is_order, F.col("a_order_time")).alias("order_time"),
        F.when(~is_order, F.col("a_frequency")).alias("frequency"),
        F.when(~is_order, F.col("seq")).alias("pref_seq"),
    )


def accumulated_metrics(history: DataFrame) -> DataFrame:
    """Per customer id of any order or preference image: create count, highest
    order time (floor 0) and last frequency written (0 if none)."""
    return _metric_events(history).groupBy("customer_id").agg(
        F.count_if("is_order_create").cast("int").alias("order_count"),
        F.greatest(F.max("order_time"), F.lit(0).cast("long")).alias("last_order_time"),
        F.coalesce(F.max_by("frequency", "pref_seq"), F.lit(0)).cast("int").alias("frequency"),
    )


def latest_names(history: DataFrame) -> DataFrame:
    """Names of the highest-seq non-delete customer image per id."""
    ev = history.filter((F.col("tbl") == CUSTOMER) & (F.col("op") != F.lit("d")))
    return ev.groupBy(F.col("key").alias("customer_id")).agg(
        F.max_by(F.struct("a_first_name", "a_last_name"), "seq").alias("n")
    ).select("customer_id", F.col("n.a_first_name").alias("first_name"), F.col("n.a_last_name").alias("last_name"))


def accumulating_view(history: DataFrame) -> DataFrame:
    """Accumulating reorder view over a change history (snapshot reads plus valid
    feed changes, one per seq). Ids seen only in orders or preferences get empty
    names; ids seen only as customers get zero metrics."""
    metrics = accumulated_metrics(history)
    names = latest_names(history)
    both = names.join(metrics, "customer_id", "full")
    last = F.coalesce(F.col("last_order_time"), F.lit(0).cast("long"))
    freq = F.coalesce(F.col("frequency"), F.lit(0))
    return both.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        F.coalesce("first_name", F.lit("")).alias("first_name"),
        F.coalesce("last_name", F.lit("")).alias("last_name"),
        F.coalesce("order_count", F.lit(0)).cast("int").alias("order_count"),
        last.alias("last_order_time"),
        positive_forecast(last, freq).alias("expected_next_order_time"),
    )


def running_metrics(history: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Per-event accumulating metrics: the customer's state right after each
    non-delete order or preference change of the feed (``seq > 0``), in seq order.

    ``history`` is snapshot reads (seq 0) plus valid feed changes, one per seq. The
    snapshot is folded into a starting state per customer; feed changes are scanned
    in seq buckets (see ``changeviews.operators.scan``), so a hot customer's
    history is spread over many tasks rather than one window partition.

    Output: seq, customer_id, order_count, last_order_time, frequency,
    expected_next_order_time. A row is emitted even when nothing changed.
    """
    events = _metric_events(history)
    snap = events.filter(F.col("seq") == 0)
    feed = events.filter(F.col("seq") > 0)
    width = bucket_width(feed, "seq", *([rows_per_bucket] if rows_per_bucket else []))
    feed = feed.withColumn("b", bucket_of(F.col("seq"), width))

    start = snap.groupBy("customer_id").agg(
        F.count_if("is_order_create").alias("n0"),
        F.max("order_time").alias("t0"),
        F.max_by("frequency", "pref_seq").alias("f0"),
    )
    per_bucket = feed.groupBy("customer_id", "b").agg(
        F.count_if("is_order_create").alias("n"),
        F.max("order_time").alias("t"),
        F.max_by("frequency", "pref_seq").alias("f"),
    )
    earlier = Window.partitionBy("customer_id").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        per_bucket.select(
            "customer_id",
            "b",
            F.sum("n").over(earlier).alias("pn"),
            F.max("t").over(earlier).alias("pt"),
            F.last("f", ignorenulls=True).over(earlier).alias("pf"),
        )
        .join(start, "customer_id", "left")
        .select(
            "customer_id",
            "b",
            (F.coalesce("pn", F.lit(0)) + F.coalesce("n0", F.lit(0))).alias("prior_n"),
            F.greatest("pt", "t0").alias("prior_t"),
            F.coalesce("pf", "f0").alias("prior_f"),
        )
    )
    so_far = Window.partitionBy("customer_id", "b").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    scanned = feed.select(
        "seq",
        "customer_id",
        "b",
        F.sum(F.col("is_order_create").cast("int")).over(so_far).alias("rn"),
        F.max("order_time").over(so_far).alias("rt"),
        F.last("frequency", ignorenulls=True).over(so_far).alias("rf"),
    )
    out = scanned.join(prior, ["customer_id", "b"], "left")
    last = F.greatest(F.lit(0).cast("long"), F.col("rt"), F.col("prior_t"))
    freq = F.coalesce(F.col("rf"), F.col("prior_f"), F.lit(0)).cast("int")
    return out.select(
        F.col("seq").cast("long").alias("seq"),
        F.col("customer_id").cast("long").alias("customer_id"),
        (F.col("rn") + F.col("prior_n")).cast("int").alias("order_count"),
        last.alias("last_order_time"),
        freq.alias("frequency"),
        positive_forecast(last, freq).alias("expected_next_order_time"),
    )


def order_frequency(orders: DataFrame) -> DataFrame:
    """Reorder interval in days per customer id, as the shop's workload stores it:
    whole UTC days from the first to the latest order, integer-divided by the number
    of orders (n, not n - 1). One order gives 0; an unset time counts as day 0."""
    day = day_number(F.col("order_time"))
    stats = orders.groupBy("customer_id").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("n")
    )
    return stats.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        F.floor((F.col("last_day") - F.col("first_day")) / F.col("n")).cast("int").alias("frequency"),
    )

"""The change history as versions: name history, re-reads, point-in-time views and
day-by-day totals of the relational view.

A *version* is one row image of a table key: a snapshot row (seq 0) or a valid
change. Windows here are partitioned by the table key (a row id), never by a
customer, so a hot customer does not concentrate them. The day-by-day replay is
expressed as validity intervals and per-day deltas rather than 365 recomputes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeviews.functions.time import day_number
from changeviews.tables import AFTER_COLUMNS, CUSTOMER, ORDER, PREFERENCE, TABLES

EPOCH = dt.date(1970, 1, 1)


def name_history(snapshot_customers: DataFrame, decoded: DataFrame) -> DataFrame:
    """Versioned customer names with validity intervals.

    Versions: the snapshot row (seq 0, valid_from null) and every valid non-delete
    customer change (valid_from = its commit time). valid_to is the commit time of
    the next change of that id in seq order, deletes included; null if none.
    ``decoded`` must hold one row per seq.
    """
    snap = snapshot_customers.select(
        "id", F.lit(0).cast("long").alias("seq"), "first_name", "last_name",
        F.lit(None).cast("long").alias("valid_from"), F.lit(False).alias("deleted"),
    )
    ch = decoded.filter(F.col("tbl") == CUSTOMER).select(
        F.col("key").alias("id"), "seq", F.col("a_first_name").alias("first_name"),
        F.col("a_last_name").alias("last_name"), F.col("commit_ms").alias("valid_from"),
        (F.col("op") == F.lit("d")).alias("deleted"),
    )
    nxt = Window.partitionBy("id").orderBy("seq")
    both = snap.unionByName(ch).withColumn("valid_to", F.lead("valid_from").over(nxt))
    return both.filter(~F.col("deleted")).select(
        "id", "seq", "first_name", "last_name", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def reread_rows(history: DataFrame) -> DataFrame:
    """Snapshot re-reads in the feed (op r, seq > 0) that hit a key already live.

    ``history`` is snapshot reads plus valid changes, one per seq (the bootstrap
    form). The previous version of the same table and key decides: it must exist
    and not be a delete. same_image compares every column of the table.
    """
    a_cols = [f"a_{c}" for c, _ in AFTER_COLUMNS]
    prev = Window.partitionBy("tbl", "key").orderBy("seq")
    versions = history.select(
        "seq", "tbl", "op", "key", *a_cols,
        F.lag(F.struct(F.lit(True).alias("exists"), (F.col("op") == F.lit("d")).alias("deleted"),
                       *[F.col(c) for c in a_cols])).over(prev).alias("_prev"),
    )
    same = F.lit(True)
    for c in a_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    return versions.filter(
        (F.col("op") == F.lit("r")) & (F.col("seq") > 0) & F.col("_prev.exists") & ~F.col("_prev.deleted")
    ).select("seq", "tbl", "key", same.alias("same_image"))


def changes_before(decoded: DataFrame, cutoff_ms: int) -> DataFrame:
    """Valid changes committed strictly before ``cutoff_ms``, whenever they arrived."""
    return decoded.filter(F.col("commit_ms") < F.lit(cutoff_ms))


def _versions(snapshot: DataFrame, decoded: DataFrame, table: str) -> DataFrame:
    """Versions of ``table`` with the UTC days on which each is current at day end.

    A version is current at the end of day D when it was committed before the end
    of D and no later version (in seq order) was. So it is current from its commit
    day to the day before the earliest commit among the later versions; a version
    overtaken on its own day is never current. Snapshot versions start before any
    day. Output: the table columns, deleted, first_day (null = always), last_day
    (null = open).
    """
    spec = TABLES[table]
    snap = snapshot.select(
        *spec.column_names, F.lit(0).cast("long").alias("seq"),
        F.lit(None).cast("long").alias("commit_ms"), F.lit(False).alias("deleted"),
    )
    is_delete = F.col("op") == F.lit("d")
    ch = decoded.filter(F.col("tbl") == table).select(
        *[F.col("key").alias(c) if c == spec.key else F.when(~is_delete, F.col(f"a_{c}")).alias(c)
          for c in spec.column_names],
        "seq", "commit_ms", is_delete.alias("deleted"),
    )
    later = Window.partitionBy(spec.key).orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    v = snap.unionByName(ch).withColumn("_next_commit", F.min("commit_ms").over(later))
    return v.select(
        *spec.column_names, "deleted",
        day_number(F.col("commit_ms")).alias("first_day"),
        (day_number(F.col("_next_commit")) - F.lit(1)).alias("last_day"),
    )


def _deltas(versions: DataFrame, customer: Column, kind: str, first: int, last: int,
            when: Column | None = None) -> DataFrame:
    """+1 on the first day a live version counts and -1 on the day after it stops,
    within the reported days [first, last]."""
    live = ~F.col("deleted") if when is None else (~F.col("deleted") & when)
    start = F.greatest(F.coalesce(F.col("first_day"), F.lit(first)), F.lit(first))
    stop = F.least(F.coalesce(F.col("last_day"), F.lit(last)), F.lit(last))
    v = versions.filter(live).select(customer.alias("customer_id"), start.alias("s"), stop.alias("e"))
    v = v.filter(F.col("s") <= F.col("e"))
    zero = F.lit(0)
    cols = {k: zero for k in ("dc", "dn", "dp")}
    up = {**cols, kind: F.lit(1)}
    down = {**cols, kind: F.lit(-1)}
    return v.select("customer_id", F.col("s").alias("day"), *[c.alias(k) for k, c in up.items()]).unionByName(
        v.select("customer_id", (F.col("e") + F.lit(1)).alias("day"), *[c.alias(k) for k, c in down.items()])
    )


def daily_view_totals(
    snapshots: dict[str, DataFrame],
    decoded: DataFrame,
    first_date: dt.date,
    last_date: dt.date,
) -> DataFrame:
    """Totals of the relational view at the end of each UTC day in [first, last].

    For every day D the view is the one over the snapshot plus the valid changes
    committed before the end of D. Instead of building it per day, each version's
    validity becomes +1/-1 deltas per customer and day; a running sum per customer
    (one row per customer and change day, so a hot customer stays small) gives its
    state between change days, and that state's contribution to the totals is
    again a +/- delta per day, summed over a calendar of the reported days.

    Output: day, customers, orders (sum of order_count), with_forecast
    (an order and a non-zero frequency), without_orders.
    """
    first = (first_date - EPOCH).days
    last = (last_date - EPOCH).days
    cust = _versions(snapshots[CUSTOMER], decoded, CUSTOMER)
    orders = _versions(snapshots[ORDER], decoded, ORDER)
    prefs = _versions(snapshots[PREFERENCE], decoded, PREFERENCE)
    deltas = (
        _deltas(cust, F.col("id"), "dc", first, last)
        .unionByName(_deltas(orders, F.col("customer_id"), "dn", first, last))
        .unionByName(_deltas(prefs, F.col("customer_id"), "dp", first, last, F.col("frequency") != 0))
    )
    per_day = deltas.groupBy("customer_id", "day").agg(
        F.sum("dc").alias("dc"), F.sum("dn").alias("dn"), F.sum("dp").alias("dp")
    )
    upto = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy("customer_id").orderBy("day")
    state = per_day.select(
        "customer_id",
        F.col("day").alias("s"),
        F.coalesce(F.lead("day").over(nxt), F.lit(last + 1)).alias("e"),
        F.sum("dc").over(upto).alias("c"),
        F.sum("dn").over(upto).alias("n"),
        F.sum("dp").over(upto).alias("p"),
    ).filter(F.col("c") > 0)
    contrib = {
        "customers": F.lit(1),
        "orders": F.col("n"),
        "with_forecast": F.when((F.col("n") > 0) & (F.col("p") > 0), 1).otherwise(0),
        "without_orders": F.when(F.col("n") == 0, 1).otherwise(0),
    }
    up = state.select(F.col("s").alias("day"), *[c.cast("long").alias(k) for k, c in contrib.items()])
    down = state.filter(F.col("e") <= last).select(
        F.col("e").alias("day"), *[(-c).cast("long").alias(k) for k, c in contrib.items()]
    )
    by_day = up.unionByName(down).groupBy("day").agg(*[F.sum(k).alias(k) for k in contrib])
    spark = decoded.sparkSession
    calendar = spark.range(first, last + 1).select(F.col("id").alias("day"))
    # The calendar has one row per reported day (365 for a year): the running
    # sum over it is a single small window.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = calendar.join(by_day, "day", "left")
    return totals.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        *[F.sum(F.coalesce(F.col(k), F.lit(0).cast("long"))).over(running).cast("long").alias(k) for k in contrib],
    )

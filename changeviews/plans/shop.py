"""Whole jobs over a shop data folder: the snapshot tables plus the change feed.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame with the
job's output columns. ``ShopFeed`` holds the shared, lazily built stages
(allow-list, decoding, quarantine, current tables) so a job only builds what it
uses. Jobs that maintain tables write them below the session's checkpoint folder
(see ``changeviews.storage``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews import storage
from changeviews.functions.time import day_number, timestamp_ms
from changeviews.operators import changes, erase, forecast, history, monitor, quality, reconcile, reorder, upsert, versions
from changeviews.sources import jdbc
from changeviews.sources.feed import allow_list, read_feed, read_table
from changeviews.tables import CUSTOMER, DAY_MS, ORDER, PREFERENCE, TABLES, VIEW_COLUMNS, VIEW_PARTS

# End of the feed's year (2026-01-01 00:00 UTC): the reference time for reminders.
FEED_END_MS = 1_767_225_600_000
# Mid-year point (2025-07-01 00:00 UTC) for point-in-time views and backtests.
MID_YEAR_MS = 1_751_328_000_000
FEED_FIRST_DAY = dt.date(2025, 1, 1)
FEED_LAST_DAY = dt.date(2025, 12, 31)
SAMPLE_SEED = 20250101


class ShopFeed:
    """The stages every job shares, built on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def snapshot(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    @cached_property
    def snapshots(self) -> dict[str, DataFrame]:
        return {t: self.snapshot(t) for t in TABLES}

    @cached_property
    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.data_dir)

    @cached_property
    def allowed(self) -> DataFrame:
        return allow_list(self.feed)

    @cached_property
    def checked(self) -> DataFrame:
        """Every allowed record, typed or rejected.

        Written once under the checkpoint folder and read back, so a job that
        needs the changes several times and the quarantine parses the JSON images only
        once (and a lost executor recomputes from the written table, not the feed).
        """
        path = f"{storage.run_folder(self.spark, 'changes')}/checked"
        return storage.write_table(changes.check_all(self.allowed), path)

    @cached_property
    def decoded_all(self) -> DataFrame:
        """Valid changes with repeats kept: enough wherever the latest version wins."""
        return changes.valid(self.checked)

    @cached_property
    def decoded(self) -> DataFrame:
        """Valid changes, one per seq."""
        return changes.one_per_seq(self.decoded_all.select(changes.DECODED_COLUMNS + ["a_channel"]))

    @cached_property
    def invalid(self) -> DataFrame:
        return changes.quarantine(self.checked)

    @cached_property
    def history(self) -> DataFrame:
        """Snapshot reads (seq 0) ahead of the valid feed changes, one per seq."""
        snap = changes.snapshot_changes(*[self.snapshots[t] for t in (CUSTOMER, ORDER, PREFERENCE)])
        return changes.bootstrap(snap, self.decoded)

    def current(self, table: str, decoded: DataFrame | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
        """The current table with tombstones (seq, commit_ms, deleted)."""
        return changes.current_rows(self.snapshots[table], self.decoded_all if decoded is None else decoded,
                                    table, extra)

    def live(self, table: str, decoded: DataFrame | None = None) -> DataFrame:
        return changes.live(self.current(table, decoded), table)

    def relational(self, decoded: DataFrame | None = None) -> DataFrame:
        return reorder.relational_view(*[self.live(t, decoded) for t in (CUSTOMER, ORDER, PREFERENCE)])

    @cached_property
    def accumulating(self) -> DataFrame:
        return reorder.accumulating_view(self.history)

    @cached_property
    def routed(self) -> DataFrame:
        return changes.route(self.decoded)


def _written_live(spark: SparkSession, shop: ShopFeed, job: str, table: str) -> DataFrame:
    """Write the current table (tombstones kept) and return its live rows."""
    folder = storage.run_folder(spark, job)
    current = storage.write_table(shop.current(table), f"{folder}/{table}")
    return changes.live(current, table)


# -- change feed -------------------------------------------------------------


def cdc_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the shop database's three tables only, repeats kept, undecoded."""
    return ShopFeed(spark, data_dir).allowed.select("seq", "op", "db", "tbl", "before", "after", "arrived_at")


def cdc_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed changes, one per seq, for every valid allowed record."""
    return ShopFeed(spark, data_dir).decoded.select(changes.DECODED_COLUMNS)


def cdc_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log position of the whole feed, with first arrival and deliveries."""
    return changes.dedupe_feed(ShopFeed(spark, data_dir).feed)


def cdc_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: undecodable allowed records with a reason, written and read back."""
    shop = ShopFeed(spark, data_dir)
    return storage.write_table(shop.invalid, f"{storage.run_folder(spark, 'quarantine')}/invalid")


def cdc_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows as op 'r' changes at seq 0, unioned with the decoded feed."""
    cols = ["seq", "tbl", "op", "key", "is_create", "snapshot"] + [f"a_{c}" for c, _ in changes.AFTER_COLUMNS]
    return ShopFeed(spark, data_dir).history.select(cols)


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded changes split into the names and metrics routes, keyed by customer."""
    return ShopFeed(spark, data_dir).routed.select("seq", "route", "customer_id", "tbl", "op")


def cdc_drop_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulating-mode input: decoded changes that carry a new row."""
    return changes.drop_deletes(ShopFeed(spark, data_dir).decoded).select("seq", "tbl", "op", "key")


# -- current tables ----------------------------------------------------------


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_live(spark, ShopFeed(spark, data_dir), "current", CUSTOMER)


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_live(spark, ShopFeed(spark, data_dir), "current", ORDER)


def current_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_live(spark, ShopFeed(spark, data_dir), "current", PREFERENCE)


def current_orders_with_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders plus the sales channel of the image that made each row."""
    shop = ShopFeed(spark, data_dir)
    cur = shop.current(ORDER, extra=("a_channel",))
    return cur.filter(~F.col("deleted")).select(*TABLES[ORDER].column_names, F.col("a_channel").alias("channel"))


def affected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids whose relational view row the feed's valid changes may alter."""
    shop = ShopFeed(spark, data_dir)
    return affected_ids(shop.decoded_all, shop.snapshots[ORDER])


def affected_ids(decoded: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Customer keys of customer changes, customer_id of order and preference
    images (before and after), and customer_id of the stored orders the changes
    replace. One row per id."""
    c = decoded.filter(F.col("tbl") == CUSTOMER).select(F.col("key").alias("customer_id"))
    images = decoded.filter(F.col("tbl").isin(ORDER, PREFERENCE)).select(
        F.explode(F.array("a_customer_id", "b_customer_id")).alias("customer_id")
    ).filter(F.col("customer_id").isNotNull())
    changed_orders = decoded.filter(F.col("tbl") == ORDER).select(F.col("key").alias("id")).distinct()
    replaced = stored_orders.join(changed_orders, "id", "left_semi").select("customer_id")
    return c.unionByName(images).unionByName(replaced).distinct()


# -- views -------------------------------------------------------------------


def reorder_view_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relational reorder view over the three snapshot tables alone."""
    shop = ShopFeed(spark, data_dir)
    return reorder.relational_view(*[shop.snapshots[t] for t in (CUSTOMER, ORDER, PREFERENCE)])


def relational_job(spark: SparkSession, shop: ShopFeed, folder: str) -> DataFrame:
    """The whole relational job: quarantine, current tables and view, all written."""
    storage.write_table(shop.invalid, f"{folder}/quarantine")
    live = {}
    for t in (CUSTOMER, ORDER, PREFERENCE):
        cur = storage.write_table(shop.current(t), f"{folder}/{t}")
        live[t] = changes.live(cur, t)
    view = reorder.relational_view(live[CUSTOMER], live[ORDER], live[PREFERENCE])
    return storage.write_table(view, f"{folder}/customer_reorder_tab")


def reorder_view_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot plus feed give current tables; the reorder view is computed over them."""
    return relational_job(spark, ShopFeed(spark, data_dir), storage.run_folder(spark, "relational"))


def reorder_view_accumulating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer key: order creates counted, highest order time and last
    frequency kept, deletes ignored; written as whole rows."""
    shop = ShopFeed(spark, data_dir)
    folder = storage.run_folder(spark, "accumulating")
    storage.write_table(shop.invalid, f"{folder}/quarantine")
    return storage.write_table(shop.accumulating, f"{folder}/customer_reorder_tab")


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the relational view up to date over a backlog of daily arrival batches, one per UTC date, in one pass.

    Written are the current tables (tombstones included) and the view after every batch, as versions that hold
    ``start`` to ``stop``, both UTC day numbers; ``versions.after`` picks a batch. Returns the view after the last."""
    shop = ShopFeed(spark, data_dir)
    folder = storage.run_folder(spark, "refresh")
    storage.write_table(shop.invalid, f"{folder}/quarantine")
    date = day_number(timestamp_ms(F.col("arrived_at")))
    found = versions.view_versions(shop.snapshots, shop.decoded_all, folder, date)
    rows = found.where("now IS NOT NULL").select("customer_id", "start", F.col("next.start").alias("stop"), "now.*")
    return versions.after(storage.write_table(rows, f"{folder}/view")).select(*VIEW_COLUMNS)


def reorder_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accumulating state right after each order or preference change."""
    return reorder.running_metrics(ShopFeed(spark, data_dir).history)


def view_as_of(spark: SparkSession, data_dir: str, as_of_ms: int = MID_YEAR_MS) -> DataFrame:
    """The relational view as it stood at commit time ``as_of_ms``."""
    shop = ShopFeed(spark, data_dir)
    return shop.relational(history.changes_before(shop.decoded_all, as_of_ms))


def view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every row of the relational view, to audit past forecasts at any moment."""
    shop = ShopFeed(spark, data_dir)
    return versions.view_history(versions.view_versions(shop.snapshots, shop.decoded_all, storage.run_folder(spark, "view-history")))


def daily_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the relational view at the end of each commit day of 2025."""
    shop = ShopFeed(spark, data_dir)
    return history.daily_view_totals(shop.snapshots, shop.decoded, FEED_FIRST_DAY, FEED_LAST_DAY)


def view_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes that turn the snapshot view into the current one."""
    shop = ShopFeed(spark, data_dir)
    old = reorder.relational_view(*[shop.snapshots[t] for t in (CUSTOMER, ORDER, PREFERENCE)])
    return upsert.row_changes(old, shop.relational(), "customer_id")


def customer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopFeed(spark, data_dir)
    return history.name_history(shop.snapshots[CUSTOMER], shop.decoded)


def reread_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.reread_rows(ShopFeed(spark, data_dir).history)


# -- reports over the current view -------------------------------------------


def customers_due(spark: SparkSession, data_dir: str, at_ms: int = FEED_END_MS, days: int = 7) -> DataFrame:
    """Customers whose forecast falls in the ``days`` after ``at_ms``, for reminders."""
    v = ShopFeed(spark, data_dir).relational()
    t = F.col("expected_next_order_time")
    return v.filter((t >= F.lit(at_ms)) & (t < F.lit(at_ms + days * DAY_MS))).select(
        "customer_id", "first_name", "last_name", "order_count", "expected_next_order_time"
    )


def overdue_customers(spark: SparkSession, data_dir: str, at_ms: int = FEED_END_MS) -> DataFrame:
    """Customers whose forecast passed before ``at_ms``, with whole days overdue."""
    v = ShopFeed(spark, data_dir).relational()
    t = F.col("expected_next_order_time")
    late = F.lit(at_ms) - t
    return v.filter((t != 0) & (t < F.lit(at_ms))).select(
        "customer_id", "last_order_time", "expected_next_order_time",
        ((late - F.pmod(late, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("long").alias("days_overdue"),
    )


def forecast_accuracy(spark: SparkSession, data_dir: str, at_ms: int = MID_YEAR_MS) -> DataFrame:
    """Backtest the forecasts of the view at ``at_ms`` against the first order placed after it."""
    shop = ShopFeed(spark, data_dir)
    past = shop.relational(history.changes_before(shop.decoded_all, at_ms))
    placed_after = (
        shop.live(ORDER).filter(F.col("create_time") >= F.lit(at_ms))
        .groupBy("customer_id").agg(F.min("order_time").alias("actual_next_order_time"))
    )
    out = past.filter(F.col("expected_next_order_time") != 0).join(placed_after, "customer_id", "left")
    return out.select(
        "customer_id", "expected_next_order_time", "actual_next_order_time",
        ((F.col("actual_next_order_time") - F.col("expected_next_order_time")).cast("double")
         / F.lit(float(DAY_MS))).alias("error_days"),
    )


def next_order_forecast(spark: SparkSession, data_dir: str, at_ms: int = MID_YEAR_MS) -> DataFrame:
    """Each customer's next order after ``at_ms``, predicted from what was known then.

    Also writes how far this prediction and that of the stored interval were off."""
    shop = ShopFeed(spark, data_dir)
    folder = storage.run_folder(spark, "forecast")
    known = history.changes_before(shop.decoded_all, at_ms)
    orders = storage.write_table(shop.live(ORDER, known), f"{folder}/orders")
    view = reorder.relational_view(shop.live(CUSTOMER, known), orders, shop.live(PREFERENCE, known))
    found = storage.write_table(forecast.next_orders(view, orders, at_ms), f"{folder}/predicted")
    storage.write_table(forecast.median_errors(forecast_accuracy(spark, data_dir, at_ms), found), f"{folder}/errors")
    return found


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    v = ShopFeed(spark, data_dir).relational()
    return v.filter(F.col("order_count") == 0).select("customer_id", "first_name", "last_name")


def view_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current view rows of the customers the feed touched."""
    shop = ShopFeed(spark, data_dir)
    return reconcile.lookup(shop.relational(), affected_ids(shop.decoded_all, shop.snapshots[ORDER]))


# -- current-table quality ---------------------------------------------------


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopFeed(spark, data_dir)
    return quality.orphans(shop.live(ORDER), shop.live(CUSTOMER))


def orphan_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopFeed(spark, data_dir)
    return quality.orphans(shop.live(PREFERENCE), shop.live(CUSTOMER))


def preference_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preference_anomalies(ShopFeed(spark, data_dir).live(PREFERENCE))


def order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopFeed(spark, data_dir)
    return quality.order_anomalies(shop.live(ORDER), shop.live(CUSTOMER))


def name_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.name_anomalies(ShopFeed(spark, data_dir).live(CUSTOMER))


def deleted_customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers deleted by the feed whose orders stay live."""
    shop = ShopFeed(spark, data_dir)
    gone = shop.current(CUSTOMER).filter(F.col("deleted")).select(
        F.col("id").alias("customer_id"), F.col("commit_ms").alias("deleted_at")
    )
    counts = shop.live(ORDER).groupBy("customer_id").agg(F.count(F.lit(1)).alias("live_orders"))
    return gone.join(counts, "customer_id").select("customer_id", "live_orders", "deleted_at")


def order_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order changes that moved an order from one customer to another."""
    d = ShopFeed(spark, data_dir).decoded
    moved = (F.col("tbl") == ORDER) & F.col("a_customer_id").isNotNull() & F.col("b_customer_id").isNotNull() & (
        F.col("a_customer_id") != F.col("b_customer_id"))
    return d.filter(moved).select(
        "seq", F.col("key").alias("order_id"), F.col("b_customer_id").alias("from_customer_id"),
        F.col("a_customer_id").alias("to_customer_id"), "commit_ms",
    )


def order_stats_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder.order_stats(ShopFeed(spark, data_dir).live(ORDER)).select(
        F.col("customer_id").cast("long").alias("customer_id"), F.col("order_count").cast("long"),
        "first_order_time", "last_order_time",
    )


def order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder.order_frequency(ShopFeed(spark, data_dir).live(ORDER))


def frequency_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ordering customer's estimated interval into the preference table."""
    shop = ShopFeed(spark, data_dir)
    out = upsert.upsert(shop.live(PREFERENCE), reorder.order_frequency(shop.live(ORDER)), "customer_id")
    return storage.write_table(out, f"{storage.run_folder(spark, 'preferences')}/{PREFERENCE}")


def approx_order_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.gap_quantiles(quality.order_gaps(ShopFeed(spark, data_dir).live(ORDER)))


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed and the customer snapshot without the names of deleted customers; returns the feed's records."""
    feed, folder = read_feed(spark, data_dir), storage.run_folder(spark, "erased")
    fates = storage.write_table(erase.customer_fates(feed), f"{folder}/fates")
    feed, customers = erase.without_deleted_names(feed, read_table(spark, data_dir, CUSTOMER), fates)
    storage.write_table(customers, f"{folder}/{CUSTOMER}.parquet")
    return storage.write_table(feed, f"{folder}/change_feed.parquet").select(
        "seq", "op", F.col("source.db").alias("db"), F.col("source.table").alias("tbl"), F.col("source.ts_ms").alias("commit_ms"),
        "before", "after", "arrived_at")


# -- feed monitoring ---------------------------------------------------------


def feed_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.daily_counts(ShopFeed(spark, data_dir).feed)


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.arrival_lag(ShopFeed(spark, data_dir).feed)


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.late_changes(changes.dedupe_feed(ShopFeed(spark, data_dir).feed))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.duplicate_deliveries(ShopFeed(spark, data_dir).feed)


def lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes whose picture of the row before contradicts what the earlier log left."""
    shop = ShopFeed(spark, data_dir)
    return changes.lost(changes.whole_images(shop.allowed), changes.snapshot_changes(*[shop.snapshots[t] for t in (CUSTOMER, ORDER, PREFERENCE)]))


def busiest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.busiest(ShopFeed(spark, data_dir).routed)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.active_customers(ShopFeed(spark, data_dir).routed)


# -- keyed writes ------------------------------------------------------------


def _stored_snapshot_view(spark: SparkSession, shop: ShopFeed, folder: str) -> DataFrame:
    view = reorder.relational_view(*[shop.snapshots[t] for t in (CUSTOMER, ORDER, PREFERENCE)])
    return storage.write_table(view, f"{folder}/generation=0")


def view_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a stored snapshot view up to date with full-row upserts and deletes."""
    shop = ShopFeed(spark, data_dir)
    folder = storage.run_folder(spark, "view")
    target = _stored_snapshot_view(spark, shop, folder)
    affected = affected_ids(shop.decoded_all, shop.snapshots[ORDER])
    fresh = shop.relational()
    delta = fresh.join(affected, "customer_id", "left_semi")
    removed = affected.join(fresh.select("customer_id"), "customer_id", "left_anti")
    return storage.write_table(upsert.upsert(target, delta, "customer_id", removed), f"{folder}/generation=1")


def upsert_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial upsert of the latest customer names into the stored snapshot view."""
    shop = ShopFeed(spark, data_dir)
    folder = storage.run_folder(spark, "view")
    target = _stored_snapshot_view(spark, shop, folder)
    feed_only = shop.decoded.filter(F.col("tbl") == CUSTOMER)
    names = reorder.latest_names(feed_only)
    out = upsert.partial_upsert(target, names, "customer_id", ["first_name", "last_name"],
                                {"order_count": 0, "last_order_time": 0, "expected_next_order_time": 0})
    return storage.write_table(out, f"{folder}/generation=1")


def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial upsert of accumulating metrics into the stored snapshot view."""
    shop = ShopFeed(spark, data_dir)
    folder = storage.run_folder(spark, "view")
    target = _stored_snapshot_view(spark, shop, folder)
    touched = shop.decoded.filter(F.col("tbl").isin(ORDER, PREFERENCE) & (F.col("op") != F.lit("d"))).select(
        F.col("a_customer_id").alias("customer_id")).distinct()
    metrics = shop.accumulating.join(touched, "customer_id", "left_semi")
    cols = ["order_count", "last_order_time", "expected_next_order_time"]
    out = upsert.partial_upsert(target, metrics, "customer_id", cols, {"first_name": "", "last_name": ""})
    return storage.write_table(out, f"{folder}/generation=1")


def jdbc_upsert(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "customer_reorder_tab",
                properties: dict[str, str] | None = None, batches: int = 4) -> DataFrame:
    """Write the relational view into a keyed database table.

    The table is first loaded with the snapshot view; then the rows that changed
    (inserts, updates, deletes) are merged in ``batches`` batches, split by key
    hash, each staged by executors and merged in one transaction. Returns the
    table read back. Without ``url`` an in-memory embedded Derby database private
    to this process is used.
    """
    if url is None:
        url, private = jdbc.private_database()
        properties = private | (properties or {})
    shop = ShopFeed(spark, data_dir)
    folder = storage.run_folder(spark, "view")
    old = _stored_snapshot_view(spark, shop, folder)
    cols = VIEW_COLUMNS[1:]
    jdbc.ensure_tables(spark, url, table, properties=properties)
    jdbc.merge_batch(spark, url, table, "customer_id", cols, 0, old.withColumn("change", F.lit("insert")), properties)
    delta = storage.write_table(upsert.row_changes(old, shop.relational(), "customer_id"), f"{folder}/changes")
    part = F.pmod(F.xxhash64("customer_id"), F.lit(batches))
    for b in range(batches):
        jdbc.merge_batch(spark, url, table, "customer_id", cols, b + 1, delta.filter(part == b), properties)
    return jdbc.read_view(spark, url, table, properties)


def mysql_view_script(spark: SparkSession, data_dir: str, table: str = "customer_reorder_tab") -> DataFrame:
    """The accumulating view as MySQL upsert statements, for a server that the job can't reach.

    One statement per customer for the names and one for the metrics, each where a change carries them."""
    shop = ShopFeed(spark, data_dir)
    owner = F.when(F.col("tbl") == CUSTOMER, F.col("key")).otherwise(F.col("a_customer_id"))
    part = F.when(F.col("tbl") == CUSTOMER, F.lit("names")).otherwise(F.lit("metrics"))
    seen = changes.drop_deletes(shop.history).select(owner.alias("customer_id"), part.alias("part")).distinct()
    rows = shop.accumulating.join(seen, "customer_id")
    names, metrics = (jdbc.mysql_upsert(table, "customer_id", VIEW_PARTS[p], rows) for p in ("names", "metrics"))
    return rows.select("customer_id", "part", F.when(F.col("part") == "names", names).otherwise(metrics).alias("statement"))


def log_gap_repair(spark: SparkSession, data_dir: str, lost_from_ms: int = MID_YEAR_MS) -> DataFrame:
    """Replace log that was purged before it was read: the changes, deletes included, that lead
    from the stored tables to a fresh snapshot.

    The stored tables end where the log is lost; the tables over the whole feed stand for the fresh snapshot.
    Also writes the repaired tables and the view over them."""
    shop = ShopFeed(spark, data_dir)
    folder = storage.run_folder(spark, "repair")
    known = shop.decoded_all.filter(F.col("commit_ms") < lost_from_ms)
    found, repaired = [], {}
    for t in TABLES:
        stored = storage.write_table(shop.live(t, known), f"{folder}/stored/{t}")
        fresh = storage.write_table(shop.live(t), f"{folder}/fresh/{t}")
        missed = storage.write_table(changes.between_snapshots(stored, fresh, t), f"{folder}/missed/{t}")
        repaired[t] = storage.write_table(changes.apply_missed(stored, missed, t), f"{folder}/repaired/{t}")
        found.append(missed)
    old = storage.write_table(reorder.relational_view(*[spark.read.parquet(f"{folder}/stored/{t}")
                                                        for t in (CUSTOMER, ORDER, PREFERENCE)]), f"{folder}/view/generation=0")
    new = reorder.relational_view(*[repaired[t] for t in (CUSTOMER, ORDER, PREFERENCE)])
    delta = storage.write_table(upsert.row_changes(old, new, "customer_id"), f"{folder}/view_changes")
    gone = F.col("change") == "delete"
    storage.write_table(upsert.upsert(old, delta.filter(~gone), "customer_id", delta.filter(gone).select("customer_id")),
                        f"{folder}/view/generation=1")
    return found[0].unionByName(found[1]).unionByName(found[2])


# -- reconciliation ----------------------------------------------------------


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relational (expected) against accumulating (actual) rows: first difference per key."""
    shop = ShopFeed(spark, data_dir)
    return reconcile.mismatches(shop.relational(), shop.accumulating)


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopFeed(spark, data_dir)
    expected = shop.relational()
    return reconcile.summary(expected, reconcile.mismatches(expected, shop.accumulating))


def reconcile_sample(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    shop = ShopFeed(spark, data_dir)
    return reconcile.sample(reconcile.mismatches(shop.relational(), shop.accumulating), 10, seed)


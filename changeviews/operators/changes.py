"""Decode change records, quarantine bad ones, and fold changes into current rows.

All steps are narrow column expressions except the ones that must group:
``dedupe_feed`` (one row per log position) and ``current_rows`` (latest change per
table key). Both group on well-spread keys -- a log position or a row key -- so no
hot customer can concentrate them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeviews.functions.images import split_checked, typed, with_checked_images
from changeviews.tables import AFTER_COLUMNS, BEFORE_COLUMNS, CUSTOMER, ORDER, PREFERENCE, TABLES

KNOWN_OPS = ("c", "u", "d", "r")

DECODED_COLUMNS = [
    "seq", "tbl", "op", "key", "is_create", "commit_ms",
    *[f"a_{c}" for c, _ in AFTER_COLUMNS],
    *[f"b_{c}" for c, _ in BEFORE_COLUMNS],
]


def _checked(allowed: DataFrame) -> DataFrame:
    """Parse both images once; attach typed fields and the rejection reason.

    The reason is that of the main image: ``before`` for deletes, else ``after``.
    An order image's optional ``channel`` field is extracted on the way.
    """
    chk = with_checked_images(allowed, {"a": "after", "b": "before"}, {"channel": "string"})
    main_is_before = F.col("op") == F.lit("d")
    return chk.select(
        *[F.col(c) for c in chk.columns],
        F.when(main_is_before, F.col("_bproblem")).otherwise(F.col("_aproblem")).alias("reason"),
    )


def _has_column(column: str):
    """True for records whose table declares ``column``; other tables' fields are ignored."""
    owners = [name for name, spec in TABLES.items() if column in spec.column_names]
    return F.col("tbl").isin(owners)


def _decoded_columns(extra: tuple[str, ...]) -> list:
    a_ok = F.col("_aproblem").isNull()
    b_ok = F.col("_bproblem").isNull()
    is_delete = F.col("op") == F.lit("d")

    def main(c: str):
        return F.when(is_delete, F.col(typed("b", c))).otherwise(F.col(typed("a", c)))

    key = F.when(F.col("tbl") == PREFERENCE, main("customer_id")).otherwise(main("id"))
    cols = [F.col("seq"), F.col("tbl"), F.col("op"), key.alias("key"),
            F.col("op").isin("c", "r").alias("is_create"), F.col("commit_ms")]
    for c, _ in AFTER_COLUMNS:
        cols.append(F.when(a_ok & _has_column(c), F.col(typed("a", c))).alias(f"a_{c}"))
    for c, _ in BEFORE_COLUMNS:
        cols.append(F.when(b_ok & _has_column(c), F.col(typed("b", c))).alias(f"b_{c}"))
    return cols + [F.col(e) for e in extra]


def _checked_columns() -> list:
    channel = F.when((F.col("tbl") == ORDER) & F.col("_aproblem").isNull(), F.col(typed("a", "channel")))
    return _decoded_columns(("arrived_at",)) + [channel.alias("a_channel")]


def check_all(allowed: DataFrame) -> DataFrame:
    """Every allowed record with its verdict, repeats kept.

    Valid records have the columns of ``decode_all`` and a null ``reason``; rejected
    ones have a ``reason`` and, as ``record``, the image text exactly as received.
    Write this once where both the changes and the quarantine are wanted.
    """
    image = F.when(F.col("op") == F.lit("d"), F.col("before")).otherwise(F.col("after"))
    record = F.when(F.col("reason").isNotNull(), image)
    return _checked(allowed).select(*_checked_columns(), "reason", record.alias("record"))


def valid(checked: DataFrame) -> DataFrame:
    """The typed changes of a written ``check_all`` table, repeats kept."""
    return checked.filter(F.col("reason").isNull()).drop("reason", "record")


def rejected(checked: DataFrame) -> DataFrame:
    """The records of ``check_all`` that can't be decoded, with reason and record; works on streams."""
    columns = ("seq", "tbl", "op", "arrived_at", "reason", "record")
    return split_checked(checked, F.col("reason").isNotNull(), [F.col(c) for c in columns])


def quarantine(checked: DataFrame) -> DataFrame:
    """One row per change that no delivery carried intact: seq, tbl, op, reason, record.

    ``checked`` is a written ``check_all`` table. A change with one good copy is
    decoded, so its damaged copies are left out; of several bad copies the earliest counts.
    Unknown op letters with a good image are not invalid; they count as updates.
    """
    good = checked.filter(F.col("reason").isNull()).select("seq")
    # Nearly all positions are good ones: too many to send to every executor, though they take little room in files.
    bad = checked.filter(F.col("reason").isNotNull()).join(good.hint("merge"), "seq", "left_anti")
    first = bad.groupBy("seq").agg(F.min(F.struct("arrived_at", "tbl", "op", "reason", "record")).alias("r"))
    return first.select("seq", "r.tbl", "r.op", "r.reason", "r.record")


def decode_all(allowed: DataFrame) -> DataFrame:
    """Typed changes for every valid allowed record, repeats kept.

    Adds ``arrived_at`` and ``a_channel`` (an order image's sales channel as sent)
    to the decoded columns. The caller removes repeats where they matter.
    """
    return split_checked(_checked(allowed), F.col("reason").isNull(), _checked_columns())


def whole_images(allowed: DataFrame) -> DataFrame:
    """``seq``, ``tbl``, ``op``, ``key`` and the rows ``after`` and ``before`` of every valid change, one per log position.

    A row is a struct of ``AFTER_COLUMNS``, null if its image is absent or lacks a valid value for a column.
    Where deliveries of a change differ, each row comes from the first that carries it.
    """
    def row(prefix: str):
        fields = [F.when(_has_column(c), F.col(typed(prefix, c))).alias(c) for c, _ in AFTER_COLUMNS]
        return F.when(F.col(f"_{prefix}problem").isNull(), F.struct(*fields))

    def first(image: str):
        return F.min_by(image, F.when(F.col(image).isNotNull(), F.col("arrived_at"))).alias(image)

    sent = _checked(allowed).select("seq", "tbl", "op", "arrived_at", row("a").alias("after"), row("b").alias("before"))
    found = sent.groupBy("seq").agg(F.min_by("tbl", "arrived_at").alias("tbl"), F.min_by("op", "arrived_at").alias("op"), first("after"), first("before"))
    main = F.when(F.col("op") == F.lit("d"), F.col("before")).otherwise(F.col("after"))
    key = F.when(F.col("tbl") == PREFERENCE, main["customer_id"]).otherwise(main["id"])
    return found.select("seq", "tbl", "op", key.alias("key"), "after", "before").filter("key IS NOT NULL")


def lost(images: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Changes that contradict what the log before them left, so that something in between must be missing.

    ``images`` comes from ``whole_images``, ``snapshot`` from ``snapshot_changes``. An insert claims that there was no row,
    a row read again that it was as it is now, and any other change what its ``before`` says, if it says anything.
    ``issue`` tells whether a row ``exists`` against the claim, is ``missing`` or ``differs``; ``last_seq`` is the key's
    change before. A row key has few changes, so they are compared in a window.
    """
    stored = snapshot.select("seq", "tbl", "op", "key", F.struct(*[F.col(f"a_{c}").alias(c) for c, _ in AFTER_COLUMNS]).alias("after"),
                             F.lit(None).cast(images.schema["before"].dataType).alias("before"))
    of_key = Window.partitionBy("tbl", "key").orderBy("seq")
    left = F.when(F.col("op") != F.lit("d"), F.col("after"))
    both = images.unionByName(stored).withColumns({"last_seq": F.lag("seq").over(of_key), "stored": F.lag(left).over(of_key)})
    claim = F.when(F.col("op") == F.lit("r"), F.col("after")).otherwise(F.col("before"))
    issue = F.when(F.col("op") == F.lit("c"), F.when(F.col("stored").isNotNull(), F.lit("exists"))).when(
        claim.isNotNull(), F.when(F.col("stored").isNull(), F.lit("missing")).when(~claim.eqNullSafe(F.col("stored")), F.lit("differs")))
    return both.filter("seq > 0").select("seq", "tbl", "key", issue.alias("issue"), "last_seq").filter("issue IS NOT NULL")


def one_per_seq(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows with the same ``seq`` are the same change."""
    return df.dropDuplicates(["seq"])


def decode(allowed: DataFrame) -> DataFrame:
    """One typed row per valid change (log position); see ``DECODED_COLUMNS``."""
    return one_per_seq(decode_all(allowed).select(DECODED_COLUMNS + ["a_channel"]))


def drop_deletes(decoded: DataFrame) -> DataFrame:
    """Accumulating mode keeps only changes that carry a new row."""
    return decoded.filter(F.col("op") != F.lit("d"))


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per log position of the raw feed, with first arrival and delivery count.

    Repeats should be identical except for ``arrived_at``; each field is taken
    from the earliest delivery that carries it, so a damaged copy cannot blank it.
    """
    def earliest(c):
        return F.min_by(c, F.when(c.isNotNull(), F.col("arrived_at")))

    return feed.groupBy("seq").agg(
        earliest(F.col("op")).alias("op"),
        earliest(F.col("source.db")).alias("db"),
        earliest(F.col("source.table")).alias("tbl"),
        earliest(F.col("before")).alias("before"),
        earliest(F.col("after")).alias("after"),
        earliest(F.col("source.ts_ms")).alias("commit_ms"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.count(F.lit(1)).cast("int").alias("deliveries"),
    )


def route(decoded: DataFrame) -> DataFrame:
    """Split changes into the customer-name route and the metrics route.

    ``customer_id`` is the customer key for names; for metrics the after image's
    customer_id, or the before image's for deletes.
    """
    is_names = F.col("tbl") == CUSTOMER
    customer = F.when(is_names, F.col("key")).otherwise(F.coalesce("a_customer_id", "b_customer_id"))
    return decoded.select(
        "seq",
        F.when(is_names, F.lit("names")).otherwise(F.lit("metrics")).alias("route"),
        customer.alias("customer_id"),
        "tbl",
        "op",
        *[c for c in ("commit_ms",) if c in decoded.columns],
    )


def snapshot_changes(customers: DataFrame, orders: DataFrame, preferences: DataFrame) -> DataFrame:
    """The snapshot tables as snapshot-read changes (op ``r``, seq 0, after columns)."""
    parts = []
    for name, df in ((CUSTOMER, customers), (ORDER, orders), (PREFERENCE, preferences)):
        spec = TABLES[name]
        cols = [F.lit(0).cast("long").alias("seq"), F.lit(name).alias("tbl"), F.lit("r").alias("op"),
                F.col(spec.key).cast("long").alias("key"), F.lit(True).alias("is_create")]
        for c, kind in AFTER_COLUMNS:
            typ = {"long": "long", "int": "int", "string": "string"}[kind]
            cols.append((F.col(c) if c in spec.column_names else F.lit(None)).cast(typ).alias(f"a_{c}"))
        parts.append(df.select(cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bootstrap(snapshot: DataFrame, decoded: DataFrame) -> DataFrame:
    """Snapshot-read changes ahead of the log, unioned with the decoded feed."""
    cols = ["seq", "tbl", "op", "key", "is_create"] + [f"a_{c}" for c, _ in AFTER_COLUMNS]
    return snapshot.select(*cols, F.lit(True).alias("snapshot")).unionByName(
        decoded.select(*cols, F.lit(False).alias("snapshot"))
    )


def current_rows(snapshot: DataFrame, decoded: DataFrame, table: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Latest version of every key of ``table``, tombstones included.

    ``snapshot`` holds the table's rows (seq 0); ``decoded`` any valid changes,
    repeats allowed (the maximum is insensitive to them). The highest ``seq`` wins;
    a delete leaves ``deleted = true``. One group per row key, each aggregate a
    fixed-width ``max_by`` so Spark can hash-aggregate and combine map-side.

    Output: table columns, any ``extra`` a_ columns, ``seq``, ``commit_ms`` (null
    for snapshot rows) and ``deleted``.
    """
    spec = TABLES[table]
    snap = snapshot.select(
        *[F.col(c) for c in spec.column_names],
        *[F.lit(None).cast("string").alias(e) for e in extra],
        F.lit(0).cast("long").alias("seq"),
        F.lit(None).cast("long").alias("commit_ms"),
        F.lit(False).alias("deleted"),
    )
    ch = decoded.filter(F.col("tbl") == table)
    is_delete = F.col("op") == F.lit("d")
    ch = ch.select(
        *[F.when(~is_delete, F.col(f"a_{c}")).alias(c) if c != spec.key else F.col("key").alias(c)
          for c in spec.column_names],
        *[F.col(e) for e in extra],
        "seq",
        F.col("commit_ms"),
        is_delete.alias("deleted"),
    )
    both = snap.unionByName(ch)
    aggs = [F.max_by(c, "seq").alias(c) for c in spec.column_names if c != spec.key]
    aggs += [F.max_by(e, "seq").alias(e) for e in extra]
    aggs += [F.max("seq").alias("seq"), F.max_by("commit_ms", "seq").alias("commit_ms"),
             F.max_by("deleted", "seq").alias("deleted")]
    return both.groupBy(spec.key).agg(*aggs).select(*spec.column_names, *extra, "seq", "commit_ms", "deleted")


def live(current: DataFrame, table: str) -> DataFrame:
    """The live rows of a current table, tombstones left out."""
    return current.filter(~F.col("deleted")).select(*TABLES[table].column_names)


def between_snapshots(stored: DataFrame, fresh: DataFrame, table: str) -> DataFrame:
    """The net changes that lead from one state of ``table`` to a later one: ``op`` c, u or d per
    differing key, with the row after (``a_``) and before (``b_``) in the columns of decoded changes."""
    spec = TABLES[table]
    old = stored.select(F.col(spec.key).alias("key"), F.struct(*spec.column_names).alias("b"))
    new = fresh.select(F.col(spec.key).alias("key"), F.struct(*spec.column_names).alias("a"))
    op = F.when(F.col("b").isNull(), F.lit("c")).when(F.col("a").isNull(), F.lit("d")).otherwise(F.lit("u"))

    def fields(side: str, columns) -> list:
        return [(F.col(side)[c] if c in spec.column_names else F.lit(None)).cast(kind).alias(f"{side}_{c}") for c, kind in columns]

    return old.join(new, "key", "full").filter(~F.col("a").eqNullSafe(F.col("b"))).select(
        F.lit(table).alias("tbl"), F.col("key").cast("long").alias("key"), op.alias("op"),
        *fields("a", AFTER_COLUMNS), *fields("b", BEFORE_COLUMNS))


def apply_missed(stored: DataFrame, missed: DataFrame, table: str) -> DataFrame:
    """``stored`` with the changes of ``between_snapshots`` applied."""
    spec = TABLES[table]
    kept = stored.join(missed.select(F.col("key").alias(spec.key)), spec.key, "left_anti")
    new = missed.filter(F.col("op") != F.lit("d")).select(*[F.col(f"a_{c}").alias(c) for c in spec.column_names])
    return kept.select(*spec.column_names).unionByName(new)

"""The data model: the three keyed source tables and the view they feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One day in epoch milliseconds, as a 64-bit value.
DAY_MS = 86_400_000

CUSTOMER = "customer_tab"
ORDER = "order_tab"
PREFERENCE = "customer_preference_tab"


@dataclass(frozen=True)
class TableSpec:
    """A keyed table: its name, key column and (column, kind) pairs.

    ``kind`` is ``long``, ``int`` or ``string``; every column is required.
    """

    name: str
    key: str
    columns: tuple[tuple[str, str], ...]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def schema(self) -> StructType:
        kinds = {"long": LongType(), "int": IntegerType(), "string": StringType()}
        return StructType([StructField(c, kinds[k], False) for c, k in self.columns])


TABLES: dict[str, TableSpec] = {
    CUSTOMER: TableSpec(
        CUSTOMER, "id", (("id", "long"), ("first_name", "string"), ("last_name", "string"))
    ),
    ORDER: TableSpec(
        ORDER,
        "id",
        (("id", "long"), ("customer_id", "long"), ("order_time", "long"), ("create_time", "long")),
    ),
    PREFERENCE: TableSpec(PREFERENCE, "customer_id", (("customer_id", "long"), ("frequency", "int"))),
}

# Columns carried for the after image (a_) and the before image (b_) of a decoded change.
AFTER_COLUMNS = [
    ("id", "long"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("customer_id", "long"),
    ("order_time", "long"),
    ("create_time", "long"),
    ("frequency", "int"),
]
BEFORE_COLUMNS = [("id", "long"), ("customer_id", "long"), ("order_time", "long"), ("frequency", "int")]

# The change feed as a log-based capture connector lands it.
SOURCE_SCHEMA = StructType(
    [
        StructField("connector", StringType()),
        StructField("db", StringType()),
        StructField("table", StringType()),
        StructField("ts_ms", LongType()),
        StructField("snapshot", StringType()),
        StructField("file", StringType()),
        StructField("pos", LongType()),
        StructField("row", IntegerType()),
    ]
)
FEED_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("op", StringType()),
        StructField("source", SOURCE_SCHEMA),
        StructField("before", StringType()),
        StructField("after", StringType()),
        StructField("ts_ms", LongType()),
        StructField("arrived_at", TimestampType()),
    ]
)

VIEW_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "order_count",
    "last_order_time",
    "expected_next_order_time",
]
# The view's columns by the changes that feed them: customers, and orders with preferences.
VIEW_PARTS = {"names": VIEW_COLUMNS[1:3], "metrics": VIEW_COLUMNS[3:]}
VIEW_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("order_count", IntegerType()),
        StructField("last_order_time", LongType()),
        StructField("expected_next_order_time", LongType()),
    ]
)

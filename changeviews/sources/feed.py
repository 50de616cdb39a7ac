"""Read the change feed and the snapshot tables with explicit schemas.

The feed is stored as Parquet in the shape a log-based capture connector writes it
(see ``changeviews.tables.FEED_SCHEMA``). Reading with the declared schema keeps
column pruning and predicate pushdown at the scan: the allow-list below becomes a
pushed filter on ``source.db`` and ``source.table``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews.tables import FEED_SCHEMA, TABLES

SHOP_DB = "shop"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str = "change_feed") -> DataFrame:
    """The change feed table ``name`` under ``data_dir``, read with the feed schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A snapshot table under ``data_dir`` with its declared column types."""
    spec = TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([F.col(c).cast(f.dataType) for c, f in zip(spec.column_names, spec.schema().fields)])


def allowed_predicate(db: str = SHOP_DB, tables: Iterable[str] = tuple(TABLES)) -> Column:
    """True for records of the wanted database and tables; exact, case-sensitive."""
    return (F.col("source.db") == F.lit(db)) & F.col("source.table").isin(list(tables))


def allow_list(feed: DataFrame, db: str = SHOP_DB, tables: Iterable[str] = tuple(TABLES)) -> DataFrame:
    """Keep records of ``db`` and ``tables`` only, repeats included, before any decoding.

    Output: seq, op, db, tbl, before, after, arrived_at, commit_ms.
    """
    return feed.filter(allowed_predicate(db, tables)).select(
        "seq",
        "op",
        F.col("source.db").alias("db"),
        F.col("source.table").alias("tbl"),
        "before",
        "after",
        "arrived_at",
        F.col("source.ts_ms").alias("commit_ms"),
    )

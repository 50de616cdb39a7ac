"""The first load of a running database: its tables are read in chunks while changes go on.

A chunk takes a while to read, and each of its rows is read at some moment that nobody knows. But
the log is complete, so every change committed from the start of the reading to its end is known.
Where a row has such a change, the last one says how it stands at the end; where it has none, it
stands as it was read. From there on the chunk follows the log like any other table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeviews.storage import write_table
from changeviews.tables import AFTER_COLUMNS, TABLES

VALUES = [f"a_{c}" for c, _ in AFTER_COLUMNS]


def chunk_rows(rows: DataFrame, table: str) -> DataFrame:
    """A table's rows in the layout that all tables share: ``tbl``, ``key`` and the columns of an after image."""
    spec = TABLES[table]
    return rows.select(F.lit(table).alias("tbl"), F.col(spec.key).alias("key"),
                       *((F.col(c) if c in spec.column_names else F.lit(None)).cast(kind).alias(f"a_{c}") for c, kind in AFTER_COLUMNS))


def caught_up(rows: DataFrame, log: DataFrame) -> DataFrame:
    """``rows`` as they stand after the valid changes in ``log``, which win over what was read."""
    last = log.groupBy("tbl", "key").agg(F.max_by(F.struct("op", *VALUES), "seq").alias("r"))
    kept = rows.join(last, ["tbl", "key"], "left_anti")
    return kept.unionByName(last.where(F.col("r.op") != "d").select("tbl", "key", *(F.col(f"r.{c}").alias(c) for c in VALUES)))


def load(read: Callable[[int], DataFrame], log: Callable[[int], DataFrame], chunks: int, folder: str) -> DataFrame:
    """Read the chunks one after another; each is written as it stands at its end, with its number as ``chunk``.

    ``read`` gives the rows of a chunk, ``log`` the valid changes of its rows that were committed while it was read."""
    for chunk in range(chunks):
        write_table(caught_up(read(chunk), log(chunk)), f"{folder}/chunks/chunk={chunk}")
    found = read(0).sparkSession.read.parquet(f"{folder}/chunks")
    return found.select("tbl", "key", F.col("chunk").cast("int"), *VALUES)

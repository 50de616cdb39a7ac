"""Where jobs write their tables: a fresh folder under the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a shared folder that every executor can
reach; jobs write their current tables, views and stream checkpoints below it, so a
lost executor never takes state with it. When the setting is absent, a local session
gets a private folder, made once and recorded on it; on a cluster that is an error,
because each executor would write to its own disk.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="changeviews-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; never reused, so nothing needs removing."""
    return f"{checkpoint_root(spark)}/changeviews/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back (lineage cut)."""
    out = df if partitions is None else df.coalesce(partitions)
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

"""Materialized views kept fresh from change-data-capture feeds, on Spark.

The package turns a log-based change feed of a small shop database (customers,
orders and each customer's reorder interval) into current tables and a per-customer
reorder view, in batch and as Structured Streaming jobs:

* ``sources``   -- reading the feed and the snapshot tables with explicit schemas.
* ``functions`` -- column expressions: image validation, day arithmetic, forecasts.
* ``operators`` -- DataFrame -> DataFrame building blocks (decode, current rows,
  views, keyed upserts, reconciliation, feed monitoring).
* ``plans``     -- whole jobs over a data folder, one function per job.
* ``streaming`` -- the continuous versions of the jobs.
"""

from changeviews.tables import DAY_MS, TABLES

__all__ = ["DAY_MS", "TABLES"]

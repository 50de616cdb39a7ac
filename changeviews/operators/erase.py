"""Removing the names of deleted customers from the stored change feed and snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeviews.operators import changes
from changeviews.sources.feed import SHOP_DB, allow_list, allowed_predicate
from changeviews.tables import CUSTOMER


def customer_fates(feed: DataFrame) -> DataFrame:
    """``seq``, ``key``, whether the customer is ``erased`` and whether this is its ``last`` change, for valid customer changes.

    A customer whose last change is a delete is erased; one inserted again later isn't.
    """
    valid = changes.decode_all(allow_list(feed, SHOP_DB, [CUSTOMER])).select("seq", "key", "op").distinct()
    ends = valid.groupBy("key").agg(F.max("seq").alias("end"), F.max_by("op", "seq").alias("end_op"))
    return valid.join(ends, "key").select("seq", "key", (F.col("end_op") == "d").alias("erased"), (F.col("seq") == F.col("end")).alias("last"))


def without_deleted_names(feed: DataFrame, customers: DataFrame, fates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The feed and the customer snapshot without the names of erased customers; ``fates`` is a written ``customer_fates``.

    Every delivery of an erased customer's last delete stays, with empty names, so that all views come out as
    before. Customer records that can't be decoded go, since nobody can tell whose names they hold.
    """
    is_customer = allowed_predicate(SHOP_DB, [CUSTOMER])
    found = feed.filter(is_customer).join(fates, "seq").filter("NOT erased OR last")
    blank = F.concat(F.lit('{"id":'), F.col("key").cast("string"), F.lit(',"first_name":"","last_name":""}'))
    found = found.withColumns({
        "before": F.when(F.col("erased"), blank).otherwise(F.col("before")),
        "after": F.when(~F.col("erased"), F.col("after"))})
    gone = fates.filter("erased AND last").select(F.col("key").alias("id"))
    return feed.filter(~is_customer).unionByName(found.select(feed.columns)), customers.join(gone, "id", "left_anti")

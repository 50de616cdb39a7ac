"""When each customer will order next, from the rhythm of its past orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeviews.tables import DAY_MS


def next_orders(view: DataFrame, orders: DataFrame, at_ms: int) -> DataFrame:
    """``customer_id`` and ``predicted_next_order_time``, never before ``at_ms``, for the rows of ``view`` with orders.

    The average gap between a customer's orders is added to the latest one until ``at_ms`` has passed. Three
    aggregates give it, so a customer with very many orders is no burden. Where there are no two orders at
    different times, the median of the others' gaps is taken. Orders whose time was never set don't count.
    """
    t = F.col("order_time")
    seen = orders.filter(t != 0).groupBy("customer_id").agg(
        F.max(t).alias("last"), ((F.max(t) - F.min(t)) / F.nullif(F.count(t) - 1, F.lit(0))).alias("gap"))
    seen = seen.withColumn("gap", F.when(F.col("gap") > 0, F.greatest("gap", F.lit(float(DAY_MS)))))
    usual = seen.agg(F.percentile_approx("gap", 0.5)).first()[0] or float(DAY_MS)
    gap, last = F.coalesce("gap", F.lit(usual)), F.coalesce("last", F.lit(at_ms))
    steps = F.greatest(F.lit(1), F.ceil((F.lit(at_ms) - last) / gap))
    predicted = F.greatest(F.lit(at_ms), (last + steps * gap).cast("long"))
    return view.filter("order_count > 0").join(seen, "customer_id", "left").select(
        "customer_id", predicted.alias("predicted_next_order_time"))


def median_errors(accuracy: DataFrame, predicted: DataFrame) -> DataFrame:
    """One row: how many days the stored interval and the prediction are off, as medians over the same customers."""
    actual = F.col("actual_next_order_time")

    def off(forecast: str):
        return F.percentile_approx(F.abs(F.col(forecast) - actual) / DAY_MS, 0.5)

    return accuracy.filter(actual.isNotNull()).join(predicted, "customer_id").agg(
        F.count("*").alias("customers"), off("expected_next_order_time").alias("stored_interval_days"),
        off("predicted_next_order_time").alias("prediction_days"))

"""Epoch-millisecond arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeviews.tables import DAY_MS


def day_number(ms: Column) -> Column:
    """UTC day number (days since 1970-01-01) of an epoch-millisecond value, floored."""
    ms = ms.cast("long")
    return ((ms - F.pmod(ms, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("long")


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(day_number(ms).cast("int"))


def timestamp_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, floored."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("long")


def forecast(last_order_time: Column, frequency: Column, has_order: Column) -> Column:
    """Relational forecast: last + frequency days in 64 bits, or 0 when there is no
    order or the frequency is 0 or unknown. A negative frequency gives a time
    before the last order."""
    freq = F.coalesce(frequency.cast("long"), F.lit(0))
    return F.when(has_order & (freq != 0), last_order_time + freq * F.lit(DAY_MS)).otherwise(F.lit(0).cast("long"))


def positive_forecast(last_order_time: Column, frequency: Column) -> Column:
    """Accumulating forecast: last + frequency days only when both are above 0."""
    freq = frequency.cast("long")
    return F.when((freq > 0) & (last_order_time > 0), last_order_time + freq * F.lit(DAY_MS)).otherwise(
        F.lit(0).cast("long")
    )

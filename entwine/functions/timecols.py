"""Time arithmetic on zone-less timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, both ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", start, end)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts.cast("timestamp_ntz"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("int")


def time_bucket(ts: Column, width_micros: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts``."""
    return F.floor(epoch_micros(ts) / F.lit(width_micros)).cast("long")


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive ``datetime`` (or ISO text), independent of the
    session and process time zones."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")

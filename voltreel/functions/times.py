"""Conversions for UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_seconds, unix_micros, window

HOUR = 3_600
DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds(utc_time: Column) -> Column:
    """Return seconds since the Unix epoch as an exact decimal, including fractional seconds."""
    return (utc_time - expr(_EPOCH)).cast("decimal(20, 6)")


def to_instant(utc_time: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP_LTZ``, the type that watermarks require."""
    return timestamp_seconds(epoch_seconds(utc_time))


def to_utc_time(instant: Column) -> Column:
    """Convert a ``TIMESTAMP_LTZ`` to a UTC ``TIMESTAMP_NTZ``."""
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)


def window_start(utc_time: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window. Drops rows with a null timestamp."""
    return window(utc_time, f"{seconds} seconds")["start"]

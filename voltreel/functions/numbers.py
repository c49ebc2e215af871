"""Numeric helpers for columns that may hold null, NaN or infinities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    try_divide,
    when,
)


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    infinity = lit(float("inf")).cast("float")
    return (value > -infinity) & (value < infinity)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), value)


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide in integer arithmetic, truncating towards zero; return null if ``divisor`` is zero."""
    return call_function("div", dividend, nullif(lit(divisor), lit(0)))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(100.0 * part, total)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the non-null ``value`` to the range [``lower``, ``upper``]."""
    return least(greatest(value, lit(lower)), lit(upper))


def format_mean(total: Column, count: Column) -> Column:
    """Format the mean of 32-bit integers to one decimal place, rounding half away from zero.

    Uses integer arithmetic because a quotient such as 4.35 has no exact binary representation
    and could round either way. A negative mean that rounds to zero is formatted as ``-0.0``.
    Returns null if ``total`` is null or ``count`` is zero.
    """
    abs_total = F.abs(total.cast("decimal(20, 0)"))
    tenths = integer_divide(abs_total * 20 + count, 2 * count)
    sign = when(total < 0, "-").otherwise("")
    return concat(sign, integer_divide(tenths, 10), lit("."), tenths % 10)

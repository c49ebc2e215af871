"""Column expressions for validating and generating UUID strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lower, lpad, shiftright

UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)

# Number of 100 ns ticks between the RFC 4122 epoch (1582-10-15) and the Unix epoch.
TICKS_BEFORE_EPOCH = 122_192_928_000_000_000
_MULTICAST_BIT = 1 << 40


def is_uuid(text: Column) -> Column:
    """Check for the exact 8-4-4-4-12 hex format, ignoring case. Returns false for null."""
    return text.isNotNull() & text.rlike(UUID_PATTERN)


def time_uuid(ticks: Column, writer_id: Column) -> Column:
    """Build a version 1 UUID from a timestamp in 100 ns ticks since the Unix epoch.

    ``writer_id`` must be below 2**54. It fills the clock sequence and node fields, so two UUIDs
    are equal only if both arguments match. The multicast bit marks the node as not a MAC address.
    """
    timestamp = ticks + TICKS_BEFORE_EPOCH
    fields = [
        (_extract_bits(timestamp, 0, 32), 8),
        (_extract_bits(timestamp, 32, 16), 4),
        (_extract_bits(timestamp, 48, 12) + 0x1000, 4),
        (_extract_bits(writer_id, 40, 14) + 0x8000, 4),
        (_extract_bits(writer_id, 0, 40) + _MULTICAST_BIT, 12),
    ]
    return lower(
        concat_ws("-", *(lpad(F.hex(field), width, "0") for field, width in fields))
    )


def _extract_bits(value: Column, start: int, width: int) -> Column:
    return shiftright(value.cast("bigint"), start).bitwiseAND((1 << width) - 1)

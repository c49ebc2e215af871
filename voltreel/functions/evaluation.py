"""Expressions that depend on how Spark evaluates a plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, monotonically_increasing_id, struct


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap columns in a generator so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which multiplies the cost of parsing. The generator blocks this predicate pushdown.
    """
    return inline(array(struct(*columns)))


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)

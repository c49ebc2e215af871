"""Fixed-size mergeable sketches. Each task emits one per group, regardless of row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    hll_sketch_agg,
    kll_sketch_agg_float,
    kll_sketch_get_quantile_float,
    lit,
    when,
    xxhash64,
)

# 2**14 registers give a standard error of 0.8% in about 16 KB.
HLL_LG_CONFIG_K = 14
# Gives a normalised rank error below 0.04% with 99% confidence, in about 100 KB.
QUANTILE_SKETCH_SIZE = 8192


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch ignores empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_LG_CONFIG_K)


def approx_quantiles(value: Column, quantiles: Sequence[float]) -> Column:
    """Estimate float quantiles with a KLL sketch, returning an array of actual input values."""
    sketch = kll_sketch_agg_float(value, QUANTILE_SKETCH_SIZE)
    return kll_sketch_get_quantile_float(sketch, lit(list(quantiles)))


def frequent_items(value: Column, min_support: float, max_error: float) -> Column:
    """Find frequent items with a Misra-Gries sketch, returning an array of ``(item, count)``.

    The result includes every value with a relative frequency of at least ``min_support`` and may
    contain false positives. ``max_error`` bounds the count error as a fraction of all rows and
    must be less than ``min_support / 3``.
    """
    k = math.ceil(1 / (min_support - 2 * max_error))
    max_items_tracked = math.ceil(3 / max_error)
    return call_function("approx_top_k", value, lit(k), lit(max_items_tracked))

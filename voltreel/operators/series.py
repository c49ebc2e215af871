"""Per-key time series operators, with timestamps in whole seconds.

A window partitioned only by key would put that key's entire history in one task. These operators
split each series into fixed-size time buckets, process each bucket separately, and pass only one
summary row per bucket through the per-key window. Keys and timestamps must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lag,
    lead,
    max_by,
    shiftright,
    struct,
    when,
)

# A bucket is 2**18 seconds, about three days. Bit shifts floor negative times and cannot overflow.
TIME_BUCKET_BITS = 18


def find_gaps(
    df: DataFrame, key: str, time_col: str, threshold_seconds: int
) -> DataFrame:
    """Find consecutive timestamps per key that are more than ``threshold_seconds`` apart.

    Rows are pre-aggregated into slots too short to contain a gap, so only the first and last
    timestamp of each slot are shuffled.
    """
    slot_bits = min((threshold_seconds + 1).bit_length() - 1, TIME_BUCKET_BITS)
    slots = (
        df.groupBy(key, shiftright(time_col, slot_bits))
        .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
        .withColumn("stretch", _time_bucket("first"))
    )
    buckets = slots.groupBy(key, "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )

    def find_candidate_gaps(intervals: DataFrame, *partition_cols: str) -> DataFrame:
        prev_end = lag("last").over(
            Window.partitionBy(*partition_cols).orderBy("first")
        )
        return intervals.select(
            key, prev_end.alias("gap_start"), col("first").alias("gap_end")
        )

    return (
        find_candidate_gaps(slots, key, "stretch")
        .unionByName(find_candidate_gaps(buckets, key))
        .withColumn("gap_seconds", col("gap_end") - col("gap_start"))
        .filter(col("gap_seconds") > threshold_seconds)
    )


def find_state_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    state_col: str,
    max_gap_seconds: int,
    sums: Sequence[str] = (),
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Sessionize each key into runs of one non-null state with no gap over ``max_gap_seconds``.

    ``df`` must have one row per key and timestamp. Each run has its ``first`` and ``last``
    timestamp, the totals of the ``sums`` columns and the maxima of the ``peaks`` columns. Only
    runs near a bucket boundary are candidates for merging in the second pass.
    """
    agg_exprs = [F.min("first").alias("first"), F.max("last").alias("last")]
    agg_exprs += [F.sum(name).alias(name) for name in sums]
    agg_exprs += [F.max(name).alias(name) for name in peaks]

    def merge_runs(
        intervals: DataFrame, partition_cols: list[str], segment: Column
    ) -> DataFrame:
        """Merge adjacent intervals that belong to one run but have different ``segment`` values."""
        window = Window.partitionBy(*partition_cols).orderBy("first")
        continues_run = (
            (col(state_col) == lag(state_col).over(window))
            & (col("first") - lag("last").over(window) <= max_gap_seconds)
            & (segment != lag(segment).over(window))
        )
        return (
            intervals.withColumn("starts", when(continues_run, 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(window))
            .groupBy(*partition_cols, "run", state_col)
            .agg(*agg_exprs)
            .select(key, state_col, "first", "last", *sums, *peaks)
        )

    first, last = col("first"), col("last")
    points = df.withColumns({"first": col(time_col), "last": col(time_col)})
    runs = merge_runs(
        points.withColumn("stretch", _time_bucket(time_col)), [key, "stretch"], first
    )
    near_boundary = _time_bucket(first - max_gap_seconds) != _time_bucket(
        last + max_gap_seconds
    )
    # A run away from bucket boundaries gets its own window partition and passes through unchanged.
    tagged_runs = runs.withColumn("alone", when(~near_boundary, first))
    return merge_runs(tagged_runs, [key, "alone"], _time_bucket(first))


def with_next_row(
    df: DataFrame, key: str, time_col: str, max_gap_seconds: int
) -> DataFrame:
    """Add the key's next row as a ``next`` struct; drop rows with none within ``max_gap_seconds``.

    ``df`` must have one row per key and timestamp. Rows at the start of a bucket are replicated to
    the previous bucket, so ``max_gap_seconds`` must be less than the bucket size.
    """
    bucket = _time_bucket(time_col)
    in_overlap = col(time_col).bitwiseAND(2**TIME_BUCKET_BITS - 1) < max_gap_seconds
    target_buckets = when(in_overlap, array(bucket, bucket - 1)).otherwise(
        array(bucket)
    )
    window = Window.partitionBy(key, "_stretch").orderBy(time_col)
    return (
        df.withColumn("_stretch", explode(target_buckets))
        .withColumn("next", lead(struct(*df.drop(key).columns)).over(window))
        .filter(
            (col("_stretch") == bucket)
            & (col("next")[time_col] - col(time_col) <= max_gap_seconds)
        )
        .drop("_stretch")
    )


def forward_fill(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``columns`` with the key's last non-null value, with no lookback limit.

    ``df`` must have one row per key and timestamp. Values carried over from earlier buckets are
    added to each bucket as a seed row with a null timestamp, which sorts first. Rows are shuffled
    once, by key and bucket, and both the aggregation and the fill reuse that partitioning.
    """
    bucketed = df.withColumn("_stretch", _time_bucket(time_col)).repartition(
        key, "_stretch"
    )
    last_values = bucketed.groupBy(key, "_stretch").agg(
        *(max_by(c, when(col(c).isNotNull(), col(time_col))).alias(c) for c in columns)
    )
    seed_rows = _fill_last_non_null(
        last_values, columns, Window.partitionBy(key).orderBy("_stretch"), -1
    )
    # A union of co-partitioned inputs preserves their partitioning, which the window then reuses.
    seeded = bucketed.unionByName(
        seed_rows.repartition(key, "_stretch"), allowMissingColumns=True
    )
    bucket_window = Window.partitionBy(key, "_stretch").orderBy(time_col)
    return (
        _fill_last_non_null(seeded, columns, bucket_window, 0)
        .dropna(subset=time_col)
        .select(df.columns)
    )


def _fill_last_non_null(
    df: DataFrame, columns: Sequence[str], window: WindowSpec, frame_end: int
) -> DataFrame:
    frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(frame) for c in columns})


def _time_bucket(time_col: Column | str) -> Column:
    return shiftright(time_col, TIME_BUCKET_BITS)

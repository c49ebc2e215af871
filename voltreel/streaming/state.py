"""Stateful streaming operators.

These are implemented as aggregations, which Spark partially aggregates before the shuffle. Even
a hot key that makes up a third of a micro-batch reaches the state store as one row per task.

By default state never expires and late data is never dropped. Each operator accepts an optional
watermark delay to bound its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    lit,
    posexplode,
    timestamp_seconds,
    unix_seconds,
)

from voltreel.functions.times import to_instant, to_utc_time

# Number of consecutive sliding windows that share one state row.
WINDOWS_PER_STATE_ROW = 10


def sliding_counts(
    lines: DataFrame, window: int, slide: int, close_after: str | None = None
) -> DataFrame:
    """Return the running ``count`` per non-null ``line`` and sliding window (``window_start``).

    Grouping directly by a sliding window duplicates each row, and its state, for every window
    containing it. Instead, each row is assigned only to the one or two *blocks* of windows it
    falls in, and a block's state holds one counter per window. ``close_after``, e.g. ``"1 day"``,
    sets the watermark delay: rows that arrive later than that are dropped.
    """
    starts = range(0, WINDOWS_PER_STATE_ROW * slide, slide)
    block = F.window("time", f"{starts[-1] + window} seconds", f"{starts.stop} seconds")
    block_start = unix_seconds("block.start")
    counts = [
        expr(f"count_if(age >= {start} AND age < {start + window})") for start in starts
    ]
    window_start = to_utc_time(timestamp_seconds(block_start + col("position") * slide))
    return (
        _with_event_time(lines, close_after)
        .withColumn("block", block)
        .withColumn("age", unix_seconds("time") - block_start)
        .groupBy("block", "line")
        .agg(array(*counts).alias("counts"))
        .select("block", "line", posexplode("counts").alias("position", "count"))
        .filter(col("count") > 0)
        .select(window_start.alias("window_start"), "line", "count")
    )


def with_first_seen_markers(
    entries: DataFrame, log_stream: DataFrame, forget_after: str | None = None
) -> DataFrame:
    """Union entries derived from ``log_stream`` with a marker row for each new ``entry_id``.

    ``deduplicate_entries`` merges entries and markers within each micro-batch, so the state store
    holds only IDs, not payloads.

    If the source has a bounded redelivery period, pass it as ``forget_after``, e.g. ``"7 days"``.
    This TTL uses processing time rather than event time, so late entries are still never dropped.
    In this mode, duplicates are only removed after the shuffle.
    """
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across replays.
    timestamped_ids = log_stream.select("entry_id", current_timestamp().alias("batch"))
    if forget_after:
        watermarked_ids = timestamped_ids.withWatermark("batch", forget_after)
        new_ids = watermarked_ids.dropDuplicatesWithinWatermark(["entry_id"])
    else:
        in_one_batch = (F.min("batch") == F.max("batch")).alias("in_one_batch")
        new_ids = (
            timestamped_ids.groupBy("entry_id").agg(in_one_batch).filter("in_one_batch")
        )
    markers = new_ids.select("entry_id", lit(True).alias("is_new"))
    return entries.unionByName(markers, allowMissingColumns=True)


def deduplicate_entries(batch_df: DataFrame) -> DataFrame:
    """Deduplicate a micro-batch of ``with_first_seen_markers`` output by ``entry_id``.

    Each resulting row includes ``delivery_count`` and ``is_new``.
    """
    value_cols = [
        name for name in batch_df.columns if name not in ("entry_id", "is_new")
    ]
    entries = batch_df.groupBy("entry_id").agg(
        *(F.max(name).alias(name) for name in value_cols),
        count_if(col("is_new").isNull()).alias("delivery_count"),
        (count("is_new") > 0).alias("is_new"),
    )
    return entries.filter(col("delivery_count") > 0)


def _with_event_time(lines: DataFrame, close_after: str | None) -> DataFrame:
    events = lines.dropna(subset="line").withColumn(
        "time", to_instant(col("received_at"))
    )
    return events.withWatermark("time", close_after) if close_after else events

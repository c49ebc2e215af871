"""Streaming jobs for click feeds in which each line is the ID of a clicked video."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, lower, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from voltreel.functions.evaluation import row_index_in_partition
from voltreel.functions.times import window_start
from voltreel.functions.uuids import is_uuid, time_uuid
from voltreel.operators.keyed import max_per_key, sum_per_key, top_k_per_key
from voltreel.storage.scratch import cached
from voltreel.storage.tables import KeyedTable, VersionedTable, quarantine_path
from voltreel.streaming.catalogue import (
    snapshot_catalogue,
    holding,
    bloom_filter_known_videos,
)
from voltreel.streaming.lines import WINDOW_SECONDS
from voltreel.streaming.runner import (
    TRIGGER_INTERVAL_SECONDS,
    observe_intake_metrics,
    start_stream,
)
from voltreel.streaming.state import sliding_counts

TRENDING_TOP_K = 5

_REJECTED_LINES_SCHEMA = "received_at timestamp_ntz, line string"
_TASK_BITS = 22


def start_click_ingest(
    source: DataFrame,
    target: str,
    interval: float | None = TRIGGER_INTERVAL_SECONDS,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Append each valid UUID line to the clicks table with a new time-based click ID.

    The table is created if it does not exist. Invalid lines go to its quarantine table.
    """
    spark = source.sparkSession
    table = clicks_table(spark, target)
    quarantine = click_quarantine(spark, target)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            quarantine.append(batch_df.filter(~col("valid")), batch_name)
            id_columns = {
                "video_id": lower("line"),
                "click_id": _click_id(table.version()),
            }
            table.append(batch_df.filter("valid").withColumns(id_columns), batch_name)

    lines = source.select("received_at", "line", is_uuid(col("line")).alias("valid"))
    lines = observe_intake_metrics(lines, ~col("valid"))
    return start_stream(lines, write_batch, table, interval, checkpoint, reset=False)


def read_clicks(spark: SparkSession, target: str) -> DataFrame:
    """Read the clicks table, with one row per click."""
    return clicks_table(spark, target).read()


def clicks_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the versioned table that clicks are appended to."""
    schema = "video_id string, click_id string, received_at timestamp_ntz"
    return VersionedTable(spark, target, schema)


def click_quarantine(spark: SparkSession, target: str) -> VersionedTable:
    """Return the quarantine table for lines rejected from the clicks table at ``target``."""
    return VersionedTable(
        spark, quarantine_path(target, "lines"), _REJECTED_LINES_SCHEMA
    )


def start_titled_counts(
    source: DataFrame,
    videos: DataFrame,
    target: str,
    interval: float | None = TRIGGER_INTERVAL_SECONDS,
    checkpoint: str | None = None,
    *,
    window: int = WINDOW_SECONDS,
) -> StreamingQuery:
    """Count clicks per window and catalogue video, enriched with title and release year.

    Each micro-batch is aggregated before the join, and its counts are added to the stored
    totals. The query is stateless, and late clicks are counted in their original window.
    """
    table = titled_counts_table(source.sparkSession, target)
    titles = videos.select("video_id", "title", "release_year")
    catalogue = snapshot_catalogue(titles, table, checkpoint)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        counts = batch_df.groupBy("window_start", "video_id").agg(
            count("*").alias("click_count")
        )
        table.upsert(counts.join(catalogue, "video_id"), batch_name)

    clicks = source.select(
        window_start("received_at", window).alias("window_start"),
        col("line").alias("video_id"),
    )
    return holding(
        catalogue, start_stream(clicks, write_batch, table, interval, checkpoint)
    )


def read_titled_counts(spark: SparkSession, target: str) -> DataFrame:
    """Read the enriched click counts, with one row per window and clicked video."""
    return titled_counts_table(spark, target).read()


def titled_counts_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the keyed table that sums click counts across micro-batches."""
    schema = (
        "window_start timestamp_ntz, video_id string, title string, release_year int, "
        "click_count bigint"
    )
    keys = ["window_start", "video_id", "title", "release_year"]
    return KeyedTable(spark, target, schema, keys, sum_per_key)


def start_unknown_clicks(
    source: DataFrame,
    videos: DataFrame,
    target: str,
    interval: float | None = TRIGGER_INTERVAL_SECONDS,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Track clicked UUIDs, normalized to lowercase, that are missing from the catalogue."""
    table = unknown_clicks_table(source.sparkSession, target)
    catalogue = snapshot_catalogue(videos.select("video_id"), table, checkpoint)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        click_stats = _merge_click_stats(batch_df, ["video_id"])
        table.upsert(click_stats.join(catalogue, "video_id", "anti"), batch_name)

    clicks = source.filter(is_uuid(col("line"))).select(
        lower("line").alias("video_id"),
        lit(1).alias("click_count"),
        col("received_at").alias("first_seen"),
        col("received_at").alias("last_seen"),
    )
    return holding(
        catalogue, start_stream(clicks, write_batch, table, interval, checkpoint)
    )


def read_unknown_clicks(spark: SparkSession, target: str) -> DataFrame:
    """Read the click count and the first and last click timestamps for each unknown video ID."""
    return unknown_clicks_table(spark, target).read()


def unknown_clicks_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the keyed table that merges click stats for unknown IDs across micro-batches."""
    schema = "video_id string, click_count bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"
    return KeyedTable(spark, target, schema, ["video_id"], _merge_click_stats)


def start_trending(
    source: DataFrame,
    videos: DataFrame,
    target: str,
    interval: float | None = TRIGGER_INTERVAL_SECONDS,
    checkpoint: str | None = None,
    *,
    window: int = 300,
    slide: int = 60,
    close_after: str | None = None,
) -> StreamingQuery:
    """Maintain the top five catalogue videos by click count for each sliding window.

    Counts only increase, so a window's new top five is a subset of its previous top five plus
    the top five videos updated in the micro-batch. Each micro-batch therefore writes at most
    five rows per window. Lines that match no catalogue video are filtered out before the
    stateful aggregation.
    """
    table = chart_table(source.sparkSession, target)
    catalogue = snapshot_catalogue(
        videos.select("video_id", "title"), table, checkpoint
    )

    def write_batch(updated_counts: DataFrame, batch_name: str) -> None:
        table.upsert(_rank_trending_videos(updated_counts), batch_name)

    counts = (
        sliding_counts(
            bloom_filter_known_videos(source, catalogue), window, slide, close_after
        )
        .withColumnsRenamed({"line": "video_id", "count": "click_count"})
        .join(catalogue, "video_id")
    )
    return holding(
        catalogue, start_stream(counts, write_batch, table, interval, checkpoint)
    )


def read_trending(spark: SparkSession, target: str) -> DataFrame:
    """Read the trending video ranking for each window."""
    return chart_table(spark, target).read()


def chart_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the keyed table that merges micro-batch rankings into one ranking per window."""

    def merge_rankings(rows: DataFrame, _keys: list[str]) -> DataFrame:
        return _rank_trending_videos(
            max_per_key(rows.drop("place"), ["window_start", "video_id", "title"])
        )

    schema = "window_start timestamp_ntz, place int, video_id string, title string, click_count bigint"
    return KeyedTable(spark, target, schema, ["window_start", "place"], merge_rankings)


def _click_id(table_version: int) -> Column:
    """Generate time-based UUIDs that are unique regardless of clock skew or resets.

    Each task of each write gets a distinct writer ID from the table version and partition ID,
    and increments the timestamp by one 100 ns tick per row.
    """
    ticks = time.time_ns() // 100 + row_index_in_partition()
    return time_uuid(
        ticks, (table_version << _TASK_BITS) + spark_partition_id().cast("bigint")
    )


def _merge_click_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(keys).agg(
        F.sum("click_count").alias("click_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _rank_trending_videos(counts: DataFrame) -> DataFrame:
    sort_order = [desc("click_count"), "video_id"]
    return top_k_per_key(counts, ["window_start"], sort_order, TRENDING_TOP_K)

"""Streaming jobs for the click and text feeds. Each processes all available data, then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voltreel.sources.feeds import stream_table
from voltreel.sources.tables import read_table
from voltreel.storage.scratch import output_path
from voltreel.streaming import clicks, lines
from voltreel.streaming.runner import AVAILABLE_NOW


def click_ingest_stream(
    spark: SparkSession, data_dir: str, *, target: str | None = None, feed: int = 1
) -> DataFrame:
    """Validate clicked video ids, assign each click a time-based id and append it to a table."""
    target = output_path(spark, target, "clicks")
    source = _stream_click_feed(spark, data_dir, feed)
    clicks.start_click_ingest(source, target, AVAILABLE_NOW).awaitTermination()
    return clicks.read_clicks(spark, target)


def running_click_count_stream(
    spark: SparkSession, data_dir: str, *, target: str | None = None, feed: int = 1
) -> DataFrame:
    """Maintain a running count per click stream value. Counts never expire and survive restarts."""
    target = output_path(spark, target, "click-totals")
    source = _stream_click_feed(spark, data_dir, feed)
    lines.start_running_totals(source, target, AVAILABLE_NOW).awaitTermination()
    return lines.read_running_totals(spark, target)


def two_feed_count_join_stream(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Sum the counts of values that appear in both click feeds in the same 4-second window."""
    target = output_path(spark, target, "feed-matches")
    left = _stream_click_feed(spark, data_dir, 1)
    right = _stream_click_feed(spark, data_dir, 2)
    lines.start_feed_matches(left, right, target, AVAILABLE_NOW).awaitTermination()
    return lines.read_feed_matches(spark, target)


def click_count_titles_stream(
    spark: SparkSession, data_dir: str, *, target: str | None = None, feed: int = 1
) -> DataFrame:
    """Count clicks per video in 4-second windows, enriched with the catalogue title and year."""
    target = output_path(spark, target, "click-counts")
    source = _stream_click_feed(spark, data_dir, feed)
    videos = read_table(spark, data_dir, "videos")
    clicks.start_titled_counts(source, videos, target, AVAILABLE_NOW).awaitTermination()
    return clicks.read_titled_counts(spark, target)


def trending_videos_stream(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rank the five most clicked videos over a five-minute window that slides every minute."""
    target = output_path(spark, target, "trending")
    source = stream_table(spark, data_dir, "click_feed")
    videos = read_table(spark, data_dir, "videos")
    clicks.start_trending(source, videos, target, AVAILABLE_NOW).awaitTermination()
    return clicks.read_trending(spark, target)


def unknown_video_clicks_stream(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Check the click stream for well-formed video ids that are missing from the catalogue."""
    target = output_path(spark, target, "unknown-clicks")
    source = stream_table(spark, data_dir, "click_feed")
    videos = read_table(spark, data_dir, "videos")
    clicks.start_unknown_clicks(
        source, videos, target, AVAILABLE_NOW
    ).awaitTermination()
    return clicks.read_unknown_clicks(spark, target)


def word_count_stream(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Count words in the text stream in 4-second windows."""
    target = output_path(spark, target, "word-counts")
    source = stream_table(spark, data_dir, "text_feed")
    lines.start_word_counts(source, target, AVAILABLE_NOW).awaitTermination()
    return lines.read_word_counts(spark, target)


def _stream_click_feed(spark: SparkSession, data_dir: str, feed: int) -> DataFrame:
    return stream_table(spark, data_dir, "click_feed").filter(col("feed") == feed)

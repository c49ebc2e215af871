"""Streaming counts over text feeds with ``received_at`` and ``line`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit
from pyspark.sql.streaming import StreamingQuery

from voltreel.functions.text import split_fields
from voltreel.functions.times import window_start
from voltreel.operators.keyed import max_per_key, sum_per_key
from voltreel.storage.tables import KeyedTable
from voltreel.streaming.runner import TRIGGER_INTERVAL_SECONDS, start_stream

WINDOW_SECONDS = 4


def start_word_counts(
    source: DataFrame,
    target: str,
    interval: float | None = TRIGGER_INTERVAL_SECONDS,
    checkpoint: str | None = None,
    *,
    window: int = WINDOW_SECONDS,
) -> StreamingQuery:
    """Count space-delimited words per window. Consecutive spaces produce empty tokens.

    Each micro-batch adds its counts to the table. The query is stateless, and late rows are
    counted in their original window.
    """
    table = word_counts_table(source.sparkSession, target)
    words = source.withColumn(
        "window_start", window_start("received_at", window)
    ).select(
        "window_start",
        explode(split_fields(col("line"), " ")).alias("word"),
        lit(1).alias("word_count"),
    )
    return start_stream(words, table.upsert, table, interval, checkpoint)


def read_word_counts(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per window and word."""
    return word_counts_table(spark, target).read()


def word_counts_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table that sums word counts across micro-batches."""
    schema = "window_start timestamp_ntz, word string, word_count bigint"
    return KeyedTable(spark, target, schema, ["window_start", "word"], sum_per_key)


def start_running_totals(
    source: DataFrame,
    target: str,
    interval: float | None = TRIGGER_INTERVAL_SECONDS,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Maintain a running count per distinct line.

    State never expires. Each micro-batch upserts only the totals that changed.
    """
    table = running_totals_table(source.sparkSession, target)
    totals = (
        source.dropna(subset="line")
        .groupBy("line")
        .agg(count("*").alias("total_count"))
    )
    return start_stream(totals, table.upsert, table, interval, checkpoint)


def read_running_totals(spark: SparkSession, target: str) -> DataFrame:
    """Return the running total for each line as of the latest micro-batch."""
    return running_totals_table(spark, target).read()


def running_totals_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the running totals table. Totals only increase, so the max per line is the latest."""
    return KeyedTable(
        spark, target, "line string, total_count bigint", ["line"], max_per_key
    )


def start_feed_matches(
    source: DataFrame,
    second_source: DataFrame,
    target: str,
    interval: float | None = TRIGGER_INTERVAL_SECONDS,
    checkpoint: str | None = None,
    *,
    window: int = WINDOW_SECONDS,
) -> StreamingQuery:
    """Sum the counts of lines that appear in both feeds within the same window.

    Each micro-batch upserts per-feed counts by window and line, and unmatched lines are filtered
    out on read. The query is stateless, and late rows are counted in their original window.
    """
    table = feed_matches_table(source.sparkSession, target)
    window_start_col = window_start("received_at", window).alias("window_start")
    first_df, second_df = (
        feed.dropna(subset="line").select(
            window_start_col, "line", lit(1).alias(count_col)
        )
        for feed, count_col in [
            (source, "first_count"),
            (second_source, "second_count"),
        ]
    )
    union_df = first_df.unionByName(second_df, allowMissingColumns=True)
    return start_stream(union_df, table.upsert, table, interval, checkpoint)


def read_feed_matches(spark: SparkSession, target: str) -> DataFrame:
    """Return the total count per window and line, for lines in both feeds within that window."""
    total = (col("first_count") + col("second_count")).alias("total_count")
    return (
        feed_matches_table(spark, target)
        .read()
        .select("window_start", "line", total)
        .dropna()
    )


def feed_matches_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table that sums per-feed counts. A count is null until its feed has the line."""
    schema = "window_start timestamp_ntz, line string, first_count bigint, second_count bigint"
    return KeyedTable(spark, target, schema, ["window_start", "line"], sum_per_key)

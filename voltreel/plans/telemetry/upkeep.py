"""Lookup, compaction and retention jobs for the stored telemetry table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    zeroifnull,
)

from voltreel.functions.numbers import floor_to_multiple
from voltreel.functions.times import DAY
from voltreel.operators.readings import READING_COLUMNS, readings_table
from voltreel.operators.records import parse_log, valid_entries
from voltreel.operators.sizing import repartition_by_key_hash
from voltreel.sources.tables import read_table
from voltreel.storage.daily import DailyTable
from voltreel.storage.scratch import materialize, output_path

FEATURED_DEVICE = "rack-0000000"
# 2023-10-01 12:00 to 2023-12-15 12:00 UTC
FEATURED_SPAN = (1_696_161_600, 1_702_641_600)
# 2024-01-01 00:00 UTC
RETENTION_AS_OF = 1_704_067_200


def device_history_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    device_id: str = FEATURED_DEVICE,
    start: int | None = FEATURED_SPAN[0],
    end: int | None = FEATURED_SPAN[1],
) -> DataFrame:
    """Look up a device's readings in a time range, building the daily table on first use."""
    return device_history(
        _open_daily_copy(spark, data_dir, target), device_id, start, end
    )


def device_history(
    table: DailyTable, device_id: str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Return a device's readings from ``start`` (inclusive) to ``end`` (exclusive).

    Day partitions outside the range are pruned. Each partition is sorted by device and time, so
    Parquet statistics let the scan skip the files, row groups and pages of other devices.
    """
    readings_df = table.read_span(start, end).filter(col("device_id") == device_id)
    return readings_df.select(READING_COLUMNS)


def telemetry_table_compaction(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Upsert the log into a copy of the telemetry table, compact it, and return per-day stats.

    Only day partitions affected by the log are rewritten. ``rewritten`` indicates whether a
    day's data files changed. Use ``voltreel compact telemetry`` to run compaction alone.
    """
    table = _open_daily_copy(spark, data_dir, target)
    before_df = _summarize_days(table.read(table.compact()))
    log_df = read_table(spark, data_dir, "device_log")
    entries_df = materialize(
        valid_entries(parse_log(log_df)).select(table.schema.names)
    )
    table.upsert(entries_df)
    after_df = _summarize_days(table.read(table.compact()))

    ids_df = repartition_by_key_hash(
        entries_df.select(_day_start(), "entry_id"), "entry_id"
    )
    changes_df = ids_df.groupBy("day_start").agg(
        count_distinct("entry_id").alias("change_count")
    )
    return (
        after_df.toDF("day_start", "rows_after", "file_after")
        .join(
            before_df.toDF("day_start", "rows_before", "file_before"),
            "day_start",
            "left",
        )
        .join(changes_df, "day_start", "left")
        .select(
            "day_start",
            zeroifnull("rows_before").alias("rows_before"),
            zeroifnull("change_count").alias("change_count"),
            "rows_after",
            (~col("file_after").eqNullSafe(col("file_before"))).alias("rewritten"),
        )
    )


def telemetry_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    archive: str | None = None,
    as_of: int = RETENTION_AS_OF,
    keep_days: int = 90,
) -> DataFrame:
    """Archive readings older than ``keep_days`` (default 90) from a copy of the telemetry table.

    Returns the retained and archived row counts per device. The archive path defaults to
    ``<target>/archive``.
    """
    table = _open_daily_copy(spark, data_dir, target)
    archive_table = readings_table(spark, archive or f"{table.path}/archive")
    archive_expired(table, archive_table, as_of, keep_days)
    retained_df = table.read().select(
        "device_id", col("sample_time").alias("kept_time")
    )
    df = retained_df.unionByName(
        archive_table.read().select("device_id"), allowMissingColumns=True
    )
    return df.groupBy("device_id").agg(
        count("kept_time").alias("kept_count"),
        count_if(col("kept_time").isNull()).alias("archived_count"),
        F.min("kept_time").alias("oldest_kept"),
    )


def archive_expired(
    table: DailyTable, archive: DailyTable, as_of: int, keep_days: int
) -> None:
    """Archive readings from more than ``keep_days`` before ``as_of``, then vacuum the table.

    Rows are upserted into the archive by key before they are deleted from the table, so an
    interrupted run is safe to retry. Superseded files written by this application are deleted
    immediately. Those from earlier runs need manual cleanup; ``unused_folders`` lists them.
    """
    cutoff = as_of - keep_days * DAY
    version = table.version()
    expired_df = table.read_span(end=cutoff)
    if not expired_df.isEmpty():
        archive.upsert(expired_df)
        archive.compact()
        table.drop_before(cutoff, version)
    table.vacuum(retention=0)


def _open_daily_copy(
    spark: SparkSession, data_dir: str, target: str | None
) -> DailyTable:
    table = readings_table(spark, output_path(spark, target, "readings"))
    if not table.version():
        table.replace(read_table(spark, data_dir, "device_readings"))
    return table


def _summarize_days(readings_df: DataFrame) -> DataFrame:
    """Return the row count and first file path for each ``day_start``."""
    with_file_df = readings_df.select(_day_start(), input_file_name().alias("file"))
    file_counts_df = with_file_df.groupBy("day_start", "file").count()
    return file_counts_df.groupBy("day_start").agg(F.sum("count"), F.min("file"))


def _day_start() -> Column:
    return floor_to_multiple(col("sample_time"), DAY).alias("day_start")

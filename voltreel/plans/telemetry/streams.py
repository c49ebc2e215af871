"""Streaming telemetry jobs that process all available device log records and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltreel.sources.feeds import stream_table
from voltreel.storage.scratch import output_path
from voltreel.streaming import telemetry
from voltreel.streaming.runner import AVAILABLE_NOW


def telemetry_ingest_stream(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Clean and decode the stream of raw device records and upsert the readings by key."""
    target = output_path(spark, target, "readings")
    log_df = stream_table(spark, data_dir, "device_log")
    telemetry.start_ingest(log_df, target, AVAILABLE_NOW).awaitTermination()
    return telemetry.read_readings(spark, target)


def telemetry_wide_stream(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Stream raw device records into the wide table, each packet updating its own column."""
    target = output_path(spark, target, "wide")
    log_df = stream_table(spark, data_dir, "device_log")
    telemetry.start_wide_ingest(log_df, target, AVAILABLE_NOW).awaitTermination()
    return telemetry.read_wide(spark, target)


def fleet_state_stream(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Maintain the latest reading per device and sensor from the raw record stream."""
    target = output_path(spark, target, "fleet-state")
    log_df = stream_table(spark, data_dir, "device_log")
    telemetry.start_fleet_state(log_df, target, AVAILABLE_NOW).awaitTermination()
    return telemetry.read_fleet_state(spark, target)


def telemetry_window_stats_stream(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Compute sensor statistics in hourly event-time windows, handling late and duplicate data."""
    target = output_path(spark, target, "hourly-stats")
    log_df = stream_table(spark, data_dir, "device_log")
    telemetry.start_hourly_stats(log_df, target, AVAILABLE_NOW).awaitTermination()
    return telemetry.read_hourly_stats(spark, target)


def ingest_health_stream(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Count the feed's redelivered, invalid and delayed records per hour of arrival."""
    target = output_path(spark, target, "ingest-health")
    log_df = stream_table(spark, data_dir, "device_log")
    telemetry.start_health_monitor(log_df, target, AVAILABLE_NOW).awaitTermination()
    return telemetry.read_health(spark, target)


def overheat_alarm_stream(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Emit an alarm for each episode in which a device's temperature exceeds 45 degrees."""
    target = output_path(spark, target, "overheat-alarms")
    log_df = stream_table(spark, data_dir, "device_log")
    telemetry.start_overheat_alarms(log_df, target, AVAILABLE_NOW).awaitTermination()
    return telemetry.read_overheat_alarms(spark, target)

"""Jobs that reshape the readings into wide, downsampled and sorted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from voltreel.functions.numbers import finite_or_null, floor_to_multiple
from voltreel.functions.times import HOUR
from voltreel.operators.layout import write_sorted
from voltreel.operators.readings import (
    READING_KEY,
    SENSORS,
    WIDE_SCHEMA,
    pivot_readings,
)
from voltreel.operators.series import forward_fill
from voltreel.sources.tables import read_table
from voltreel.storage.scratch import output_path
from voltreel.storage.tables import VersionedTable, save


def telemetry_wide_table(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Pivot readings into the wide table: one row per device and time, one column per sensor."""
    table = VersionedTable(spark, output_path(spark, target, "wide"), WIDE_SCHEMA)
    table.create()
    table.replace(pivot_readings(read_table(spark, data_dir, "device_readings")))
    return table.read()


def telemetry_wide_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to wide format and forward-fill missing or non-finite sensor values."""
    readings = read_table(spark, data_dir, "device_readings")
    wide = pivot_readings(
        readings.withColumn("data_value", finite_or_null(col("data_value")))
    )
    return forward_fill(wide, "device_id", "sample_time", list(SENSORS))


def telemetry_hourly_rollup(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Downsample the readings into a table of hourly statistics per device and sensor."""
    value = finite_or_null(col("data_value"))
    rollup = (
        read_table(spark, data_dir, "device_readings")
        .groupBy(
            "device_id",
            "data_type",
            floor_to_multiple(col("sample_time"), HOUR).alias("hour_start"),
        )
        .agg(
            count("*").alias("reading_count"),
            count(value).alias("finite_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("avg_value"),
        )
    )
    return save(rollup, output_path(spark, target, "hourly"))


def telemetry_sorted_export(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    num_partitions: int = 16,
) -> DataFrame:
    """Export the readings sorted by key, in balanced partitions with non-overlapping key ranges."""
    readings = read_table(spark, data_dir, "device_readings")
    return write_sorted(
        readings, output_path(spark, target, "export"), READING_KEY, num_partitions
    )

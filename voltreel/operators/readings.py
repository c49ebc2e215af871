"""Narrow and wide formats of sensor readings, and the tables that store them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from voltreel.functions.numbers import is_finite
from voltreel.operators.keyed import latest_per_key
from voltreel.sources.schemas import SCHEMAS
from voltreel.storage.daily import DailyTable

# Maps each wide-format column name to its data_type code.
SENSORS = {"voltage_a": 1, "voltage_b": 2, "current_b": 3, "temperature": 4, "soc": 5}

SAMPLE_KEY = ["device_id", "sample_time"]
READING_KEY = [*SAMPLE_KEY, "data_type"]
READING_COLUMNS = [*READING_KEY, "data_value", "data_crc"]
WIDE_SCHEMA = "device_id string, sample_time bigint, " + ", ".join(
    f"{s} float" for s in SENSORS
)

_MIN_ENTRY_ID = -(2**63)


def filter_finite_readings(readings: DataFrame) -> DataFrame:
    """Drop readings whose value is null, NaN or infinite."""
    return readings.filter(is_finite(col("data_value")))


def value_for_type(data_type: int, column: str = "data_value") -> Column:
    """Return ``column`` for readings of the given type, and null otherwise."""
    return when(col("data_type") == data_type, col(column))


def select_sensors(*names: str) -> dict[str, int]:
    """Return the subset of ``SENSORS`` with the given column names."""
    return {name: SENSORS[name] for name in names}


def pivot_readings(
    readings: DataFrame, sensors: Mapping[str, int] = SENSORS
) -> DataFrame:
    """Pivot to one row per device and sample time, with a column per sensor; ignore other types."""
    return (
        readings.filter(col("data_type").isin(*sensors.values()))
        .groupBy(SAMPLE_KEY)
        .agg(
            *(
                F.max(value_for_type(data_type)).alias(name)
                for name, data_type in sensors.items()
            )
        )
    )


def readings_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the telemetry table shared by streaming ingestion and backfills.

    Each reading stores its source ``entry_id``, so upserts keep the highest entry regardless of
    the order in which logs and batches arrive. A null ``entry_id`` has the lowest precedence.
    """
    schema = SCHEMAS["device_readings"] + ", entry_id bigint"
    return DailyTable(
        spark, path, schema, READING_KEY, _latest_entry, time="sample_time"
    )


def line_readings_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the telemetry table for records without ids, versioned by source file and position."""
    schema = SCHEMAS["device_readings"] + ", file_name string, position bigint"
    return DailyTable(spark, path, schema, READING_KEY, _last_line, time="sample_time")


def live_wide_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the wide table for per-sensor upserts; ``<sensor>_entry`` is the source entry id."""
    schema = WIDE_SCHEMA + "".join(f", {sensor}_entry bigint" for sensor in SENSORS)
    return DailyTable(
        spark, path, schema, SAMPLE_KEY, _latest_entry_per_sensor, time="sample_time"
    )


def to_sensor_updates(entries: DataFrame) -> DataFrame:
    """Convert decoded entries to single-sensor updates for ``live_wide_table``."""
    columns = {}
    for sensor, data_type in SENSORS.items():
        columns[sensor] = value_for_type(data_type)
        columns[f"{sensor}_entry"] = value_for_type(data_type, "entry_id")
    return entries.filter(col("data_type").isin(*SENSORS.values())).withColumns(columns)


def _latest_entry(rows: DataFrame, keys: list[str]) -> DataFrame:
    return latest_per_key(rows.fillna({"entry_id": _MIN_ENTRY_ID}), keys, "entry_id")


def _last_line(rows: DataFrame, keys: list[str]) -> DataFrame:
    line = struct("file_name", "position", "data_value", "data_crc")
    return rows.groupBy(keys).agg(F.max(line).alias("line")).select(*keys, "line.*")


def _latest_entry_per_sensor(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(keys).agg(
        *(max_by(sensor, f"{sensor}_entry").alias(sensor) for sensor in SENSORS),
        *(F.max(f"{sensor}_entry").alias(f"{sensor}_entry") for sensor in SENSORS),
    )

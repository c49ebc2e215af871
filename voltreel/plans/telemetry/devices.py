"""Reports on the state and behaviour of each device."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lead,
    lit,
    max_by,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from voltreel.functions.numbers import floor_to_multiple, percent
from voltreel.functions.times import DAY, HOUR
from voltreel.operators.joins import lookup_join
from voltreel.operators.keyed import latest_per_key
from voltreel.operators.readings import (
    READING_KEY,
    SENSORS,
    filter_finite_readings,
    select_sensors,
    pivot_readings,
)
from voltreel.operators.series import find_gaps, find_state_runs, with_next_row
from voltreel.sources.tables import read_table
from voltreel.storage.scratch import materialize

MAX_GAP_SECONDS = 300

_SENSOR_KEY = ["device_id", "data_type"]


def device_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device and sensor."""
    readings = read_table(spark, data_dir, "device_readings")
    return latest_per_key(readings, _SENSOR_KEY, "sample_time")


def device_reporting_gaps(
    spark: SparkSession, data_dir: str, *, threshold_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find each device's reporting gaps longer than the threshold (five minutes by default)."""
    readings = read_table(spark, data_dir, "device_readings")
    return find_gaps(readings, "device_id", "sample_time", threshold_seconds)


def telemetry_outliers(
    spark: SparkSession, data_dir: str, *, deviations: float = 4.0
) -> DataFrame:
    """Return readings whose absolute z-score, per device and sensor, exceeds ``deviations``."""
    readings = filter_finite_readings(
        read_table(spark, data_dir, "device_readings")
    ).drop("data_crc")
    has_variance = F.min("data_value") < F.max("data_value")
    sensor_stats = readings.groupBy(_SENSOR_KEY).agg(
        avg("data_value").alias("mean"),
        when(has_variance, stddev_pop("data_value")).alias("spread"),
    )
    z_score = try_divide(col("data_value") - col("mean"), col("spread"))
    return (
        lookup_join(readings, materialize(sensor_stats), _SENSOR_KEY)
        .select(*READING_KEY, "data_value", z_score.alias("z_score"))
        .filter(F.abs("z_score") > deviations)
    )


def device_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watt-hours charged and discharged per battery per day.

    Power is assumed constant until the device's next sample, and reporting gaps are excluded.
    Each interval is attributed to the day it starts on. The sample window is partitioned by device
    and day, so each day's last interval is added in a second pass over the daily aggregates.
    """
    time = col("sample_time")
    readings = filter_finite_readings(read_table(spark, data_dir, "device_readings"))
    samples = (
        pivot_readings(readings, select_sensors("voltage_b", "current_b"))
        .withColumn("watts", col("voltage_b").cast("double") * col("current_b"))
        .dropna(subset="watts")
        .withColumn("day_start", floor_to_multiple(time, DAY))
    )

    next_time = lead(time).over(
        Window.partitionBy("device_id", "day_start").orderBy(time)
    )
    charged, discharged = (greatest(sign * col("energy"), lit(0.0)) for sign in (1, -1))
    daily_totals = (
        samples.withColumn("energy", _watt_hours(next_time - time))
        .groupBy("device_id", "day_start")
        .agg(
            count("*").alias("sample_count"),
            F.sum(charged).alias("charged_wh"),
            F.sum(discharged).alias("discharged_wh"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            max_by("watts", time).alias("watts"),
        )
    )

    next_day_time = lead("first_time").over(
        Window.partitionBy("device_id").orderBy("day_start")
    )
    return daily_totals.withColumn(
        "energy", _watt_hours(next_day_time - col("last_time"))
    ).select(
        "device_id",
        "day_start",
        "sample_count",
        (col("charged_wh") + charged).alias("charged_wh"),
        (col("discharged_wh") + discharged).alias("discharged_wh"),
    )


def battery_charge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each battery's readings into charging, discharging and resting periods.

    A session ends when the current changes sign or a reporting gap occurs.
    """
    current = col("data_value")
    phase = (
        when(current > 0, "charging")
        .when(current < 0, "discharging")
        .otherwise("resting")
    )
    samples = (
        filter_finite_readings(read_table(spark, data_dir, "device_readings"))
        .filter(col("data_type") == SENSORS["current_b"])
        .withColumns({"phase": phase, "sample_count": lit(1)})
    )
    sum_columns = ["sample_count", "data_value"]
    return find_state_runs(
        samples, "device_id", "sample_time", "phase", MAX_GAP_SECONDS, sum_columns
    ).select(
        "device_id",
        col("first").alias("session_start"),
        col("last").alias("session_end"),
        "phase",
        "sample_count",
        (current / col("sample_count")).alias("mean_current"),
    )


def battery_capacity_estimate(
    spark: SparkSession, data_dir: str, *, least_swing: float = 10.0
) -> DataFrame:
    """Estimate each battery's capacity in Ah from charge throughput and state-of-charge swing.

    Current is assumed constant until the next sample, and reporting gaps are excluded. The swing
    is the change in state of charge in the direction of that current. A total swing below
    ``least_swing`` percentage points is too small for a reliable estimate, so capacity is null.
    """
    readings = filter_finite_readings(read_table(spark, data_dir, "device_readings"))
    samples = pivot_readings(readings, select_sensors("current_b", "soc")).dropna()
    valid_samples = samples.filter(col("soc").between(0, 100))
    interval_seconds = col("next.sample_time") - col("sample_time")
    charge_ah = col("current_b").cast("double") * interval_seconds / HOUR
    soc_swing = F.sum((col("next.soc").cast("double") - col("soc")) * signum(charge_ah))
    throughput = F.sum(F.abs(charge_ah))
    return (
        with_next_row(valid_samples, "device_id", "sample_time", MAX_GAP_SECONDS)
        .groupBy("device_id")
        .agg(
            count("*").alias("interval_count"),
            throughput.alias("throughput_ah"),
            soc_swing.alias("soc_swing"),
            when(soc_swing >= least_swing, percent(throughput, soc_swing)).alias(
                "capacity_ah"
            ),
        )
    )


def _watt_hours(seconds: Column) -> Column:
    return when(seconds <= MAX_GAP_SECONDS, col("watts") * seconds / HOUR)

"""Fleet-wide metrics estimated with sketches or with models trained on the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    try_add,
    when,
)

from voltreel.functions.numbers import clamp, floor_to_multiple
from voltreel.functions.sketches import distinct_sketch, approx_quantiles
from voltreel.functions.times import DAY, HOUR
from voltreel.models.clustering import assign_clusters
from voltreel.models.regression import fit_linear
from voltreel.models.seasonal import fit_seasonal
from voltreel.operators.readings import (
    SAMPLE_KEY,
    SENSORS,
    filter_finite_readings,
    value_for_type,
    select_sensors,
    pivot_readings,
)
from voltreel.sources.tables import read_table
from voltreel.storage.scratch import materialize

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# 2023-12-01 00:00 UTC
TRAINING_END = 1_701_388_800


def approx_daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active devices per day and over a trailing seven-day window.

    One HyperLogLog sketch is built per day, and weekly counts come from merging daily sketches.
    """
    daily_sketches = (
        read_table(spark, data_dir, "device_readings")
        .groupBy(floor_to_multiple(col("sample_time"), DAY).alias("day"), "device_id")
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("readings"),
            distinct_sketch(col("device_id")).alias("devices"),
        )
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(try_add("day", col("days_later") * DAY).alias("day_start"))
        .agg(
            F.max(when(is_same_day, col("readings"))).alias("reading_count"),
            F.max(when(is_same_day, hll_sketch_estimate("devices"))).alias(
                "day_devices"
            ),
            hll_sketch_estimate(hll_union_agg("devices")).alias("week_devices"),
        )
        .dropna(subset="reading_count")
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 1st and 99th percentile of every sensor across the fleet."""
    quantiles = approx_quantiles(col("data_value"), list(QUANTILES.values()))
    return (
        filter_finite_readings(read_table(spark, data_dir, "device_readings"))
        .groupBy("data_type")
        .agg(count("*").alias("value_count"), quantiles.alias("quantiles"))
        .withColumns({name: get("quantiles", i) for i, name in enumerate(QUANTILES)})
        .drop("quantiles")
    )


def soc_estimation(
    spark: SparkSession, data_dir: str, *, training_end: int = TRAINING_END
) -> DataFrame:
    """Estimate a battery's state of charge from its voltage, current and temperature.

    The model is trained on samples before ``training_end`` and scores the remaining samples. It is
    linear: resting voltage indicates the charge, and load and temperature offset that voltage.
    """
    features = ["voltage_b", "current_b", "temperature"]
    readings = filter_finite_readings(read_table(spark, data_dir, "device_readings"))
    samples = pivot_readings(readings, select_sensors(*features, "soc")).dropna()
    is_training = col("sample_time") < training_end
    holdout = samples.filter(~is_training)

    model = fit_linear(
        materialize(samples.filter(is_training).drop(*SAMPLE_KEY)), features, "soc"
    )
    if model is None:
        holdout = holdout.filter(lit(False))
        estimate = lit(None).cast("double")
    else:
        estimate = clamp(model.predict(), *model.bounds["soc"])
    return holdout.select(*SAMPLE_KEY, "soc", estimate.alias("estimated_soc"))


def device_temperature_forecast(
    spark: SparkSession, data_dir: str, *, training_end: int = TRAINING_END
) -> DataFrame:
    """Forecast each device's hourly temperature weeks ahead, alongside the observed values.

    The forecast is the device's baseline plus fleet-wide daily seasonality, both fitted on
    readings before ``training_end``. Devices with no training data are excluded.
    """
    time = col("sample_time")
    readings = filter_finite_readings(read_table(spark, data_dir, "device_readings"))
    temperatures = readings.filter(col("data_type") == SENSORS["temperature"])
    training_data = temperatures.filter(time < training_end)
    model = fit_seasonal(training_data, "device_id", "sample_time", "data_value", DAY)
    hourly_means = materialize(
        temperatures.filter(time >= training_end)
        .groupBy("device_id", floor_to_multiple(time, HOUR).alias("hour_start"))
        .agg(avg("data_value").alias("mean_temperature"))
    )
    mid_hour = col("hour_start") + HOUR // 2
    return model.predict(hourly_means, mid_hour).withColumnRenamed(
        "forecast", "forecast_temperature"
    )


def device_profile_clusters(
    spark: SparkSession, data_dir: str, *, num_clusters: int = 4
) -> DataFrame:
    """Cluster devices into operating profiles by mean supply voltage, temperature and charge."""
    sensors = select_sensors("voltage_a", "temperature", "soc")
    means = (
        filter_finite_readings(read_table(spark, data_dir, "device_readings"))
        .filter(col("data_type").isin(*sensors.values()))
        .groupBy("device_id")
        .agg(
            *(
                avg(value_for_type(data_type)).alias(f"mean_{name}")
                for name, data_type in sensors.items()
            )
        )
        .dropna()
    )
    return assign_clusters(materialize(means), means.columns[1:], num_clusters)

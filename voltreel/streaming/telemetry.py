"""Structured Streaming jobs that consume the raw device log."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, expr, lit
from pyspark.sql.streaming import StreamingQuery

from voltreel.functions.evaluation import with_pushdown_barrier
from voltreel.functions.numbers import floor_to_multiple
from voltreel.functions.times import HOUR, window_start
from voltreel.operators.keyed import latest_per_key, sum_per_key
from voltreel.operators.readings import (
    READING_COLUMNS,
    SAMPLE_KEY,
    SENSORS,
    to_sensor_updates,
    filter_finite_readings,
    line_readings_table,
    live_wide_table,
    value_for_type,
    readings_table,
)
from voltreel.operators.records import (
    CLOCK_TOLERANCE_SECONDS,
    REJECTS_SCHEMA,
    delivery_delay,
    parse_log,
    rejected_entries,
    valid_entries,
    clear_valid_payloads,
)
from voltreel.operators.series import find_state_runs
from voltreel.operators.sizing import known_count
from voltreel.sources.feeds import with_line_positions
from voltreel.storage.daily import DailyTable
from voltreel.storage.scratch import cached
from voltreel.storage.tables import KeyedTable, VersionedTable, quarantine_path
from voltreel.streaming.runner import (
    TRIGGER_INTERVAL_SECONDS,
    observe_intake_metrics,
    is_fresh_start,
    start_stream,
)
from voltreel.streaming.state import deduplicate_entries, with_first_seen_markers

ALARM_GAP_SECONDS = 300


def start_ingest(
    source: DataFrame,
    target: str,
    interval: float | None = TRIGGER_INTERVAL_SECONDS,
    checkpoint: str | None = None,
    *,
    reset: bool = True,
    intact_ids: bool = False,
) -> StreamingQuery:
    """Clean and decode raw device records and upsert the readings into the telemetry table.

    Readings are deduplicated by keeping the highest ``entry_id``. Invalid records go to the
    quarantine table. A fresh start drops and recreates both tables unless ``reset`` is false.
    """
    spark = source.sparkSession
    tables = readings_table(spark, target), entry_quarantine(spark, target)
    parsed = _parse_with_metrics(source, intact_ids)
    return _start_upsert_stream(parsed, *tables, interval, checkpoint, reset)


def read_readings(
    spark: SparkSession, target: str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Read all telemetry or a time range, with one row per device, sample time and sensor type."""
    return readings_table(spark, target).read_span(start, end).select(READING_COLUMNS)


def start_line_ingest(
    source: DataFrame,
    target: str,
    interval: float | None = TRIGGER_INTERVAL_SECONDS,
    checkpoint: str | None = None,
    *,
    reset: bool = True,
    intact_ids: bool = False,
) -> StreamingQuery:
    """Like ``start_ingest``, but for records from ``read_record_lines``, which have no entry IDs.

    Readings are deduplicated by keeping the last line, ordered by file name and then position in
    the file, so the result does not depend on file arrival order or micro-batch boundaries.
    """
    spark = source.sparkSession
    tables = line_readings_table(spark, target), line_quarantine(spark, target)
    parsed = _parse_with_metrics(source, intact_ids)
    return _start_upsert_stream(
        parsed, *tables, interval, checkpoint, reset, with_line_positions
    )


def read_line_readings(spark: SparkSession, target: str) -> DataFrame:
    """Read the telemetry table written by ``start_line_ingest``."""
    return line_readings_table(spark, target).read().select(READING_COLUMNS)


def line_quarantine(spark: SparkSession, target: str) -> VersionedTable:
    """Return the quarantine table of invalid lines and rejection reasons for ``target``."""
    schema = "file_name string, position bigint, payload string, reason string"
    return VersionedTable(spark, quarantine_path(target, "lines"), schema)


def start_wide_ingest(
    source: DataFrame,
    target: str,
    interval: float | None = TRIGGER_INTERVAL_SECONDS,
    checkpoint: str | None = None,
    *,
    intact_ids: bool = False,
) -> StreamingQuery:
    """Upsert raw device records into the wide table, writing each packet to its sensor's column."""
    table = live_wide_table(source.sparkSession, target)
    quarantine = entry_quarantine(source.sparkSession, target)

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        with admitted(batch, quarantine, batch_name) as entries:
            table.upsert(to_sensor_updates(entries), batch_name)

    parsed = _parse_with_metrics(source, intact_ids)
    return start_stream(parsed, write_batch, table, interval, checkpoint, reset=False)


def read_wide(spark: SparkSession, target: str) -> DataFrame:
    """Read the wide table, with one row per device and sample time."""
    return live_wide_table(spark, target).read().select(*SAMPLE_KEY, *SENSORS)


def entry_quarantine(spark: SparkSession, target: str) -> KeyedTable:
    """Return the quarantine table of invalid entries and rejection reasons for ``target``."""
    return KeyedTable(
        spark, quarantine_path(target, "entries"), REJECTS_SCHEMA, ["entry_id"]
    )


@contextmanager
def admitted(
    parsed: DataFrame, quarantine: VersionedTable, batch: str = ""
) -> Iterator[DataFrame]:
    """Quarantine invalid entries and yield valid ones, caching the log to parse it only once."""
    with cached(parsed):
        quarantine.append(rejected_entries(parsed), batch)
        yield valid_entries(parsed)


def start_fleet_state(
    source: DataFrame,
    target: str,
    interval: float | None = TRIGGER_INTERVAL_SECONDS,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Maintain the latest reading per device and sensor without scanning historical data.

    Readings timestamped more than a minute after their arrival are dropped, because a
    future-dated reading would mask all valid readings until its timestamp had passed.
    """
    table = fleet_state_table(source.sparkSession, target)
    entries = valid_entries(parse_log(source)).filter(
        delivery_delay() >= -CLOCK_TOLERANCE_SECONDS
    )
    readings = entries.select(table.schema.names)
    return start_stream(readings, table.upsert, table, interval, checkpoint)


def read_fleet_state(spark: SparkSession, target: str) -> DataFrame:
    """Return the latest reading for each device and sensor type."""
    return fleet_state_table(spark, target).read().drop("entry_id")


def fleet_state_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of each sensor's latest sample, breaking ties by highest ``entry_id``."""

    def keep_latest(df: DataFrame, keys: list[str]) -> DataFrame:
        # Pack both sort columns into one decimal, which, unlike a struct, allows hash aggregation.
        sort_key = col("sample_time").cast("decimal(10, 0)") * Decimal(2**64) + col(
            "entry_id"
        )
        return latest_per_key(df.withColumn("order", sort_key), keys, "order")

    schema = (
        "device_id string, data_type int, sample_time bigint, data_value float, data_crc int, "
        "entry_id bigint"
    )
    return KeyedTable(spark, target, schema, ["device_id", "data_type"], keep_latest)


def start_overheat_alarms(
    source: DataFrame,
    target: str,
    interval: float | None = TRIGGER_INTERVAL_SECONDS,
    checkpoint: str | None = None,
    *,
    hotter_than: float = 45.0,
) -> StreamingQuery:
    """Track the periods in which each device overheats, for ``read_overheat_alarms``.

    Each batch records the first and last overheat time and the peak temperature per device and
    time slot. These aggregates are sufficient because a slot is too short to contain the end of
    one alarm and the start of another. The stream is therefore stateless, and an entry can extend
    or merge alarms no matter how late it arrives.
    """
    table = hot_slots_table(source.sparkSession, target)
    time = col("sample_time")
    slots = filter_overheat_readings(source, hotter_than).withColumns(
        {
            "slot": floor_to_multiple(time, ALARM_GAP_SECONDS),
            "first_time": time,
            "last_time": time,
        }
    )
    return start_stream(
        slots.select(table.schema.names), table.upsert, table, interval, checkpoint
    )


def filter_overheat_readings(raw_log: DataFrame, hotter_than: float) -> DataFrame:
    """Return finite temperature readings above ``hotter_than``, decoding each packet only once."""
    readings = valid_entries(parse_log(raw_log)).select(
        *SAMPLE_KEY, with_pushdown_barrier("data_type", "data_value")
    )
    return filter_finite_readings(readings).filter(
        value_for_type(SENSORS["temperature"]) > hotter_than
    )


def read_overheat_alarms(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per alarm, including ongoing alarms.

    An alarm ends after five minutes without an overheat reading.
    """
    bounds = explode(array_distinct(array("first_time", "last_time"))).alias("time")
    events = (
        hot_slots_table(spark, target)
        .read()
        .select("*", bounds, lit(True).alias("is_hot"))
    )
    alarms = find_state_runs(
        events, "device_id", "time", "is_hot", ALARM_GAP_SECONDS, peaks=["data_value"]
    )
    return alarms.drop("is_hot").toDF(
        "device_id", "alarm_start", "alarm_end", "peak_temperature"
    )


def hot_slots_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table that merges overheat aggregates per device and time slot across batches."""

    def merge_slots(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(keys).agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max("data_value").alias("data_value"),
        )

    schema = "device_id string, slot bigint, first_time bigint, last_time bigint, data_value float"
    return KeyedTable(spark, target, schema, ["device_id", "slot"], merge_slots)


def start_hourly_stats(
    source: DataFrame,
    target: str,
    interval: float | None = TRIGGER_INTERVAL_SECONDS,
    checkpoint: str | None = None,
    *,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Maintain fleet-wide statistics of finite values per sensor type and hour of sample time.

    Each batch merges its partial aggregates into the table, so an hourly window is never finalized
    and an entry is counted no matter how late it arrives. See ``with_first_seen_markers`` for
    ``forget_after``.
    """
    table = hourly_stats_table(source.sparkSession, target)
    hour_start = floor_to_multiple(col("sample_time"), HOUR).alias("hour_start")
    entries = valid_entries(parse_log(source)).select(
        "entry_id", with_pushdown_barrier(hour_start, "data_type", "data_value")
    )
    initial_stats = dict.fromkeys(
        ["min_value", "max_value", "value_sum"], col("data_value")
    )

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        new_rows = deduplicate_entries(batch).filter("is_new")
        table.upsert(
            new_rows.withColumns({"entry_count": lit(1), **initial_stats}), batch_name
        )

    marked_entries = with_first_seen_markers(
        filter_finite_readings(entries), source, forget_after
    )
    return start_stream(marked_entries, write_batch, table, interval, checkpoint)


def read_hourly_stats(spark: SparkSession, target: str) -> DataFrame:
    """Return the count, minimum, maximum and mean per hour and sensor type."""
    mean = col("value_sum") / col("entry_count")
    return (
        hourly_stats_table(spark, target)
        .read()
        .withColumn("avg_value", mean)
        .drop("value_sum")
    )


def hourly_stats_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table that merges partial hourly aggregates across batches."""

    def merge_stats(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(keys).agg(
            F.sum("entry_count").alias("entry_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("value_sum").alias("value_sum"),
        )

    schema = (
        "hour_start bigint, data_type int, entry_count bigint, "
        "min_value float, max_value float, value_sum double"
    )
    return KeyedTable(spark, target, schema, ["hour_start", "data_type"], merge_stats)


def start_health_monitor(
    source: DataFrame,
    target: str,
    interval: float | None = TRIGGER_INTERVAL_SECONDS,
    checkpoint: str | None = None,
    *,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Count deliveries and distinct, invalid and delayed entries per hour of arrival.

    See ``with_first_seen_markers`` for ``forget_after``.
    """
    table = health_table(source.sparkSession, target)
    hour_start = window_start("received_at", HOUR).alias("hour_start")
    is_invalid = col("reason").isNotNull()
    is_delayed = ~is_invalid & (delivery_delay() > CLOCK_TOLERANCE_SECONDS)
    entries = parse_log(source).select(
        "entry_id",
        hour_start,
        is_invalid.alias("is_invalid"),
        is_delayed.alias("is_delayed"),
    )
    count_columns = {
        "entry_count": expr("int(is_new)"),
        "invalid_count": expr("int(is_new AND is_invalid)"),
        "delayed_count": expr("int(is_new AND is_delayed)"),
    }

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        table.upsert(deduplicate_entries(batch).withColumns(count_columns), batch_name)

    marked_entries = with_first_seen_markers(entries, source, forget_after)
    return start_stream(marked_entries, write_batch, table, interval, checkpoint)


def read_health(spark: SparkSession, target: str) -> DataFrame:
    """Return counts of deliveries and distinct, invalid and delayed entries per hour of arrival."""
    return health_table(spark, target).read()


def health_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table that sums hourly health counts across batches."""
    schema = (
        "hour_start timestamp_ntz, delivery_count bigint, entry_count bigint, "
        "invalid_count bigint, delayed_count bigint"
    )
    return KeyedTable(spark, target, schema, ["hour_start"], sum_per_key)


def _start_upsert_stream(
    parsed: DataFrame,
    table: DailyTable,
    quarantine: VersionedTable,
    interval: float | None,
    checkpoint: str | None,
    reset: bool,
    prepare_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    if reset and is_fresh_start(table, checkpoint):
        quarantine.recreate()

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        prepared_batch = prepare_batch(batch)
        with admitted(prepared_batch, quarantine, batch_name) as entries:
            # The quarantine write materialized the cache, so its row count is already available.
            table.upsert(entries, batch_name, at_most=known_count(prepared_batch))

    return start_stream(parsed, write_batch, table, interval, checkpoint, reset=reset)


def _parse_with_metrics(source: DataFrame, intact_ids: bool) -> DataFrame:
    parsed = clear_valid_payloads(parse_log(source, intact_ids=intact_ids))
    return observe_intake_metrics(parsed, col("reason").isNotNull())

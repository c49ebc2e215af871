"""Audits for issues that ingestion does not report: overwrites, checksums, ids and clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from voltreel.functions.packets import expected_crc, float_from_bits
from voltreel.operators.joins import HOT_KEY_ROWS, MAX_HOT_KEYS, SAMPLES_PER_SLICE
from voltreel.operators.readings import READING_KEY, SAMPLE_KEY
from voltreel.operators.records import (
    CLOCK_TOLERANCE_SECONDS,
    delivery_delay,
    parse_log,
    extract_raw_device_id,
    valid_entries,
)
from voltreel.operators.sizing import repartition_by_key_hash
from voltreel.sources.tables import read_table

# 2000-01-01 UTC. An earlier timestamp means the device clock was reset to zero.
MIN_VALID_SAMPLE_TIME = 946_684_800
# Approximate task memory needed to collect entries into sets, relative to plain rows.
_SET_WEIGHT = 4
# Entries with a hot sample key are salted in blocks of up to 2**10 rows.
_BLOCK_BITS = 10


def telemetry_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings written with conflicting values, which the upsert silently overwrites."""
    entry_count, hot_keys = _estimate_count_and_hot_keys(
        read_table(spark, data_dir, "device_log")
    )
    writes_per_value = (
        _find_overwrite_candidates(_entries(spark, data_dir), entry_count, hot_keys)
        .groupBy(*READING_KEY, "value_bits")
        .agg(
            count_distinct("entry_id").alias("writes"),
            F.min("entry_id").alias("first_entry"),
            F.max("entry_id").alias("last_entry"),
        )
    )
    return (
        writes_per_value.groupBy(READING_KEY)
        .agg(
            F.sum("writes").alias("write_count"),
            count("*").alias("value_count"),
            float_from_bits(min_by("value_bits", "first_entry")).alias(
                "earliest_value"
            ),
            float_from_bits(max_by("value_bits", "last_entry")).alias("latest_value"),
        )
        .filter(col("value_count") > 1)
    )


def telemetry_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrupted packets per device by checking the CRC, which ingestion stores unverified."""
    is_corrupted = expected_crc(col("packet")) != col("data_crc")
    return (
        _entries(spark, data_dir)
        .select("entry_id", "device_id", is_corrupted.alias("corrupted"))
        .distinct()
        .groupBy("device_id")
        .agg(
            count("*").alias("packet_count"),
            count_if("corrupted").alias("corrupted_count"),
        )
    )


def device_id_cleanup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag device ids that change or collide when record cleanup strips the letter ``u``."""
    id_mappings = (
        _entries(spark, data_dir)
        .groupBy(extract_raw_device_id(col("payload")).alias("sent_id"), "device_id")
        .agg(count_distinct("entry_id").alias("entry_count"))
    )
    return id_mappings.withColumns(
        {
            "altered": col("sent_id") != col("device_id"),
            "merged": count("*").over(Window.partitionBy("device_id")) > 1,
        }
    )


def device_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that report incorrect timestamps because their clock was reset or runs ahead.

    For each device, count the entries timestamped before 2000 and those timestamped more than a
    minute after arrival, and return the arrival time of the latest such entry.
    """
    is_reset = col("sample_time") < MIN_VALID_SAMPLE_TIME
    is_ahead = delivery_delay() < -CLOCK_TOLERANCE_SECONDS
    return (
        _entries(spark, data_dir)
        .filter(is_reset | is_ahead)
        .select("entry_id", "device_id", "received_at", is_reset.alias("reset"))
        .distinct()
        .groupBy("device_id")
        .agg(
            count_if("reset").alias("reset_count"),
            count_if(~col("reset")).alias("ahead_count"),
            F.max("received_at").alias("last_fault_at"),
        )
    )


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_entries(parse_log(read_table(spark, data_dir, "device_log")))


def _find_overwrite_candidates(
    entries: DataFrame, entry_count: int, hot_keys: list[int]
) -> DataFrame:
    """Return the writes for each sample (device and time) where a sensor has conflicting values.

    Other samples are filtered out with a single shuffle. Samples whose key hash is in ``hot_keys``
    are too large for one task, so they are salted and returned unfiltered. The salt is based on
    row position because their entries may all be duplicates. ``entries`` must come directly from
    a scan so that a retried task assigns rows to the same partitions.
    """
    # An empty ``isin`` would be constant-folded, which would drop ``block`` from the grouping keys.
    is_hot_key = array_contains(
        lit(hot_keys).cast("array<bigint>"), xxhash64(*SAMPLE_KEY)
    )
    salt = when(is_hot_key, shiftright(monotonically_increasing_id(), _BLOCK_BITS))
    # Spark sorts groups for ``collect_set``, and times compare faster than ids that share a prefix.
    group_keys = ["sample_time", "device_id", "block"]
    sensors = array_distinct("writes.data_type")
    values = array_distinct(
        transform("writes", lambda w: w.value_bits * 256 + w.data_type)
    )
    salted = entries.withColumn("block", salt)
    return (
        repartition_by_key_hash(salted, *group_keys, at_most=entry_count * _SET_WEIGHT)
        .groupBy(group_keys)
        .agg(collect_set(struct("data_type", "value_bits", "entry_id")).alias("writes"))
        .filter(col("block").isNotNull() | (size(values) > size(sensors)))
        .select(*SAMPLE_KEY, inline("writes"))
    )


def _estimate_count_and_hot_keys(log: DataFrame) -> tuple[int, list[int]]:
    """Return the log's estimated valid entry count and the hashes of its hot sample keys.

    A stuck device clock produces a hot key. Parsing is expensive, so only a fraction of the log is
    parsed here. The estimates affect partitioning only, never the results.
    """
    fraction = SAMPLES_PER_SLICE / HOT_KEY_ROWS
    sampled_entries = valid_entries(parse_log(log.sample(fraction, seed=0)))
    key_counts = (
        sampled_entries.select(xxhash64(*SAMPLE_KEY).alias("key")).rollup("key").count()
    )
    frequent_keys = key_counts.filter(col("count") > SAMPLES_PER_SLICE).orderBy(
        desc("count")
    )
    hot_key_counts = dict(frequent_keys.take(1 + MAX_HOT_KEYS))
    entry_count = round(hot_key_counts.pop(None, 0) / fraction)
    return entry_count, list(hot_key_counts)

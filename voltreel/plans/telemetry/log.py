"""Batch jobs that load the raw device log into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct

from voltreel.operators.readings import READING_KEY, readings_table
from voltreel.operators.records import (
    REJECTS_SCHEMA,
    parse_log,
    rejected_entries,
    valid_entries,
    clear_valid_payloads,
)
from voltreel.sources.schemas import SCHEMAS
from voltreel.sources.tables import read_table
from voltreel.storage.scratch import output_path
from voltreel.storage.tables import KeyedTable, save
from voltreel.streaming.telemetry import admitted, entry_quarantine

ARCHIVE_SCHEMA = (
    "entry_id bigint, received_at timestamp_ntz, " + SCHEMAS["device_readings"]
)


def telemetry_decode_archive(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Decode the log into an archive table that keeps every valid entry, for audit and replay."""
    archive = archive_table(spark, output_path(spark, target, "archive"))
    archive.upsert(valid_entries(parse_log(read_table(spark, data_dir, "device_log"))))
    return archive.read()


def telemetry_rejects(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write entries that cannot be decoded to a quarantine table, with their rejection reasons."""
    rejects = rejects_table(spark, output_path(spark, target, "rejects"))
    rejects.upsert(
        rejected_entries(parse_log(read_table(spark, data_dir, "device_log")))
    )
    return rejects.read()


def telemetry_merge_backfill(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Upsert the log into a copy of the telemetry table, inserting and overwriting readings.

    Invalid entries are quarantined. The first run creates the copy. Later runs write only the
    log's readings, as streaming ingestion does, so ``target`` may also be the table of a paused
    ingestion stream.
    """
    source = read_table(spark, data_dir, "device_readings")
    table = readings_table(spark, output_path(spark, target, "readings"))
    parsed = clear_valid_payloads(parse_log(read_table(spark, data_dir, "device_log")))
    with admitted(parsed, entry_quarantine(spark, table.path)) as entries:
        if table.version():
            table.upsert(entries)
        else:
            table.replace(source.unionByName(entries, allowMissingColumns=True))
    return table.read().select(source.columns)


def telemetry_log_compaction(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write a compacted version of the log, without superseded entries, for faster replay."""
    compacted = compact_log(read_table(spark, data_dir, "device_log"))
    return save(compacted, output_path(spark, target, "compacted-log"))


def compact_log(log: DataFrame) -> DataFrame:
    """Return the latest valid entry for each reading, with the number of entries it supersedes."""
    entry = struct("entry_id", "received_at", "payload")
    return (
        valid_entries(parse_log(log))
        .select(*READING_KEY, "entry_id", "received_at", "payload")
        .distinct()
        .groupBy(READING_KEY)
        .agg(max_by(entry, "entry_id").alias("latest"), count("*").alias("entries"))
        .select("latest.*", (col("entries") - 1).alias("superseded_count"))
    )


def archive_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of decoded entries from all logs archived at ``target``."""
    return KeyedTable(spark, target, ARCHIVE_SCHEMA, ["entry_id"])


def rejects_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of all invalid log entries quarantined at ``target``."""
    return KeyedTable(spark, target, REJECTS_SCHEMA, ["entry_id"])

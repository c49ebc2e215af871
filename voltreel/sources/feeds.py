"""Streaming readers. Files and Kafka can be replayed after a failure; a socket cannot."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft

from voltreel.functions.evaluation import row_index_in_partition
from voltreel.functions.times import to_utc_time
from voltreel.sources.schemas import SCHEMAS
from voltreel.sources.tables import project_to_schema, resolve_catalog_table

# Per-trigger limits that split a backlog across multiple micro-batches.
FILES_PER_BATCH = 1_000
MESSAGES_PER_BATCH = 50_000_000

# An entry ID packs the Kafka partition into its low bits and the offset into the rest.
_PARTITION_BITS = 16


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    if table := resolve_catalog_table(data_dir, name):
        reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
        return project_to_schema(reader.table(table), SCHEMAS[name])
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return read_feed_stream(spark, f"{data_dir}/{{{name}.parquet}}", name)


def read_feed_stream(
    spark: SparkSession,
    source: str,
    name: str,
    *,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    feed: int = 1,
) -> DataFrame:
    """Read ``source`` as a stream with the schema of the table ``name``.

    ``source`` is a folder of Parquet, JSON or text files, ``kafka://servers/topic`` or
    ``socket://host:port``. Text, Kafka and socket sources provide raw lines, which are tagged with
    their arrival time (``received_at``) and the ``feed`` number. Of these, only Kafka provides the
    ``entry_id`` the device log requires; for device records in text files see ``read_record_lines``.
    """
    schema = SCHEMAS[name]
    source_url = urlsplit(source)
    reader = spark.readStream
    if source_url.scheme == "kafka":
        df = parse_kafka_messages(
            reader.format("kafka")
            .option("kafka.bootstrap.servers", source_url.netloc)
            .option("subscribe", source_url.path.lstrip("/"))
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", MESSAGES_PER_BATCH)
            .load()
        )
    elif source_url.scheme == "socket":
        df = reader.load(
            format="socket",
            host=source_url.hostname,
            port=source_url.port,
            includeTimestamp=True,
        ).select(_received_at("timestamp"), col("value").alias("line"))
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if file_format != "text":
            return reader.load(source, file_format, schema)
        df = reader.text(source).select(
            _received_at("_metadata.file_modification_time"), col("value").alias("line")
        )
    return project_to_schema(
        df.withColumns({"payload": col("line"), "feed": lit(feed)}), schema
    )


def read_record_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from text files as ``payload``, with ``file_name`` and ``position``.

    File names must sort in record order, e.g. by using zero-padded numbers or timestamps.
    Apply ``with_line_positions`` to each micro-batch to get a per-line ``position``.
    """
    lines_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        input_dir
    )
    return lines_df.selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS position",
        "value AS payload",
    )


def with_line_positions(batch: DataFrame) -> DataFrame:
    """Make ``position`` increase monotonically within each file. Call this before any shuffle.

    The input value is the split's byte offset. Lines take at least one byte, so none collide.
    """
    return batch.withColumn("position", col("position") + row_index_in_partition())


def parse_kafka_messages(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka messages to ``entry_id``, ``received_at`` and ``line`` columns.

    ``entry_id`` is unique in the topic but only ordered within a partition, so producers must
    key their messages by device to get last-write-wins semantics.
    """
    return messages_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("entry_id"),
        _received_at("timestamp"),
        col("value").cast("string").alias("line"),
    )


def _received_at(timestamp_col: str) -> Column:
    return to_utc_time(col(timestamp_col)).alias("received_at")

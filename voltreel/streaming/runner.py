"""Helpers for running streaming queries that write micro-batches to versioned tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from voltreel.session import is_local, get_unset_defaults, scoped_settings
from voltreel.storage.folders import Folder
from voltreel.storage.tables import VersionedTable

TRIGGER_INTERVAL_SECONDS = 4
COMPACTION_SECONDS = 1800
# Pass as the trigger interval to process all currently available data and then stop.
AVAILABLE_NOW = None

# Default streaming configs, applied unless the session already sets them.
STREAM_DEFAULTS = {
    # Keep state on disk rather than on the heap, and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra read per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state store preallocates megabytes of disk, even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Micro-batches are only cached for seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_SIMPLE_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    table: VersionedTable,
    interval: float | None,
    checkpoint: str | None = None,
    *,
    reset: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_name)`` with new or updated rows.

    ``batch_name`` is stable when a micro-batch is replayed after a failure, so tables can detect
    replays. ``checkpoint`` defaults to a location inside the table's folder. If ``reset`` is set,
    a fresh start truncates the table.
    """
    spark = df.sparkSession
    if reset and is_fresh_start(table, checkpoint):
        table.recreate()
    else:
        table.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(batch_df, f"{query_id.replace('-', '')}_{batch_id}")

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    if interval is AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{round(interval * 1000)} milliseconds")
    checkpoint_folder = Folder(spark, _checkpoint_path(table, checkpoint))
    with scoped_settings(spark, _missing_settings(spark, checkpoint_folder)):
        return writer.start(checkpointLocation=checkpoint_folder.path)


def tend(
    query: StreamingQuery,
    tables: Sequence[VersionedTable],
    seconds: float = COMPACTION_SECONDS,
) -> None:
    """Compact the tables periodically until the query ends, without blocking micro-batches."""
    while not query.awaitTermination(seconds):
        for table in tables:
            table.compact()


def observe_intake_metrics(df: DataFrame, is_rejected: Column) -> DataFrame:
    """Report per-batch ``received`` and ``rejected`` counts as the ``intake`` observed metric."""
    metrics = [count("*").alias("received"), count_if(is_rejected).alias("rejected")]
    return df.observe("intake", *metrics)


def is_fresh_start(table: VersionedTable, checkpoint: str | None) -> bool:
    """Return whether the checkpoint has no offsets, so the source is read from the beginning."""
    return not Folder(
        table.spark, f"{_checkpoint_path(table, checkpoint)}/offsets"
    ).names()


def _checkpoint_path(table: VersionedTable, checkpoint: str | None) -> str:
    return checkpoint or f"{table.path}/checkpoint"


def _missing_settings(
    spark: SparkSession, checkpoint_folder: Folder
) -> dict[str, object]:
    defaults: dict[str, object] = dict(STREAM_DEFAULTS)
    if checkpoint_folder.is_local():
        # On a local filesystem, the default manager spawns several processes per checkpoint file.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _SIMPLE_CHECKPOINT_MANAGER
        )
    if is_local(spark):
        # One machine cannot commit Spark's default of 200 state stores every few seconds.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    return get_unset_defaults(spark, defaults)

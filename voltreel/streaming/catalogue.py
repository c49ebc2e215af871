"""Helpers for using the video catalogue in stream-static joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from voltreel.operators.sizing import fits_broadcast, shuffle_partitions
from voltreel.storage.scratch import materialize
from voltreel.storage.tables import VersionedTable, writable_copy
from voltreel.streaming.runner import is_fresh_start


def snapshot_catalogue(
    videos: DataFrame, table: VersionedTable, checkpoint: str | None
) -> DataFrame:
    """Return the catalogue as of the stream's fresh start, prepared for joins on ``video_id``.

    The snapshot is stored under the stream's target table, so it stays consistent across restarts
    and executor loss. A small snapshot is broadcast. A large one is partitioned and sorted by the
    join key and cached, so that joins shuffle only the micro-batch.
    """
    snapshot_table = writable_copy(videos, f"{table.path}/catalogue")
    if is_fresh_start(table, checkpoint):
        snapshot_table.replace(videos)
    snapshot_df = snapshot_table.read()
    if fits_broadcast(snapshot_df):
        return broadcast(snapshot_df)
    partitioned_df = snapshot_df.repartition(
        shuffle_partitions(snapshot_df), "video_id"
    )
    catalogue = partitioned_df.sortWithinPartitions("video_id").persist()
    # Materialize the cache; joins only reuse its partitioning once it is populated.
    catalogue.count()
    return catalogue


def bloom_filter_known_videos(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Keep rows whose ``line`` is a catalogue ``video_id``, allowing rare false positives.

    Uses a Bloom filter with a bit array of at most 8 MB, so lines are never shuffled regardless
    of catalogue size. The false positive rate is 1 in 4,000 at one million videos.
    """
    word, mask = _bloom_filter_bits("video_id")
    bitset = materialize(
        catalogue.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word, mask = _bloom_filter_bits("line")
    might_contain = (word == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)
    return lines.join(broadcast(bitset), might_contain, "semi")


def holding(catalogue: DataFrame, query: StreamingQuery) -> StreamingQuery:
    """Register a listener to unpersist a cached catalogue on termination, and return the query."""
    if catalogue.is_cached:
        listener = _CleanupListener(catalogue, str(query.runId))
        catalogue.sparkSession.streams.addListener(listener)
        if not query.isActive:
            listener.now()
    return query


def _bloom_filter_bits(col_name: str) -> tuple[Column, Column]:
    """Return a word index below 2**20 and a mask with up to four bits set.

    ``shiftleft`` uses only the low six bits of the shift amount.
    """
    bit_exprs = (
        f"shiftleft(1L, shiftright(hash({col_name}), {6 * i}))" for i in range(4)
    )
    return shiftrightunsigned(xxhash64(col_name), 44), expr(" | ".join(bit_exprs))


class _CleanupListener(StreamingQueryListener):
    def __init__(self, catalogue: DataFrame, run_id: str):
        self._catalogue = catalogue
        self._run_id = run_id

    def now(self) -> None:
        self._catalogue.unpersist()
        self._catalogue.sparkSession.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self._run_id:
            self.now()

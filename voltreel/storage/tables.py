"""Parquet tables that support overwrite, append and upsert with snapshot isolation for readers.

Each write is a Spark job that outputs to a new folder (see ``segments``), and upserts are merged
by a Spark aggregation. A table supports one writer at a time; ``compact`` may run concurrently.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from voltreel.storage.folders import Folder
from voltreel.storage.segments import Segment, Segments, get_current_version

# Retention period for superseded files. Must exceed the longest-running read of a table.
RETENTION_SECONDS = 3600

# Sentinel batch name for a segment with no data files.
_EMPTY = "empty"

_log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Raised when a commit is aborted because another writer modified the table."""


class VersionedTable:
    """A versioned table without a primary key.

    ``schema`` is a DDL string; any additional columns in the stored table are preserved.
    Until the first write, reads return ``origin``, so the table acts as a copy-on-write clone
    that never modifies the source data.
    """

    keys: Sequence[str] = ()
    time: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        origin: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self._segments = Segments(Folder(spark, f"{path}/data"))
        self._origin = origin
        self._version_read: int | None = None
        self.schema = self._stored_schema()
        self.add_columns(schema)

    def version(self) -> int:
        """Return the latest committed version, or 0 before the first write."""
        return self._segments.version()

    def read(self, version: int | None = None) -> DataFrame:
        """Return a snapshot at ``version`` (default: latest), unaffected by later writes."""
        live_segments = self._segments.live(version)
        if version is None:
            self._version_read = get_current_version(live_segments)
        if not live_segments and self._origin is not None:
            return self._conform(self._origin)
        return self._read(live_segments)

    def add_columns(self, schema: str) -> None:
        """Add any missing columns to the table schema. They are null for existing rows."""
        existing = self.schema.names
        new_fields = [
            field for field in StructType.fromDDL(schema) if field.name not in existing
        ]
        self.schema = StructType([*self.schema, *new_fields])

    def create(self) -> None:
        """Create the table with its declared schema if it does not exist."""
        if self.version():
            return
        if self._origin is None:
            self.recreate()
        else:
            self.replace(self._origin)

    def recreate(self) -> None:
        """Truncate the table by committing a new, empty version."""
        self._commit(None, whole=True, batch=_EMPTY)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Raises ``ConcurrentWriteError`` if another writer has modified the table since this
        instance last read it.
        """
        self._commit(df, whole=True)
        self.vacuum()

    def append(self, df: DataFrame, batch: str = "") -> None:
        """Append rows without rewriting existing data, so the cost is independent of table size.

        ``batch`` identifies a micro-batch and makes the write idempotent: a restarted stream
        replays its last batch, which is skipped if it has already been committed.
        """
        if batch and self._segments.has_batch(batch):
            # Upstream stateful operators only commit their state when their output is consumed.
            df.write.format("noop").mode("append").save()
            return
        if self._origin is not None:
            self.create()
        self._commit(self._resolve(self._conform(df)), whole=False, batch=batch)

    def compact(self) -> int:
        """Merge the segments appended since the last compaction and return the compacted version.

        That version can be read with a plain scan. Keyed tables are rewritten in full; in other
        tables each row is rewritten only once.
        """
        live = self._segments.live()
        to_merge = (
            live
            if self.keys
            else list(takewhile(lambda seg: seg.first == seg.last, live))
        )
        if len(to_merge) > 1:
            df = self._read(to_merge)
            # Sorting by key lets point lookups skip most Parquet pages.
            df = df.sortWithinPartitions(*self.keys) if self.keys else df
            first_version = 0 if to_merge == live else to_merge[-1].first
            folder = self._segments.begin(first_version, live[0].last, live[0].batch)
            df.write.parquet(folder.path)
            self._segments.commit(folder, self._description())
            _log.info(
                "%s: merged versions %d to %d", self.path, first_version, live[0].last
            )
        self.vacuum()
        return get_current_version(live)

    def vacuum(self, retention: float = RETENTION_SECONDS) -> None:
        """Delete unused folders written by this application.

        A folder becomes eligible for deletion ``retention`` seconds after a vacuum first finds
        it unused. Called automatically by ``replace`` and ``compact``.
        """
        self._segments.remove_own(self._unused(), retention)

    def unused_folders(self) -> list[str]:
        """List superseded folders and orphans of failed writes, including earlier applications'.

        Orphans of a failed overwrite are only listed after a later overwrite or compaction.
        """
        return [self._segments.path(name) for name in self._unused()]

    def _unused(self) -> list[str]:
        return [
            segment.name for segment in self._segments.superseded(self._segments.live())
        ]

    def _resolve(self, df: DataFrame) -> DataFrame:
        """Merge separately written rows into the table's logical rows. A no-op by default."""
        return df

    def _stored_schema(self) -> StructType:
        live = self._segments.live()
        if not live:
            return StructType()
        metadata = self._segments.description(live[0])
        # A keyed table can be opened without its keys as long as no segments need merging.
        key_mismatch = metadata["keys"] != list(self.keys) and (
            self.keys or self._paths(live)[1:]
        )
        if key_mismatch or metadata.get("time") != self.time:
            raise ValueError(
                f"{self.path} is keyed by {metadata['keys']} and dated by {metadata.get('time')}, "
                f"not by {list(self.keys)} and {self.time}"
            )
        return StructType.fromJson(metadata["schema"])

    def _conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the table schema, filling missing columns with null."""
        if df.dtypes == [
            (field.name, field.dataType.simpleString()) for field in self.schema
        ]:
            return df
        missing = {
            name: lit(None) for name in self.schema.names if name not in df.columns
        }
        return df.select(
            [
                missing.get(field.name, col(field.name))
                .cast(field.dataType)
                .alias(field.name)
                for field in self.schema
            ]
        )

    def _paths(self, segments: Sequence[Segment]) -> list[str]:
        return [
            self._segments.path(seg.name) for seg in segments if seg.batch != _EMPTY
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._conform(self.spark.range(0).limit(0).select())
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _read(self, segments: Sequence[Segment]) -> DataFrame:
        paths = self._paths(segments)
        df = self._scan(paths)
        return self._conform(self._resolve(df)) if len(paths) > 1 else df

    def _commit(self, df: DataFrame | None, *, whole: bool, batch: str = "") -> None:
        is_rewrite = whole and df is not None and self._version_read is not None
        base_version = self._version_read if is_rewrite else self.version()
        folder = self._segments.begin(
            0 if whole else base_version + 1, base_version + 1, batch
        )
        metadata = (
            {} if df is None else self._write(self._conform(df), folder, whole=whole)
        )
        self._publish(folder, base_version, metadata)

    def _write(self, df: DataFrame, folder: Folder, *, whole: bool) -> dict:
        """Write a segment's data files and return any extra metadata to commit with them."""
        df.write.parquet(folder.path)
        return {}

    def _publish(self, folder: Folder, base_version: int, metadata: dict) -> None:
        """Commit a written segment as version ``base_version + 1``."""
        if self.version() != base_version:
            raise ConcurrentWriteError(
                f"{self.path} has been changed since version {base_version}"
            )
        self._segments.commit(folder, self._description() | metadata)
        self._version_read = None
        _log.info("%s is at version %d", self.path, base_version + 1)

    def _description(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "keys": list(self.keys),
            "time": self.time,
        }


class KeyedTable(VersionedTable):
    """A table with one row per key.

    ``combine(df, keys)`` reduces each key to one row, e.g. the latest record or the sum. It is
    applied on each write and again when segments are read or compacted together, so it must be
    associative: the result cannot depend on how the rows were previously grouped. By default,
    rows are deduplicated by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame, list[str]], DataFrame] | None = None,
        *,
        origin: DataFrame | None = None,
    ):
        self.keys = list(keys)
        self._combine = combine
        super().__init__(spark, path, schema, origin=origin)

    def upsert(self, df: DataFrame, batch: str = "") -> None:
        """Insert rows with new keys and merge the rest with the existing rows."""
        self.append(df, batch)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return (
            self._combine(df, self.keys)
            if self._combine
            else df.dropDuplicates(self.keys)
        )


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path`` using its stored schema, regardless of which job wrote it.

    Raises ``ValueError`` for a keyed table with unmerged upserts: read it through its
    ``KeyedTable``, or compact it first.
    """
    table = VersionedTable(spark, path, "struct<>")
    if not table.version():
        raise FileNotFoundError(f"{path} holds no table")
    return table.read()


def writable_copy(df: DataFrame, path: str) -> VersionedTable:
    """Return the table at ``path``, with ``df`` as its initial content if it was never written."""
    return VersionedTable(df.sparkSession, path, _nullable_ddl(df), origin=df)


def save(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read back the new version."""
    table = writable_copy(df, path)
    table.replace(df)
    return table.read()


def quarantine(table: VersionedTable, kind: str, df: DataFrame) -> None:
    """Keep the rows that a batch job refused or removed in ``<table>/quarantine/<kind>``.

    The quarantine holds each distinct row once, so a job may be repeated.
    """
    target = VersionedTable(
        table.spark, quarantine_path(table.path, kind), _nullable_ddl(df)
    )
    target.replace(target.read().unionByName(df, allowMissingColumns=True).distinct())


def quarantine_path(table_path: str, kind: str) -> str:
    """Return a table's quarantine path for the given kind of rejected rows."""
    return f"{table_path}/quarantine/{kind}"


def _nullable_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()

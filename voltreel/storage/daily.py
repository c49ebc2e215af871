"""A keyed time-series table, partitioned by day and sorted by key within each partition.

Upserts are written to *pending* segments, whose metadata records the row count and affected days.
Affected days are merged on read, other days are scanned directly, and ``compact`` rewrites only
the affected days. The oldest live segment, the *base*, therefore maps each day to the segment
that stores it:

    data/0-1-.../day=19722/    still in use
    data/0-1-.../day=19723/    superseded
    data/0-5-.../day=19723/    base: this day merged with the upserts up to version 5
    data/6-6-...               pending
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor
from pyspark.sql.types import LongType, StructField, StructType

from voltreel.functions.numbers import clamp
from voltreel.functions.times import DAY
from voltreel.operators.sizing import repartition_by_key_hash, repartition_by_key_range
from voltreel.storage.folders import Folder
from voltreel.storage.segments import Segment, get_current_version
from voltreel.storage.tables import KeyedTable

# Clamp times to roughly the 32-bit range when partitioning, giving at most 49,714 day partitions.
TIME_RANGE = (-(2**31) - DAY, 2**31 + DAY)

# Maps each pending segment's path to its row count (None for older segments that lack one).
_Pending = dict[str, int | None]


class DailyTable(KeyedTable):
    """A ``KeyedTable`` partitioned by day on the key column ``time`` (epoch seconds).

    ``replace`` partitions rows by day and merges those with the same key. Rows are counted
    before merging, so larger inputs increase the number of tasks rather than their size.
    Cache DataFrames that are expensive to compute before writing them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame, list[str]], DataFrame],
        *,
        time: str,
    ):
        self.time = time
        super().__init__(spark, path, schema, keys, combine)

    def read_span(self, start: int | None = None, end: int | None = None) -> DataFrame:
        """Read rows in ``[start, end)``. Other day partitions are pruned before file listing."""
        first_day = _epoch_day(TIME_RANGE[0] if start is None else start)
        last_day = _epoch_day(TIME_RANGE[1] if end is None else end - 1)
        day_segments, pending, dirty_days = self._layout(self._segments.live())
        in_range = {
            day: name
            for day, name in day_segments.items()
            if first_day <= day <= last_day
        }
        df = self._read_days(in_range, pending, dirty_days).filter(
            col("day").between(first_day, last_day)
        )
        if start is not None:
            df = df.filter(col(self.time) >= start)
        if end is not None:
            df = df.filter(col(self.time) < end)
        return df.drop("day")

    def append(
        self, df: DataFrame, batch: str = "", *, at_most: int | None = None
    ) -> None:
        """Append rows with bounded task sizes. Pass the row bound ``at_most`` to skip a count."""
        super().append(
            repartition_by_key_hash(self._conform(df), *self.keys, at_most=at_most),
            batch,
        )

    def upsert(
        self, df: DataFrame, batch: str = "", *, at_most: int | None = None
    ) -> None:
        """Insert rows with new keys and merge those with existing keys; see ``append``."""
        self.append(df, batch, at_most=at_most)

    def compact(self) -> int:
        """Merge pending upserts into their day partitions and return the compacted version."""
        live_segments = self._segments.live()
        day_segments, pending, dirty_days = self._layout(live_segments)
        if len(live_segments) > 1 or pending:
            folder = self._segments.begin(
                0, live_segments[0].last, live_segments[0].batch
            )
            day_segments |= self._write_days(
                self._unresolved(day_segments, pending, dirty_days), folder
            )
            self._segments.commit(
                folder, self._description() | {"homes": list(day_segments.items())}
            )
        self.vacuum()
        return get_current_version(live_segments)

    def drop_before(self, time: int, version: int) -> None:
        """Delete rows before ``time``, unless the table has changed since ``version``.

        Rewrites only days with pending upserts, plus the cutoff day if ``time`` is not midnight.
        """
        day_segments, pending, dirty_days = self._layout(self._segments.live(version))
        first_day = _epoch_day(time)
        if _epoch_day(time - 1) == first_day:
            dirty_days.add(first_day)
        df = self._unresolved(day_segments, pending, dirty_days).filter(
            col(self.time) >= time
        )
        retained = {
            day: name
            for day, name in day_segments.items()
            if day >= first_day and day not in dirty_days
        }
        folder = self._segments.begin(0, version + 1, "")
        retained |= self._write_days(df, folder)
        self._publish(folder, version, {"homes": list(retained.items())})

    def _read(self, segments: Sequence[Segment]) -> DataFrame:
        return self._read_days(*self._layout(segments)).drop("day")

    def _write(self, df: DataFrame, folder: Folder, *, whole: bool) -> dict:
        if whole:
            return {"homes": list(self._write_days(self._dated(df), folder).items())}
        observation = Observation()
        metrics = collect_set(self._day()).alias("touched"), F.count("*").alias("rows")
        df.observe(observation, *metrics).write.parquet(folder.path)
        return {
            "touched": list(observation.get["touched"]),
            "rows": observation.get["rows"],
        }

    def _unused(self) -> list[str]:
        live_segments = self._segments.live()
        day_segments, _, _ = self._layout(live_segments)
        unused_paths = []
        referenced_segments = set(day_segments.values())
        for name in (
            segment.name for segment in self._segments.superseded(live_segments)
        ):
            if name in referenced_segments:
                days = _list_day_partitions(self._segments.folder / name)
                unused_paths += [
                    f"{name}/day={day}" for day in days if day_segments.get(day) != name
                ]
            else:
                unused_paths.append(name)
        return unused_paths

    def _layout(
        self, live_segments: Sequence[Segment]
    ) -> tuple[dict[int, str], _Pending, set[int]]:
        """Return the day-to-segment mapping, the pending upserts and the days they affect."""
        day_segments, pending, dirty_days = {}, {}, set()
        for segment in live_segments:
            metadata = self._segments.description(segment)
            day_segments.update(metadata.get("homes", ()))
            if days := metadata.get("touched"):
                pending[self._segments.path(segment.name)] = metadata.get("rows")
                dirty_days.update(days)
        return day_segments, pending, dirty_days

    def _read_days(
        self, day_segments: Mapping, pending: _Pending, dirty_days: set[int]
    ) -> DataFrame:
        unchanged_df = self._unresolved(
            day_segments, {}, day_segments.keys() - dirty_days
        )
        if not pending:
            return unchanged_df
        changed_df = repartition_by_key_hash(
            self._unresolved(day_segments, pending, dirty_days),
            *self.keys,
            at_most=self._count_unresolved(day_segments, pending, dirty_days),
        )
        return unchanged_df.unionByName(self._resolve_days(changed_df))

    def _count_unresolved(
        self, day_segments: Mapping, pending: _Pending, days: Collection[int]
    ) -> int:
        """Count the ``_unresolved`` rows, scanning only data with no row count in its metadata."""
        known_count = sum(count for count in pending.values() if count is not None)
        uncounted = {path: count for path, count in pending.items() if count is None}
        if uncounted or day_segments.keys() & days:
            return known_count + self._unresolved(day_segments, uncounted, days).count()
        return known_count

    def _unresolved(
        self, day_segments: Mapping, pending: _Pending, days: Collection[int]
    ) -> DataFrame:
        """Union the pending rows and the stored rows for ``days``, including a ``day`` column."""
        partition_paths = defaultdict(list)
        for day in sorted(day_segments.keys() & days):
            base_path = self._segments.path(day_segments[day])
            partition_paths[base_path].append(f"{base_path}/day={day}")
        schema = StructType([*self.schema, StructField("day", LongType())])
        stored_dfs = (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
            for base_path, paths in partition_paths.items()
        )
        return reduce(
            DataFrame.unionByName, stored_dfs, self._dated(self._scan(list(pending)))
        )

    def _write_days(self, df: DataFrame, folder: Folder) -> dict[int, str]:
        """Write day partitions, using one shuffle to merge by key and range-split large days."""
        merged_df = self._resolve_days(repartition_by_key_range(df, "day", *self.keys))
        sorted_df = merged_df.sortWithinPartitions("day", *self.keys)
        sorted_df.write.parquet(folder.path, partitionBy="day")
        return dict.fromkeys(_list_day_partitions(folder), folder.name)

    def _resolve_days(self, df: DataFrame) -> DataFrame:
        return self._combine(df, ["day", *self.keys]).select(df.columns)

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", self._day())

    def _day(self) -> Column:
        return floor(clamp(col(self.time), *TIME_RANGE) / DAY)


def _epoch_day(time: int) -> int:
    return min(max(time, TIME_RANGE[0]), TIME_RANGE[1]) // DAY


def _list_day_partitions(folder: Folder) -> list[int]:
    return [
        int(name.removeprefix("day="))
        for name in folder.names()
        if name.startswith("day=")
    ]

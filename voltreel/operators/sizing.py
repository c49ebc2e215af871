"""DataFrame size estimation and partition sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Minimum and maximum on-disk bytes per task.
TASK_BYTES_RANGE = (256 * 2**10, 64 * 2**20)
# Target rows per aggregation or sort task. This many readings use about 300 MB of memory.
TASK_ROWS = 500_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: for scans, the selected columns' share of the files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def known_count(rows: DataFrame) -> int | None:
    """Return the row count from plan statistics if available, e.g. for a materialized cache."""
    count = rows._jdf.queryExecution().optimizedPlan().stats().rowCount()
    return int(str(count.get())) if count.isDefined() else None


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(rows: DataFrame) -> int:
    """Return a partition count of one per core, adjusted to keep sizes in ``TASK_BYTES_RANGE``."""
    size_bytes = estimated_bytes(rows)
    max_partitions, min_partitions = (
        -(-size_bytes // task_bytes) for task_bytes in TASK_BYTES_RANGE
    )
    return max(
        1,
        min_partitions,
        min(max_partitions, rows.sparkSession.sparkContext.defaultParallelism),
    )


def repartition_by_key_range(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys``, up to about ``TASK_ROWS`` per partition. Triggers a count."""
    num_partitions = _partitions_by_count(rows, rows.count())
    if num_partitions > 1:
        return rows.repartitionByRange(num_partitions, *keys)
    return rows.repartitionByRange(*keys)


def repartition_by_key_hash(
    rows: DataFrame, *keys: str, at_most: int | None = None
) -> DataFrame:
    """Hash-partition by ``keys`` so that aggregating on them needs no additional shuffle.

    Each task gets up to about ``TASK_ROWS`` distinct keys. Triggers a count unless ``at_most``
    provides an upper bound on the number of rows.
    """
    num_partitions = _partitions_by_count(
        rows, rows.count() if at_most is None else at_most
    )
    return rows.repartition(num_partitions, *keys) if num_partitions > 1 else rows


def _partitions_by_count(rows: DataFrame, count: int) -> int:
    """Return 1 for up to ``TASK_ROWS`` rows, else one partition per ``TASK_ROWS`` or per core.

    The larger of the two counts is used. Spark sizes tasks by compressed bytes, which are a poor
    estimate of memory use for narrow rows.
    """
    min_partitions = -(-count // TASK_ROWS)
    return (
        max(min_partitions, rows.sparkSession.sparkContext.defaultParallelism)
        if min_partitions > 1
        else 1
    )

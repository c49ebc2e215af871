"""Aggregations, rankings and upserts by key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from voltreel.operators.joins import lookup_join
from voltreel.storage.scratch import materialize


def latest_per_key(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` per key. Tied rows must be exact duplicates.

    Using ``max_by`` per column instead of on a struct lets Spark hash-aggregate numeric columns.
    """
    return _aggregate_per_key(
        rows,
        keys,
        lambda name: F.max(name) if name == order_col else max_by(name, order_col),
    )


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the sum of every non-key column per key."""
    return _aggregate_per_key(rows, keys, F.sum)


def max_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum of every non-key column per key."""
    return _aggregate_per_key(rows, keys, F.max)


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based row number in ``place``.

    For ``k`` below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark limits each
    key to ``k`` rows per task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def rank_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, a 1-based row number per key, for groups of any size.

    A window would sort each key in a single task. Instead, a range sort spreads the key across
    partitions, where rows are numbered locally and offset by its row count in earlier partitions.
    """
    indexed = materialize(
        rows.orderBy(*keys, *order_by).withColumns(
            {"_stretch": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_length").over(
        Window.partitionBy(*keys).orderBy("_stretch")
    )
    offsets = (
        indexed.groupBy(*keys, "_stretch")
        .agg(count("*").alias("_length"), F.max("_row").alias("_last"))
        .select(*keys, "_stretch", (cumulative_count - col("_last")).alias("_shift"))
    )
    return lookup_join(
        indexed, materialize(offsets), [*keys, "_stretch"], nulls_match=True
    ).select(*rows.columns, (col("_row") + col("_shift")).alias("place"))


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    update_flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``target`` with ``changes`` upserted. ``changes`` must have one row per key.

    Shared columns are overwritten, even with null. Other columns keep their values, or are null for
    new keys. ``update_flags`` optionally maps a column to a boolean column in ``changes`` that
    controls whether each change updates it.
    """
    shared_cols = [
        name for name in target.columns if name in changes.columns and name not in keys
    ]
    incoming = changes.select(
        *keys, struct(*changes.drop(*keys).columns).alias("_change")
    )
    update_exprs = {}
    for name in shared_cols:
        flag_col = (update_flags or {}).get(name)
        should_update = (
            col("_change")[flag_col] if flag_col else col("_change").isNotNull()
        )
        update_exprs[name] = when(should_update, col("_change")[name]).otherwise(
            col(name)
        )
    return (
        target.join(incoming, list(keys), "full")
        .withColumns(update_exprs)
        .select(target.columns)
    )


def _aggregate_per_key(
    rows: DataFrame, keys: Sequence[str], agg_func: Callable[[str], Column]
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*(agg_func(name).alias(name) for name in value_cols))

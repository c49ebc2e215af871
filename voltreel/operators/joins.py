"""Joins that handle skewed keys.

Adaptive query execution splits a skewed partition only when both inputs come directly from a
shuffle and nothing downstream relies on their partitioning. These joins do not depend on it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from voltreel.operators.sizing import fits_broadcast, shuffle_partitions

HOT_KEY_ROWS = 10_000
# Keys beyond the 1,000 hottest hold under 0.1% of the rows each and are joined unsalted.
MAX_HOT_KEYS = 1_000
# Expected number of sampled rows for a key right at the hot key threshold.
SAMPLES_PER_SLICE = 100
# Hot keys are salted into slices sized so that this many fill one shuffle partition.
SLICES_PER_PARTITION = 16

_SALT_COLUMN = "_salt"
_HOT_KEY_CACHE: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per key: ``inner``, ``left``, ``semi`` or ``anti``.

    The dimension is broadcast if its stored size is within the session's threshold, so it should
    be read from a table or materialized. Otherwise, hot keys are detected in one scan of the join
    keys and salted. If ``facts`` is itself a join result, pass its stored source DataFrame as
    ``origin`` so that the scan does not execute the upstream join.
    """
    if fits_broadcast(dimension):
        return _join(facts, broadcast(dimension), keys, how, nulls_match)
    hot_keys = find_hot_keys(facts if origin is None else origin, keys)
    return salted_join(facts, dimension, keys, hot_keys, how, nulls_match)


def prepare_lookup_join(
    facts: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner-joins ``facts`` to a dimension, for reuse across iterations.

    Hot keys are detected once. Joins within one plan reuse the shuffle of the facts and use a
    shuffle hash join with the dimension as the build side, so the facts are never sorted.
    """
    hot_keys = find_hot_keys(facts, keys)
    return lambda dimension: salted_join(
        facts, dimension.hint("shuffle_hash"), keys, hot_keys
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to a salt count proportional to its frequency.

    Frequencies are estimates. They affect only how a join is partitioned, never its result.
    Inputs small enough for one task have no hot keys. Results are cached per DataFrame and keys.
    """
    cache = _HOT_KEY_CACHE.setdefault(rows, {})
    if tuple(keys) not in cache:
        cache[tuple(keys)] = {} if fits_broadcast(rows) else _count_hot_keys(rows, keys)
    return cache[tuple(keys)]


def _count_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    sample_fraction = min(1.0, SAMPLES_PER_SLICE / HOT_KEY_ROWS)
    counts = (
        rows.select(xxhash64(*keys).alias("key"))
        .sample(sample_fraction, seed=0)
        .rollup("key")
        .count()
    )
    frequent_keys = counts.filter(
        col("count") > sample_fraction * HOT_KEY_ROWS
    ).orderBy(desc("count"))
    top_counts = dict(frequent_keys.take(1 + MAX_HOT_KEYS))
    rows_per_salt = top_counts.pop(None, 0) / (
        SLICES_PER_PARTITION * shuffle_partitions(rows)
    )
    return {
        key: math.ceil(n / rows_per_salt)
        for key, n in top_counts.items()
        if n > rows_per_salt
    }


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the child rows with no matching parent, using a null-safe anti join."""
    return lookup_join(children, parents.select(key), [key], "anti", nulls_match=True)


def distinct_pairs(
    values: DataFrame, first: str, second: str, blocks: int = 16
) -> DataFrame:
    """Return every ordered pair of different values in a single-column DataFrame.

    The output is inherently quadratic, so the goal is only to distribute the work evenly. Distinct
    values are hashed into blocks, and each of the ``blocks ** 2`` block pairs becomes a separate
    key in an equi-join.
    """
    distinct_values = values.toDF("value").dropna().distinct()
    block_id = pmod(F.hash("value"), lit(blocks))
    all_block_ids = explode(sequence(lit(0), lit(blocks - 1)))
    left = distinct_values.select(
        col("value").alias(first), block_id.alias("i"), all_block_ids.alias("j")
    )
    right = distinct_values.select(
        col("value").alias(second), all_block_ids.alias("i"), block_id.alias("j")
    )
    return (
        left.repartition(shuffle_partitions(values), "i", "j")
        .join(right.hint("shuffle_hash"), ["i", "j"])
        .filter(col(first) != col(second))
        .select(first, second)
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot: Mapping[int, int],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting the keys from ``find_hot_keys`` to spread them across tasks."""
    if not hot:
        return _join(facts, dimension, keys, how, nulls_match)
    # Equal values of different types hash differently, so cast both sides to the facts' key types.
    key_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    salt_count_map = expr(
        f"map({', '.join(f'{key}L, {num_salts}' for key, num_salts in hot.items())})"
    )
    num_salts = when(key_hash.isin(*hot), salt_count_map[key_hash]).otherwise(1)
    # Use a row hash instead of a random salt: a task retried after an executor loss must send
    # every row to the same partition as the first attempt.
    fact_salt = pmod(F.hash(*facts.columns), num_salts)
    dimension_salts = explode(sequence(lit(0), num_salts - 1))
    return _join(
        facts.withColumn(_SALT_COLUMN, fact_salt),
        dimension.withColumn(_SALT_COLUMN, dimension_salts),
        [*keys, _SALT_COLUMN],
        how,
        nulls_match,
    ).drop(_SALT_COLUMN)


def _join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    if not nulls_match:
        return facts.join(dimension, list(keys), how)
    key_aliases = {key: f"_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return facts.join(dimension.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )

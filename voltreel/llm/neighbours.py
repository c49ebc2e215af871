"""Approximate nearest neighbour search by cosine similarity using random projection forests.

Vectors are hash-partitioned by id into shards of bounded size, so even millions of duplicate
vectors cause no skew. Each shard has its own ``ProjectionForest``. Queries are grouped into blocks
and run against the shards. Candidates from visited leaves are ranked by exact cosine similarity.

Vectors are dropped if they are null, empty or zero, contain a null or non-finite component, or
have no id. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping
the lexicographically smallest vector. Empty input produces an empty result.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
)

from voltreel.llm.projection_forest import ProjectionForest
from voltreel.operators.joins import lookup_join
from voltreel.operators.keyed import top_k_per_key
from voltreel.storage.scratch import materialize
from voltreel.storage.shipping import ship_package

NUM_TREES = 32
LEAF_SIZE = 64
# Total number of vector components per shard or query block: 16 MB as doubles.
VALUES_PER_SHARD = 2**21
# Along a random direction, a vector at distance r lies about r / sqrt(dimensions) from the query.
# A branch is searched if its priority is within SEARCH_MARGIN times the square of that, where r is
# the distance to the current k-th neighbour. There is no fixed candidate count, so search effort
# adapts to the difficulty of the data. This value gives recall above 0.95 on unstructured vectors.
SEARCH_MARGIN = 0.12

_LEAVES_PER_RANKING = 32
_ROUNDING_TOLERANCE = 1e-12
_INDEX_SCHEMA = (
    "dimensions int, shard int, ids array<long>, vectors binary, "
    "trees int, directions binary, thresholds binary, members binary"
)


def build_index(
    vectors: DataFrame,
    *,
    num_trees: int = NUM_TREES,
    leaf_size: int = LEAF_SIZE,
    shard_values: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Build a storable, reusable index of ``vec_id`` and ``embedding`` with one row per shard."""
    if num_trees < 1 or leaf_size < 2:
        raise ValueError("an index needs a tree, and leaves of at least two vectors")
    ship_package(vectors.sparkSession)

    def index_shard(shard: pa.Table) -> pa.Table:
        ids, matrix = _to_ids_and_matrix(shard)
        shard_id = shard["group"][0].as_py()
        forest = ProjectionForest.grow(
            matrix / _norms(matrix)[:, None], num_trees, leaf_size, seed=shard_id
        )
        row = {
            "dimensions": np.int32(matrix.shape[1]),
            "shard": np.int32(shard_id),
            "ids": ids,
            "vectors": matrix.tobytes(),
            "trees": np.int32(num_trees),
            "directions": forest.directions.tobytes(),
            "thresholds": forest.thresholds.tobytes(),
            "members": forest.members.tobytes(),
        }
        return pa.Table.from_pylist([row])

    sharded_vectors, _ = _assign_vector_groups(vectors, shard_values)
    return sharded_vectors.groupBy("dimensions", "group").applyInArrow(
        index_shard, _INDEX_SCHEMA
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    search_margin: float = SEARCH_MARGIN,
    block_values: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    ``queries`` must have ``vec_id`` and ``embedding`` columns. A query never matches its own id.
    ``score`` is the double-precision cosine similarity. Ties are broken by ascending ``vec_id``.
    """
    ship_package(index.sparkSession)
    query_blocks, block_counts = _assign_vector_groups(queries, block_values)
    shard_counts = index.groupBy("dimensions").agg((F.max("shard") + 1).alias("groups"))
    group_ids = explode(sequence(lit(0), col("groups") - 1))
    replicated_queries = lookup_join(
        query_blocks, materialize(shard_counts), ["dimensions"]
    ).withColumn("shard", group_ids)
    replicated_index = lookup_join(index, block_counts, ["dimensions"]).withColumn(
        "group", group_ids
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = []
        if block and shard:
            searcher = _Shard(shard.to_pylist()[0])
            for query_id, query in zip(*_to_ids_and_matrix(block)):
                results += [
                    (query_id, *hit)
                    for hit in searcher.nearest(query_id, query, k, search_margin)
                ]
        hit_type = pa.struct(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_struct_array(pa.array(results, hit_type))

    cogroup_keys = ["dimensions", "shard", "group"]
    hits = (
        replicated_queries.groupBy(*cogroup_keys)
        .cogroup(replicated_index.groupBy(*cogroup_keys))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    return top_k_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k).select(
        "query_id", col("place").alias("rank"), "vec_id", "score"
    )


class _Shard:
    """A searchable shard deserialised from one index row."""

    def __init__(self, row: dict):
        num_trees = row["trees"]
        dimensions = row["dimensions"]
        self._ids = np.array(row["ids"])
        self._vectors = np.frombuffer(row["vectors"]).reshape(-1, dimensions)
        self._norms = _norms(self._vectors)
        self._forest = ProjectionForest(
            np.frombuffer(row["directions"]).reshape(num_trees, -1, dimensions),
            np.frombuffer(row["thresholds"]).reshape(num_trees, -1),
            np.frombuffer(row["members"], np.int32).reshape(num_trees, -1),
        )

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, search_margin: float
    ) -> list[tuple]:
        norm = _norms(query[None])[0]
        unvisited = self._ids != query_id
        top_indices, scores, max_priority = np.empty(0, np.intp), np.empty(0), np.inf
        leaves = self._forest.leaves(query / norm, lambda: max_priority)
        while leaf_batch := list(islice(leaves, _LEAVES_PER_RANKING)):
            candidates = np.concatenate(leaf_batch)
            new_indices = np.sort(candidates[unvisited[candidates]])
            new_indices = new_indices[np.diff(new_indices, prepend=-1) > 0]
            unvisited[new_indices] = False
            dot_products = np.einsum(
                "ij,j->i", self._vectors.take(new_indices, axis=0), query
            )
            top_indices = np.concatenate([top_indices, new_indices])
            scores = np.concatenate(
                [scores, dot_products / (self._norms[new_indices] * norm)]
            )
            if len(top_indices) >= k:
                kth_score = np.partition(scores, -k)[-k]
                top_indices = top_indices[scores >= kth_score]
                scores = scores[scores >= kth_score]
                max_priority = float(
                    search_margin * (2 - 2 * kth_score) / len(query)
                    + _ROUNDING_TOLERANCE
                )
        order = np.lexsort((self._ids[top_indices], -scores))[:k]
        return list(zip(self._ids[top_indices[order]].tolist(), scores[order].tolist()))


def _assign_vector_groups(
    vectors: DataFrame, values_per_group: int
) -> tuple[DataFrame, DataFrame]:
    """Return valid vectors with ``dimensions`` and ``group``, and the group count per dimension."""
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    valid_vectors = (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .filter(
            col("vec_id").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )
    num_groups = ceil(count("*") * col("dimensions") / values_per_group).cast("int")
    dimensions = vectors.select(size("embedding").alias("dimensions")).filter(
        "dimensions > 0"
    )
    group_counts = materialize(
        dimensions.groupBy("dimensions").agg(num_groups.alias("groups"))
    )
    group_id = pmod(F.hash("vec_id"), col("groups")).alias("group")
    return (
        lookup_join(valid_vectors, group_counts, ["dimensions"]).select(
            *valid_vectors.columns, group_id
        ),
        group_counts,
    )


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted ids and their vectors, scaled by powers of two to keep cosines bit-exact."""
    rows = rows.sort_by("vec_id")
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(len(rows), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return rows["vec_id"].to_numpy(), np.ldexp(matrix, -exponents)


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))

"""Single-source shortest path lengths on the item co-occurrence graph."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, shiftright, substr

from voltreel.operators.joins import lookup_join
from voltreel.storage.scratch import materialize, release_materialized
from voltreel.storage.shipping import ship_package

# Approximate number of rows a task holds in memory at a time.
BLOCK_ROWS = 1_000_000

_ENDPOINT_COLUMNS = ("item", "basket")
_UNREACHED = 2**31 - 1
_Batches = Iterator[pa.RecordBatch]
_log = logging.getLogger(__name__)


def shortest_path_lengths(
    contents: DataFrame, source: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``(item, hops)`` for every item reachable from ``source``, with no depth limit.

    The graph is bipartite, with one edge per ``(item, basket)`` row, so the cost of a basket is
    linear in its size rather than quadratic. Each iteration propagates newly improved distances to
    convergence within every block of edges, advancing by at least one edge across the whole graph.
    Edges of settled nodes are pruned. Once the dense core is settled, the rest of the graph fits
    in a few blocks, where long chains are traversed in a single iteration.
    """
    ship_package(contents.sparkSession)
    # Prefix each node with "i" or "b" so an item and a basket with the same name do not collide.
    node_cols = (
        concat(lit(endpoint[0]), endpoint).alias(endpoint)
        for endpoint in _ENDPOINT_COLUMNS
    )
    edges = materialize(contents.select(*node_cols))
    source_node = (
        edges.filter(col("item") == f"i{source}").select("item", lit(0)).distinct()
    )
    distances = frontier = materialize(source_node.toDF("node", "steps"))
    while edge_count := edges.count():
        candidates = _expand_frontier(
            edges, frontier, -(-edge_count // block_rows), block_rows
        )
        previous = distances
        distances = materialize(_merge(distances, candidates))
        release_materialized(previous)
        frontier = distances.filter("is_improved").select("node", "steps")
        min_distance = frontier.agg(F.min("steps")).first()[0]
        if min_distance is None:
            break
        _log.info("distances up to %d links are final", min_distance // 2)
        remaining_edges = edges
        settled = distances.filter(col("steps") < min_distance).select("node")
        for endpoint in _ENDPOINT_COLUMNS:
            remaining_edges = lookup_join(
                remaining_edges,
                settled.toDF(endpoint),
                [endpoint],
                "anti",
                origin=edges,
            )
        previous = edges
        edges = materialize(remaining_edges)
        release_materialized(previous)
    release_materialized(edges)
    return distances.filter(col("node").startswith("i")).select(
        substr("node", lit(2)).alias("item"), shiftright("steps", 1).alias("hops")
    )


def _expand_frontier(
    edges: DataFrame, frontier: DataFrame, num_blocks: int, block_rows: int
) -> DataFrame:
    seeded_edges = edges
    for endpoint in _ENDPOINT_COLUMNS:
        seed_distances = frontier.toDF(endpoint, f"{endpoint}_steps")
        seeded_edges = lookup_join(
            seeded_edges, seed_distances, [endpoint], "left", origin=edges
        )
    rebalanced = seeded_edges.hint("rebalance", "basket").coalesce(num_blocks)
    return rebalanced.mapInArrow(
        partial(_relax_blocks, block_rows), "node string, steps int"
    )


def _merge(distances: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each node's minimum ``steps`` and whether it is new or improved."""
    previous = distances.select("node", "steps", col("steps").alias("before"))
    is_improved = ~F.min("steps").eqNullSafe(F.min("before"))
    return (
        previous.unionByName(candidates, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("steps").alias("steps"), is_improved.alias("is_improved"))
    )


def _relax_blocks(block_rows: int, batches: _Batches) -> _Batches:
    block = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= block_rows:
            yield _relax_edges(block)
            block = []
    if block:
        yield _relax_edges(block)


def _relax_edges(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Run Bellman-Ford on a block of edges, starting from the endpoints that have a distance."""
    names, seed_distances = (
        pa.concat_arrays(
            [
                batch[endpoint + suffix]
                for endpoint in _ENDPOINT_COLUMNS
                for batch in block
            ]
        )
        for suffix in ("", "_steps")
    )
    nodes = names.dictionary_encode()
    src_ids = nodes.indices.to_numpy()
    neighbors = np.roll(src_ids, len(src_ids) // 2)[np.argsort(src_ids)]
    degrees = np.bincount(src_ids)
    end_offsets = np.cumsum(degrees)

    distances = np.empty(len(degrees), np.int32)
    distances[src_ids] = seed_distances.fill_null(_UNREACHED).to_numpy()
    frontier = np.flatnonzero(distances < _UNREACHED)
    while len(frontier):
        edge_counts = degrees[frontier]
        edge_indices = np.repeat(
            end_offsets[frontier] - np.cumsum(edge_counts), edge_counts
        ) + np.arange(edge_counts.sum())
        dst_ids = neighbors[edge_indices]
        candidates = np.repeat(distances[frontier] + 1, edge_counts)
        frontier = np.unique(dst_ids[candidates < distances[dst_ids]])
        np.minimum.at(distances, dst_ids, candidates)
    return pa.record_batch({"node": nodes.dictionary, "steps": distances}).filter(
        distances < _UNREACHED
    )

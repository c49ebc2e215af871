"""Connected components for graphs of any size and topology."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from voltreel.operators.joins import lookup_join
from voltreel.operators.sizing import partitions_for
from voltreel.storage.scratch import materialize, release_materialized
from voltreel.storage.shipping import ship_package

# Arrow batches a task holds in memory at a time: a million edges by default.
BATCHES_PER_BLOCK = 100

_Batches = Iterator[pa.RecordBatch]
_log = logging.getLogger(__name__)


def connected_components(contents: DataFrame) -> DataFrame:
    """Return ``(item, component)`` for items connected by materialized ``(item, basket)`` rows.

    Each basket becomes a star graph centered on its smallest item, so edges never outnumber rows.
    """
    centers = materialize(contents.groupBy("basket").agg(F.min("item").alias("other")))
    edges = lookup_join(contents, centers, ["basket"]).select("item", "other")
    return edge_components(edges, partitions_for(contents))


def edge_components(edges: DataFrame, tasks: int) -> DataFrame:
    """Return ``(item, component)`` for every endpoint of the ``(item, other)`` edges.

    Each pass contracts every component within a block of edges into one node. The representative
    is chosen by a hash that is reseeded on every pass, which shrinks the graph by a constant factor
    for any topology (Bögeholz, Brand and Todor, "In-database connected component analysis").
    ``component`` is one of the component's items. ``tasks`` is the first pass's partition count.
    """
    ship_package(edges.sparkSession)
    edges = edges.select("item", "other")
    levels = []
    for seed in count():
        level, remaining_edges = _contract(edges, seed, tasks)
        levels.append(level)
        release_materialized(edges)
        _log.info("contraction pass %d is done", len(levels))
        if remaining_edges.isEmpty():
            break
        edges = remaining_edges
        tasks = partitions_for(remaining_edges)

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = materialize(labels.toDF("component", "merged_into"))
        labels = lookup_join(level, parent_labels, ["component"], "left").select(
            "item", coalesce("merged_into", "component").alias("component")
        )
    return labels


def union_components(
    roots: np.ndarray, src_ids: np.ndarray, dst_ids: np.ndarray
) -> np.ndarray:
    """Merge new edges into the union-find ``roots`` and return each node's lowest connected ID."""
    roots = roots.copy()
    while (roots[src_ids] != roots[dst_ids]).any():
        # Link each edge's higher root to its lower root, then apply path compression.
        src_roots = roots[src_ids]
        dst_roots = roots[dst_ids]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract(edges: DataFrame, seed: int, tasks: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction pass, returning each item's representative and the contracted edges."""
    item_type = edges.schema["item"].dataType.simpleString()
    directions = [
        _edge_struct("item", "other", seed),
        _edge_struct("other", "item", seed),
    ]
    roots = materialize(
        edges.select(inline(array(*directions)))
        .hint("rebalance", "item")
        .coalesce(tasks)
        .mapInArrow(
            partial(_find_block_roots, BATCHES_PER_BLOCK),
            f"item {item_type}, root {item_type}, own_block boolean",
        )
    )
    primary_root = F.min(when(col("own_block"), col("root")))
    # An item has one row per block it occurs in, so the window partitions stay small.
    root_edges = roots.select(
        "root", primary_root.over(Window.partitionBy("item")).alias("own_root")
    )
    endpoints = [
        least(*root_edges.columns).alias("item"),
        greatest(*root_edges.columns).alias("other"),
    ]
    remaining_edges = (
        root_edges.filter(col("root") != col("own_root")).select(endpoints).distinct()
    )
    return roots.groupBy("item").agg(primary_root.alias("component")), materialize(
        remaining_edges
    )


def _edge_struct(start: str, end: str, seed: int) -> Column:
    return struct(
        col(start).alias("item"),
        col(end).alias("other"),
        F.hash(start, lit(seed)).alias("item_hash"),
        F.hash(end, lit(seed)).alias("other_hash"),
    )


def _find_block_roots(batches_per_block: int, batches: _Batches) -> _Batches:
    """Label each item with the root of its component within each block.

    ``own_block`` is true for items that are an edge source in the block, not just a destination.
    """
    while block := list(islice(batches, batches_per_block)):
        names, hashes = (
            pa.concat_arrays([batch[column] for column in columns for batch in block])
            for columns in [("item", "other"), ("item_hash", "other_hash")]
        )
        # Assign local item IDs in hash order.
        encoded = names.dictionary_encode()
        codes = encoded.indices.to_numpy()
        hash_by_code = np.empty(len(encoded.dictionary), np.int32)
        hash_by_code[codes] = hashes.to_numpy()
        hash_order = np.argsort(hash_by_code)
        items = encoded.dictionary.take(hash_order)
        src_ids, dst_ids = np.split(np.argsort(hash_order)[codes], 2)

        roots = union_components(np.arange(len(items)), src_ids, dst_ids)
        is_source = np.bincount(src_ids, minlength=len(items)) > 0
        yield pa.record_batch(
            {"item": items, "root": items.take(roots), "own_block": is_source}
        )

"""Hamming-distance self-join of 64-bit keys using a dual-tree traversal of a binary trie.

Nodes are traversed in pairs. A pair and its subtrees are pruned as soon as the Hamming distance
between the two prefixes exceeds the distance threshold.

Applying the full threshold ``k`` from the root would prune almost nothing in the upper levels of a
large trie. Instead, keys are split into ``k + 1`` blocks. By the cycle lemma, two keys within ``k``
bits have a block rotation in which they differ in no bits of the first block, at most one bit of
the first two, and so on. Building one trie per rotation and raising the threshold by one bit per
block therefore finds every matching pair.

Spark traverses the upper levels, four at a time, until a node pair has few enough keys for one
task. Dense regions are split further, so a skewed key range is never sent to a single task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
)

from voltreel.operators.components import union_components
from voltreel.operators.joins import lookup_join
from voltreel.storage.scratch import materialize
from voltreel.storage.shipping import ship_package

KEY_BITS = 64
MAX_KEYS_PER_TASK = 65_536

_LEVELS_PER_STEP = 4
_PAIRS_PER_STEP = 2**16
_NODE_PAIR_COLUMNS = ["rotation", "depth", "low_node", "high_node"]


def find_spanning_edges(
    keys: DataFrame, max_distance: int, max_keys_per_task: int = MAX_KEYS_PER_TASK
) -> DataFrame:
    """Return ``(item, other)`` edges for materialized rows of ``item`` and a distinct ``key``.

    The edges form the same connected components as all pairs within ``max_distance``, but each
    task returns fewer edges than it has keys, regardless of key density.
    """
    if not 0 <= max_distance < KEY_BITS or max_keys_per_task < 2:
        raise ValueError(
            f"the distance must be below {KEY_BITS}, and a task must hold two keys"
        )
    ship_package(keys.sparkSession)
    block_starts = [
        KEY_BITS * block // (max_distance + 1) for block in range(max_distance + 1)
    ]
    thresholds = [max_distance_by_depth(block_starts, start) for start in block_starts]
    rotated_keys = array(*(_rotate_left(col("key"), start) for start in block_starts))
    root = lit(0).cast("long").alias("partner")
    members = keys.select(
        "item", posexplode(rotated_keys).alias("rotation", "key"), root
    )

    num_keys, ready_dfs = keys.count(), []
    for depth in range(_LEVELS_PER_STEP, KEY_BITS + 1, _LEVELS_PER_STEP):
        members = _descend(
            members, depth, [int(by_depth[depth]) for by_depth in thresholds]
        )
        if num_keys >> depth > max_keys_per_task:
            continue
        node_pairs = materialize(_find_non_empty_pairs(members, max_keys_per_task))
        members = lookup_join(members, node_pairs, _NODE_PAIR_COLUMNS)
        if node_pairs.filter("is_crowded").isEmpty():
            ready_dfs.append(members)
            break
        members = materialize(members)
        ready_dfs.append(members.filter("not is_crowded"))
        members = members.filter("is_crowded")

    def join_node_pair(group_key: tuple, rows: pa.Table) -> pa.Table:
        rotation, _, low_node, high_node = (part.as_py() for part in group_key)
        unsigned_keys = rows["key"].to_numpy().view(np.uint64)
        order = np.argsort(unsigned_keys)
        roots = Trie(unsigned_keys[order]).self_join(
            thresholds[rotation], across=low_node != high_node
        )
        items = rows["item"].take(order)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {"item": items.take(non_roots), "other": items.take(roots[non_roots])}
        )

    grouped = (
        reduce(DataFrame.unionByName, ready_dfs)
        .select(*_NODE_PAIR_COLUMNS, "item", "key")
        .groupBy(*_NODE_PAIR_COLUMNS)
    )
    return grouped.applyInArrow(join_node_pair, "item long, other long")


def max_distance_by_depth(block_starts: list[int], start_bit: int) -> np.ndarray:
    """Return the distance threshold per prefix length for keys rotated left by ``start_bit``."""
    block_offsets = sorted((start - start_bit) % KEY_BITS for start in block_starts)[1:]
    return np.searchsorted(block_offsets, np.arange(KEY_BITS + 1))


class Trie:
    """A path-compressed binary trie over sorted, distinct keys.

    Node ``i`` is the leaf for key ``i``. Node ``n + i`` is the lowest common ancestor of keys
    ``i`` and ``i + 1``.
    """

    def __init__(self, keys: np.ndarray):
        self._size = size = len(keys)
        suffix_masks = keys[:-1] ^ keys[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> shift
        self._masks = ~np.concatenate([np.zeros(size, np.uint64), suffix_masks])
        self._prefixes = np.concatenate([keys, keys[:-1]]) & self._masks
        self._depths = np.bitwise_count(self._masks).astype(np.int8)
        self._firsts = np.searchsorted(keys, self._prefixes)
        self._lasts = (
            np.searchsorted(keys, self._prefixes | ~self._masks, side="right") - 1
        )

        # A node's parent is the deeper of the two internal nodes bounding its key range.
        self._root = self._depths.argmin()
        boundary_depths = np.pad(self._depths[size:], 1, constant_values=-1)
        is_right = boundary_depths[self._firsts] > boundary_depths[self._lasts + 1]
        parents = size + np.where(is_right, self._firsts - 1, self._lasts)
        nodes = np.delete(np.arange(len(parents)), self._root)
        self._children = np.zeros((2, len(parents)), np.intp)
        self._children[is_right[nodes].astype(np.intp), parents[nodes]] = nodes

    def self_join(self, thresholds: np.ndarray, *, across: bool = False) -> np.ndarray:
        """Link keys within ``thresholds`` and return the lowest index in each key's component.

        With ``across``, only pairs spanning the root's two subtrees are considered. Node pairs
        whose keys are already connected are skipped to avoid quadratic work on dense clusters.
        """
        roots = np.arange(self._size)
        components = self._groups(roots)
        left, right = self._children
        trie_root = np.array([self._root])
        stack = [
            (left[trie_root], right[trie_root]) if across else (trie_root, trie_root)
        ]
        while stack:
            a, b = stack.pop()
            is_shallower = self._depths[a] <= self._depths[b]
            a, b = np.where(is_shallower, a, b), np.where(is_shallower, b, a)
            diff_bits = (self._prefixes[a] ^ self._prefixes[b]) & self._masks[a]
            is_candidate = np.bitwise_count(diff_bits) <= thresholds[self._depths[a]]
            is_candidate &= (components[a] != components[b]) | (components[a] < 0)
            a, b = a[is_candidate], b[is_candidate]

            is_leaf_pair = a < self._size
            if is_leaf_pair.any():
                roots = union_components(roots, a[is_leaf_pair], b[is_leaf_pair])
                components = self._groups(roots)
            # Expand the shallower node into its children. A self-pair expands into three pairs.
            should_expand = ~is_leaf_pair & (a != b)
            self_pairs = a[a == b]
            a, b = a[should_expand], b[should_expand]
            next_a = np.concatenate(
                [
                    left[a],
                    right[a],
                    left[self_pairs],
                    left[self_pairs],
                    right[self_pairs],
                ]
            )
            next_b = np.concatenate(
                [b, b, right[self_pairs], left[self_pairs], right[self_pairs]]
            )
            for i in range(0, len(next_a), _PAIRS_PER_STEP):
                stack.append(
                    (next_a[i : i + _PAIRS_PER_STEP], next_b[i : i + _PAIRS_PER_STEP])
                )
        return roots

    def _groups(self, roots: np.ndarray) -> np.ndarray:
        """Return each node's component root, or -1 if its keys span multiple components."""
        run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
        return np.where(
            run_ids[self._firsts] == run_ids[self._lasts], roots[self._firsts], -1
        )


def _rotate_left(key: Column, bits: int) -> Column:
    return shiftleft(key, bits).bitwiseOR(shiftrightunsigned(key, -bits % KEY_BITS))


def _descend(members: DataFrame, depth: int, thresholds: list[int]) -> DataFrame:
    """Pair each key's node at ``depth`` with the children of ``partner`` within the threshold."""
    node = shiftrightunsigned("key", KEY_BITS - depth)
    branches = explode(sequence(lit(0), lit(2**_LEVELS_PER_STEP - 1))).alias("branch")
    partner = shiftleft("partner", _LEVELS_PER_STEP).bitwiseOR(col("branch"))
    return (
        members.select("*", branches)
        .filter(bit_count(node.bitwiseXOR(partner)) <= lit(thresholds)[col("rotation")])
        .select(
            "item",
            "rotation",
            "key",
            partner.alias("partner"),
            lit(depth).alias("depth"),
            least(node, partner).alias("low_node"),
            greatest(node, partner).alias("high_node"),
        )
    )


def _find_non_empty_pairs(members: DataFrame, max_keys_per_task: int) -> DataFrame:
    """Return node pairs with keys under both nodes, flagging those too large for one task."""
    has_both = (F.min("partner") == col("low_node")) & (
        F.max("partner") == col("high_node")
    )
    return (
        members.groupBy(*_NODE_PAIR_COLUMNS)
        .agg(
            (count("*") > max_keys_per_task).alias("is_crowded"),
            has_both.alias("has_both"),
        )
        .filter("has_both")
        .drop("has_both")
    )

"""A forest of random-projection trees over the unit vectors of one shard.

Each tree splits its vectors at the median projection onto one random direction per level. This
gives a complete binary tree stored in an array: node ``i`` has children ``2i`` and ``2i + 1``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush

import numpy as np


@dataclass(frozen=True)
class ProjectionForest:
    """Each tree stores a direction per level, a threshold per node and row indices in leaf order."""

    directions: np.ndarray
    thresholds: np.ndarray
    members: np.ndarray

    @classmethod
    def grow(
        cls, vectors: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> ProjectionForest:
        """Build trees that each index all unit ``vectors``, with at most ``leaf_size`` per leaf."""
        num_vectors, dimensions = vectors.shape
        depth = ((num_vectors - 1) // leaf_size).bit_length()
        directions = np.random.default_rng(seed).standard_normal(
            (trees, depth, dimensions)
        )
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        thresholds = np.zeros((trees, 2**depth))
        members = np.tile(np.arange(num_vectors, dtype=np.int32), (trees, 1))
        for tree, order in enumerate(members):
            for level, projections in enumerate(directions[tree] @ vectors.T):
                # Projections are in [-1, 1], so this sorts by node and then by projection.
                nodes = (np.arange(num_vectors) << level) // num_vectors
                order[:] = order[np.argsort(4 * nodes + projections[order])]
                midpoints = _node_starts(num_vectors, level + 1)[1::2]
                boundary_sums = (
                    projections[order[midpoints - 1]] + projections[order[midpoints]]
                )
                thresholds[tree, 2**level : 2 ** (level + 1)] = boundary_sums / 2
        return cls(directions, thresholds, members)

    def leaves(
        self, query: np.ndarray, get_max_cost: Callable[[], float]
    ) -> Iterator[np.ndarray]:
        """Yield each leaf's members across all trees, nearest to the unit vector ``query`` first.

        A single priority queue holds the unexplored branches of all trees. A branch's cost is
        the sum of the query's squared distances to the thresholds that must be crossed to
        reach it. The search stops when the lowest cost exceeds ``get_max_cost()``.
        """
        projections = (self.directions @ query).tolist()
        first_leaf = self.thresholds.shape[1]
        queue = [(0.0, tree, 1) for tree in range(len(self.members))]
        while queue and queue[0][0] <= (max_cost := get_max_cost()):
            cost, tree, node = heappop(queue)
            thresholds = self._threshold_lists[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - thresholds[node]
                node = 2 * node + (margin > 0)
                if cost + margin * margin <= max_cost:
                    heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield self._leaf_members[tree][node - first_leaf]

    @cached_property
    def _threshold_lists(self) -> list[list[float]]:
        return self.thresholds.tolist()

    @cached_property
    def _leaf_members(self) -> list[list[np.ndarray]]:
        starts = _node_starts(self.members.shape[1], self.directions.shape[1])
        return [np.split(order, starts[1:]) for order in self.members]


def _node_starts(num_vectors: int, level: int) -> np.ndarray:
    return -(-np.arange(2**level) * num_vectors // 2**level)

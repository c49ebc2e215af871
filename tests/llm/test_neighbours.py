"""Tests that approximate nearest neighbour search has high recall and exact similarity scores."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import read_sample_rows, add_conflicting_columns
from tests.support import assert_rows_equal, make_df, get_sample_data_dir
from voltreel.llm import jobs
from voltreel.llm.neighbours import build_index, search
from voltreel.llm.projection_forest import ProjectionForest
from voltreel.storage.scratch import materialize


def make_vectors_df(spark, rows, element_type: str = "float"):
    return add_conflicting_columns(
        make_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def l2_normalise(matrix) -> np.ndarray:
    matrix = np.array(matrix, np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_recall(results: list, matrix) -> float:
    unit_vectors, hits = l2_normalise(matrix), 0
    query_ids = range(0, len(unit_vectors), 50)
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(neighbours, key=lambda row: -row.score)
        assert all(
            abs(row.score - similarities[row.vec_id]) < 1e-12 for row in neighbours
        )
        hits += len(
            {row.vec_id for row in neighbours} & set(np.argsort(-similarities)[:5])
        )
    return hits / (5 * len(query_ids))


def test_job_meets_recall_target(spark):
    matrix = [row["embedding"] for row in read_sample_rows("embeddings", "sf0.1")]
    assert (
        compute_recall(
            jobs.nearest_neighbours(spark, get_sample_data_dir("sf0.1")).collect(),
            matrix,
        )
        >= 0.95
    )


def test_recall_on_random_vectors_across_shards_and_blocks(spark, at_scale):
    matrix = np.random.default_rng(0).standard_normal((20_000, 24), np.float32)
    vectors_df = materialize(make_vectors_df(spark, enumerate(matrix.tolist())))
    index_df = materialize(build_index(vectors_df, shard_values=200_000))
    assert sorted(sum((row.ids for row in index_df.collect()), [])) == list(
        range(len(matrix))
    )
    neighbours_df = search(
        index_df, vectors_df.filter("vec_id % 50 = 0"), 5, block_values=4_000
    )
    assert (
        index_df.count() == 3 and compute_recall(neighbours_df.collect(), matrix) >= 0.9
    )


def test_query_visits_containing_leaves_first_and_eventually_all_leaves():
    unit_vectors = l2_normalise(np.random.default_rng(1).standard_normal((1_001, 8)))
    forest = ProjectionForest.grow(unit_vectors, trees=3, leaf_size=10, seed=0)
    query_leaves = list(forest.leaves(unit_vectors[17], lambda: 0.0))
    assert len(query_leaves) == 3 and all(
        17 in leaf and len(leaf) <= 10 for leaf in query_leaves
    )
    all_candidates = np.concatenate(
        list(forest.leaves(unit_vectors[17], lambda: math.inf))
    )
    assert set(np.bincount(all_candidates)) == {3}


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors_df = make_vectors_df(
        spark, [(n, [0.3, -0.7, 0.1]) for n in reversed(range(700))]
    )
    neighbours_df = search(
        build_index(vectors_df, shard_values=900), vectors_df.filter("vec_id = 2"), 3
    )
    assert_rows_equal(neighbours_df, [(2, 1, 0, 1.0), (2, 2, 1, 1.0), (2, 3, 3, 1.0)])


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (2, [-1e-300, 0.0]),
    ]
    unmatched_rows = [
        (3, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + unmatched_rows, "double")
    neighbours_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id not in (1, 2)"), 5
    )
    assert_rows_equal(neighbours_df, [(0, 1, 1, math.sqrt(0.5)), (0, 2, 2, -1.0)])


def test_handles_empty_input_and_rejects_invalid_leaf_size(spark):
    vectors_df = make_vectors_df(spark, [])
    assert search(build_index(vectors_df), vectors_df, 5).isEmpty()
    with pytest.raises(ValueError):
        build_index(vectors_df, leaf_size=1)

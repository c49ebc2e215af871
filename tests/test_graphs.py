"""Test co-occurrence graph operators against brute-force, all-pairs implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    make_df,
    get_sample_data_dir,
)
from voltreel import plans
from voltreel.operators import centrality, components
from voltreel.operators.baskets import build_cooccurrence_graph, top_k_neighbors
from voltreel.operators.centrality import page_rank
from voltreel.operators.distances import shortest_path_lengths
from voltreel.session import scoped_settings
from voltreel.storage.scratch import materialize

# These limits cover four cases: no basket is large, all large baskets are anchors, only some are
# anchors, and exactly one basket is large.
LIMITS = [(1000, 8), (6, 8), (2, 2), (40, 8)]


def make_overlapping_baskets(seed):
    rng = random.Random(seed)
    items = [f"item{i}" for i in range(70)] + ["", "i", "p0", "😀", "～"]
    sizes = [45, 40, 40, 20, 9, 7] + [rng.randint(1, 5) for _ in range(50)]
    rows = [
        (item, f"b{n}")
        for n, size in enumerate(sizes)
        for item in rng.sample(items, size)
    ]
    return (
        rows
        + make_chain("tail", 12)
        + [("item0", "tail-0"), ("alone", "own"), *make_chain("apart", 4)]
    )


def make_chain(prefix, num_edges):
    return [
        (f"{prefix}{n + step:04}", f"{prefix}-{n}")
        for n in range(num_edges)
        for step in (0, 1)
    ]


def count_cooccurrences(rows):
    baskets = {}
    for item, basket in set(rows):
        baskets.setdefault(basket, []).append(item)
    counts = {item: Counter() for item, _ in rows}
    for members in baskets.values():
        for item, other in permutations(members, 2):
            counts[item][other] += 1
    return counts


def compute_distances(adjacency, source):
    distances = {source: 0}
    queue = [source]
    for item in queue:
        for neighbor in adjacency[item].keys() - distances.keys():
            distances[neighbor] = distances[item] + 1
            queue.append(neighbor)
    return distances


def reference_pagerank(rows):
    adjacency = count_cooccurrences(rows)
    index = {item: position for position, item in enumerate(adjacency)}
    coefficients = np.eye(len(adjacency))
    for item, neighbors in adjacency.items():
        for neighbor in neighbors:
            coefficients[index[item], index[neighbor]] -= 0.85 / len(
                adjacency[neighbor]
            )
    scores = np.linalg.solve(coefficients, np.full(len(adjacency), 0.15))
    return [
        (item, len(adjacency[item]), float(scores[index[item]])) for item in adjacency
    ]


@pytest.fixture
def stored(spark):
    return lambda rows: materialize(make_df(spark, rows, "item string, basket string"))


@pytest.mark.parametrize("seed, limits", list(enumerate(LIMITS)))
def test_top_k_neighbors_match_brute_force(stored, at_scale, seed, limits):
    rows = make_overlapping_baskets(seed)
    expected = []
    for item, counts in count_cooccurrences(rows).items():
        top_k = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:5]
        expected += [
            (item, other, count, rank) for rank, (other, count) in enumerate(top_k, 1)
        ]
    graph = build_cooccurrence_graph(stored(rows), *limits)
    assert graph.profiles.isEmpty() == (limits[0] >= 45)
    assert graph.pairs.filter("item > other").isEmpty()
    assert_rows_equal(top_k_neighbors(graph, 5), expected)


def test_graph_size_is_linear_for_large_overlapping_baskets(spark):
    items = spark.range(30_000).select(col("id").alias("item"))
    baskets = [
        items.filter(col("item") % step == 0).withColumn("basket", lit(step))
        for step in (1, 2, 3)
    ]
    graph = build_cooccurrence_graph(
        materialize(baskets[0].union(baskets[1]).union(baskets[2]))
    )
    assert graph.pairs.count() + graph.profile_members.count() < 100_000
    top_k = top_k_neighbors(graph, 2).filter(col("item").isin(0, 29_997))
    assert_rows_equal(
        top_k, [(0, 6, 3, 1), (0, 12, 3, 2), (29_997, 0, 2, 1), (29_997, 3, 2, 2)]
    )


@pytest.mark.parametrize("seed, limits", list(enumerate(LIMITS)))
def test_page_rank_matches_reference_within_tolerance(stored, seed, limits):
    rows = make_overlapping_baskets(seed)
    ranks = page_rank(build_cooccurrence_graph(stored(rows), *limits))
    assert_rows_equal(ranks, reference_pagerank(rows), tolerance=0.01)


def test_page_rank_meets_tight_tolerance_on_hub_and_spoke_graph(stored, at_scale):
    rows = [(item, f"b{n}") for n in range(300) for item in ("hub", f"spoke{n}")]
    rows += make_chain("tail", 9) + [("spoke0", "tail-0")]
    ranks = page_rank(build_cooccurrence_graph(stored(rows)), tolerance=1e-5)
    assert_rows_equal(ranks, reference_pagerank(rows), tolerance=1e-5)


def test_page_rank_edge_count_is_linear_in_input_rows(stored):
    rows = [
        (f"item{basket}-{n}", f"b{basket}") for basket in range(5) for n in range(100)
    ]
    assert centrality._NeighborAggregator(
        build_cooccurrence_graph(stored(rows))
    ).edges.count() == 2 * len(rows)


def test_actor_influence_matches_reference_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    casts = (
        connect_duckdb(data_dir)
        .sql("SELECT actor, video_id FROM videos_by_actor")
        .fetchall()
    )
    assert_rows_equal(
        plans.actor_influence_rank(spark, data_dir),
        reference_pagerank(casts),
        tolerance=0.01,
    )


def test_components_converge_quickly_on_long_chain_with_small_blocks(
    spark, stored, monkeypatch
):
    rows = make_overlapping_baskets(5) + make_chain("long", 600)
    contract_calls = []
    original_contract = components._contract

    def contract_spy(edges, seed, num_tasks):
        contract_calls.append(seed)
        return original_contract(edges, seed, num_tasks)

    monkeypatch.setattr(components, "BATCHES_PER_BLOCK", 1)
    monkeypatch.setattr(components, "_contract", contract_spy)
    small_block_settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 10,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with scoped_settings(spark, small_block_settings):
        labels = dict(components.connected_components(stored(rows)).collect())

    adjacency = count_cooccurrences(rows)
    assert labels.keys() == adjacency.keys()
    for label in set(labels.values()):
        assert {item for item in labels if labels[item] == label} == compute_distances(
            adjacency, label
        ).keys()
    assert 2 < len(contract_calls) < 20


@pytest.mark.parametrize("block_rows", [70, 1000])
def test_shortest_paths_are_independent_of_block_size(
    spark, stored, at_scale, block_rows
):
    rows = make_overlapping_baskets(6) + make_chain("ring", 17) + make_chain("stub", 6)
    rows += [("item1", "ring-0"), ("tail0001", "ring-16"), ("item1", "stub-0")] * 2
    expected = list(compute_distances(count_cooccurrences(rows), "item1").items())
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        assert_rows_equal(
            shortest_path_lengths(stored(rows), "item1", block_rows), expected
        )


def test_shortest_paths_have_no_depth_limit(stored):
    distances = shortest_path_lengths(stored(make_chain("long", 3000)), "long0000")
    assert_rows_equal(distances, [(f"long{n:04}", n) for n in range(3001)])


def test_shortest_paths_are_empty_for_unknown_source(stored):
    assert shortest_path_lengths(stored(make_chain("a", 2)), "nobody").isEmpty()

"""Tests that SimHash fingerprints and the trie join's connected components match brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, make_df, get_sample_data_dir
from voltreel.llm import jobs
from voltreel.llm.hamming_trie import Trie, find_spanning_edges
from voltreel.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
)
from voltreel.storage.scratch import materialize

LONG_TEXT = generate_text(1, 3_000)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, LONG_TEXT),
    (21, f"{LONG_TEXT.upper()} more"),
    (4, "a"),
    (None, "A"),
]


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_component_ids(num_nodes: int, edges) -> list[int]:
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return list(map(min, components))


def brute_force_components(keys: list[int], max_distance: int) -> list[int]:
    key_array = np.array(keys, np.uint64)
    edges = np.argwhere(
        np.bitwise_count(key_array[:, None] ^ key_array) <= max_distance
    )
    return reference_component_ids(len(keys), edges)


def generate_clustered_keys(seed: int, distance: int, num_clusters: int) -> list[int]:
    """Generate chains of keys in which each step flips ``distance`` or ``distance + 1`` bits."""
    rng = random.Random(seed)
    keys = {0, 1, 2**64 - 1, 2**63}
    for _ in range(num_clusters):
        key = rng.getrandbits(64)
        for _ in range(rng.randint(1, 8)):
            keys.add(key)
            key ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
    return sorted(keys)


def expected_groups(rows: list) -> list:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = brute_force_components(fingerprints, 4)
    return [
        (row[0], fingerprint, rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "One Two", "a b c d e", "ÄB", generate_text(0, 40_000)],
    ids=len,
)
def test_fingerprint_matches_reference_implementation(text):
    assert compute_simhash(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_trie_components_match_brute_force(distance):
    keys = generate_clustered_keys(distance, distance, 200)
    roots = Trie(np.array(keys, np.uint64)).self_join(np.full(65, distance))
    assert roots.tolist() == brute_force_components(keys, distance)


def test_self_join_merges_dense_cluster_without_enumerating_pairs():
    assert not Trie(np.arange(2**16, dtype=np.uint64)).self_join(np.full(65, 8)).any()


@pytest.mark.parametrize(("distance", "task_keys"), [(4, 65_536), (4, 40), (2, 40)])
def test_spanning_edges_across_tasks_match_brute_force_components(
    spark, distance, task_keys
):
    keys = generate_clustered_keys(7, distance, 120)
    signed_keys = np.array(keys, np.uint64).view(np.int64).tolist()
    keys_df = materialize(
        make_df(spark, enumerate(signed_keys), "item bigint, key bigint")
    )
    edges = find_spanning_edges(keys_df, distance, task_keys).collect()
    assert reference_component_ids(len(keys), edges) == brute_force_components(
        keys, distance
    )


def test_edge_case_groups_match_brute_force(spark, at_scale):
    groups = find_near_duplicate_groups(make_documents_df(spark, ROWS)).collect()
    assert_rows_equal(
        [
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in groups
        ],
        expected_groups(ROWS),
    )
    assert (21, 20) in [(row.doc_id, row.component_id) for row in groups]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    canonical_ids = {(component_id,) for *_, component_id in expected_groups(ROWS)}
    assert_rows_equal(deduplicated_df.select("doc_id"), [*canonical_ids, (None,)])


def test_job_matches_brute_force(spark):
    groups = expected_groups(
        [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_rows_equal(
        jobs.near_duplicates(spark, get_sample_data_dir("sf0.001")), expected
    )

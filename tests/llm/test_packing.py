"""Tests that sequence packing follows best-two-fit, keeps all tokens and wastes little capacity."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    id_list,
    library_ids,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, get_sample_data_dir
from voltreel.llm import jobs
from voltreel.llm.batches import ids_to_bytes
from voltreel.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
)


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(current_bin) > 1:
            pair = max(pairs, key=sum)
            remaining = sorted(
                (Counter([*remaining, current_bin.pop()]) - Counter(pair)).elements()
            )[::-1]
            current_bin += pair
        bins.append(sorted(current_bin))
    return bins


def pack_into_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    bin_ids, _ = best_two_fit(lengths, capacity)
    assignments = list(zip(lengths, bin_ids))
    return [
        sorted(length for length, bin_id in assignments if bin_id == n)
        for n in sorted(set(bin_ids))
    ]


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


def expected_pieces(rows: list) -> list:
    pieces = []
    for doc_id, text in rows:
        ids = library_ids(text)
        for piece_index, end in enumerate(range(len(ids), 0, -2048)[::-1]):
            piece_tokens = ids[max(0, end - 2048) : end]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    end - len(piece_tokens),
                    len(piece_tokens),
                    zlib.crc32(ids_to_bytes(piece_tokens)),
                )
            )
    return pieces


def test_swapping_smallest_item_for_pair_saves_a_bin():
    assert pack_into_bins([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


def test_bins_match_reference_implementation():
    rng = random.Random(0)
    for _ in range(300):
        lengths = [
            rng.randint(rng.choice([1, 8]), 40) for _ in range(rng.randint(0, 30))
        ]
        assert pack_into_bins(lengths, 60) == reference_best_two_fit(lengths, 60)


def test_rejects_item_exceeding_bin_capacity():
    with pytest.raises(ValueError):
        best_two_fit([3, 11], 10)


def test_packing_across_pools_includes_every_token_exactly_once(spark):
    sizes = [
        1,
        15,
        16,
        17,
        32,
        33,
        *(random.Random(n).randint(1, 40) for n in range(200)),
    ]
    rows = [
        (n, ids_to_bytes([100 * n + i for i in range(size)]))
        for n, size in enumerate(sizes)
    ]
    tokens_df = make_df(
        spark, [*rows, (998, b""), (999, None)], "doc_id bigint, ids binary"
    )
    packed_df = pack_pieces(
        add_conflicting_columns(
            split_into_pieces(add_conflicting_columns(tokens_df), 16)
        ),
        16,
        pool_pieces=100,
    )
    assert max(get_sequence_lengths(packed_df.collect())) == 16
    sequences = assemble_sequences(packed_df).collect()
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences)
    all_ids = sorted(token for row in sequences for token in id_list(row.ids))
    assert all_ids == [token for _, ids in rows for token in id_list(ids)]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "a"), (4, "a")]
    pieces = jobs.plan_packing(make_documents_df(spark, rows)).collect()
    assert_rows_equal([piece[:5] for piece in pieces], expected_pieces(rows))
    assert max(get_sequence_lengths(pieces)) == 2048
    assert jobs.plan_packing(make_documents_df(spark, [])).isEmpty()


def test_job_sequence_count_is_near_optimal(spark):
    pieces = jobs.packing_plan(spark, get_sample_data_dir("sf0.01")).collect()
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents", "sf0.01")
    ]
    assert_rows_equal([piece[:5] for piece in pieces], expected_pieces(rows))
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048
    assert len(lengths) <= 1.005 * sum(lengths) / 2048

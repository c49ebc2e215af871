"""Entropy coding round-trips token ids losslessly and in order, and detects corruption."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    library_ids,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, get_sample_data_dir
from voltreel.llm import jobs
from voltreel.llm.batches import TOKEN_ID_DTYPE, ids_to_bytes
from voltreel.llm.byte_bpe import ByteBpe
from voltreel.llm.corpus import get_tokenizer_path
from voltreel.llm.rans import CorruptBlockError, FrequencyTable
from voltreel.llm.token_store import read_tokens, write_tokens
from voltreel.session import scoped_settings

TOKENIZER = ByteBpe(get_tokenizer_path(jobs.BYTE_VOCABULARY))


def skewed_ids(size: int) -> np.ndarray:
    return (np.random.default_rng(size).zipf(1.3, size) % 70_000).astype(TOKEN_ID_DTYPE)


def expected_stream_rows(rows: list) -> list:
    ids_per_doc = [library_ids(text) for _, text in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc_id, offset, ids_to_bytes(ids))
        for (doc_id, _), offset, ids in zip(rows, offsets, ids_per_doc)
    ]


@pytest.mark.parametrize(
    "ids",
    [
        *map(skewed_ids, [1, 2, 511, 512, 513, 5_000, 1_200_001]),
        np.full(3_000, 7, TOKEN_ID_DTYPE),
    ],
)
def test_checkpoints_decode_independently(ids):
    original_table = FrequencyTable.from_counts(np.bincount(ids))
    stream, checkpoints = original_table.encode(ids)
    restored_table = FrequencyTable.from_bytes(original_table.to_bytes())
    reversed_chunks = [
        restored_table.decode(stream, checkpoint)
        for checkpoint in reversed(checkpoints)
    ]
    assert np.array_equal(np.concatenate(reversed_chunks[::-1]), ids)


def test_encoded_size_is_close_to_entropy_bound():
    ids = skewed_ids(2**20)
    counts = np.bincount(ids)
    stream, checkpoints = FrequencyTable.from_counts(counts).encode(ids)
    entropy_bits = -np.log2(counts[ids] / len(ids)).sum()
    assert len(checkpoints) == 2
    assert (
        len(stream) + sum(len(checkpoint.states) for checkpoint in checkpoints)
        < 1.03 * entropy_bits / 8
    )


def test_detects_corruption():
    ids = skewed_ids(20_000)
    table = FrequencyTable.from_counts(np.bincount(ids))
    stream, (checkpoint,) = table.encode(ids)
    for corrupt_stream in (
        stream[:-8],
        stream[:99] + bytes([stream[99] ^ 1]) + stream[100:],
    ):
        with pytest.raises(CorruptBlockError):
            table.decode(corrupt_stream, checkpoint)
    with pytest.raises(CorruptBlockError):
        FrequencyTable.from_bytes(table.to_bytes()[:-1])


def test_edge_case_rows_round_trip_in_order_across_partitions_and_blocks(
    spark, tmp_path
):
    rows = [(None, "no id"), (-5, "again"), (-5, "again"), *enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 + i, generate_text(i, 80)) for i in range(200)]
    store_path = str(tmp_path / "store")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_tokens(
            make_documents_df(spark, rows[::-1]),
            store_path,
            TOKENIZER,
            block_tokens=200,
        )

    expected = expected_stream_rows(rows)
    assert_rows_equal(read_tokens(spark, store_path), expected)
    assert_rows_equal(read_tokens(spark, store_path, between=(-5, 1)), expected[1:5])
    blocks = pq.read_table(f"{store_path}/blocks").to_pydict()
    assert sum(blocks["doc_ids"], []) == [doc_id for doc_id, _ in rows]
    assert (
        1
        < len(set(blocks["part"]))
        <= len(set(blocks["frequencies"]))
        < len(blocks["part"]) / 4
    )
    with pytest.raises(AnalysisException):
        write_tokens(make_documents_df(spark, rows), store_path, TOKENIZER)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(make_documents_df(spark, []), str(tmp_path), TOKENIZER)
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_token_files_job_matches_reference_tokenizer(spark):
    rows = sorted((row["doc_id"], row["text"]) for row in read_sample_rows("documents"))
    expected = [
        (*id_and_offset, len(ids) // 4, zlib.crc32(ids))
        for *id_and_offset, ids in expected_stream_rows(rows)
    ]
    assert_rows_equal(jobs.token_files(spark, get_sample_data_dir("sf0.001")), expected)

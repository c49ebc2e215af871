"""Tests for streaming exact deduplication, including across micro-batches and restarts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_rows_equal, get_sample_data_dir
from voltreel.llm import exact_dedup, jobs
from voltreel.llm.exact_dedup import (
    drop_duplicates,
    find_duplicates,
    read_duplicate_groups,
    start_deduplication,
)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, "two spaces\tand trailing\n"),
    (21, "two spaces and trailing"),
    (22, "no break \u2003 wide\u2028 line\x85 next"),
    (23, "word\n" * 3_000),
    (24, "A"),
    *[(-1, "a"), (-1, "a"), (None, "a"), (None, "alone")],
]


def brute_force_dedup(rows: list) -> list:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            position == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for position, doc_id in enumerate(ids)
    ]


def write_source_file(source_dir, name: str, rows: list) -> None:
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(list(zip(*rows)), names=["doc_id", "text"]),
        source_dir / f"{name}.parquet",
    )


def test_edge_case_groups_match_brute_force(spark, at_scale):
    assert_rows_equal(
        find_duplicates(make_documents_df(spark, ROWS)), brute_force_dedup(ROWS)
    )


def test_drop_duplicates_keeps_one_complete_row_per_group(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated_df = drop_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert set(deduplicated_df.collect()) <= set(docs.collect())
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in brute_force_dedup(ROWS) if row[3]],
    )


def test_respects_parquet_source_filter_that_matches_no_rows(spark):
    parquet_df = spark.read.parquet(
        f"{get_sample_data_dir('sf0.001')}/documents.parquet"
    )
    assert find_duplicates(parquet_df.filter("doc_id < 0")).isEmpty()


def test_stream_recovers_state_after_crash_and_handles_hash_collisions(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "landing zone"
    target = str(tmp_path / "verdicts")
    early_rows = [(1_000 + n, f"text {n % 400}") for n in range(500)]
    late_rows = [(n, f"text\t{n + 200}") for n in range(400)]

    def run_stream() -> None:
        start_deduplication(
            spark, str(source), target, digest_bytes=1
        ).awaitTermination()

    def process_batch_then_fail(*args, process_batch=exact_dedup._judge) -> None:
        process_batch(*args)
        raise RuntimeError("lost after the verdicts were written")

    write_source_file(source, "early", early_rows)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(exact_dedup, "_judge", process_batch_then_fail)
        run_stream()
    write_source_file(source, "late", late_rows)
    run_stream()

    assert_rows_equal(
        read_duplicate_groups(spark, target).drop("file", "row"),
        brute_force_dedup(early_rows + late_rows),
    )


def test_job_matches_reference_sql(spark):
    sf_dir = get_sample_data_dir("sf0.01")
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sf_dir}/documents.parquet'")
    expected = connection.sql(jobs.EXACT_DUPLICATES_SQL)
    result = jobs.exact_duplicates(spark, sf_dir)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())

"""Tests that each pipeline stage takes effect. The documents and the credential are synthetic."""

from __future__ import annotations

import zlib

import corpus_pipeline
from tests.llm.support import library_ids, generate_text, add_conflicting_columns
from tests.support import make_df
from voltreel.llm.batches import ids_to_bytes
from voltreel.storage.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_removes_only_targeted_content(spark):
    valid_rows = [(n, generate_text(n, 60), "en") for n in range(10)]
    valid_rows += [
        (n, generate_text(n, 60, "ch ei ung sch ö"), "de") for n in range(10, 20)
    ]
    long_text = generate_text(20, 5_000)
    secret_text = f"{generate_text(21, 40)} password=hunter22x"
    valid_rows += [(20, long_text, None), (21, secret_text, "en")]
    invalid_rows = [(30, None, "en"), (31, "", None), (None, "12 34", "de")]
    duplicate_rows = [valid_rows[0], (40, valid_rows[1][1].replace(" ", "\n "), "en")]
    rows = [*valid_rows, *invalid_rows, *duplicate_rows, (50, f"{long_text} ba", "en")]
    docs = add_conflicting_columns(
        make_df(
            spark, [(*row, None, len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
        )
    )

    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    valid_ids = list(range(22))
    assert ids_by_stage == [
        [0, *valid_ids, 40, 50],
        [*valid_ids, 50],
        valid_ids,
        valid_ids,
    ]

    redacted_text = secret_text.replace("hunter22x", "[REDACTED]")
    expected_texts = {doc_id: text for doc_id, text, _ in valid_rows} | {
        21: redacted_text
    }
    for row in docs.collect():
        assert (row.text, row.n_chars) == (expected_texts[row.doc_id], len(row.text))
    pieces = corpus_pipeline.packed(spark, docs, "").collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, map(library_ids, expected_texts.values()))
    )
    assert zlib.crc32(ids_to_bytes(library_ids(redacted_text))) in [
        piece.ids_crc32 for piece in pieces
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.isEmpty() and pieces_df.columns[-2:] == ["sequence_id", "offset"]

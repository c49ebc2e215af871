"""The byte-level BPE and SentencePiece tokenizers exactly match their reference libraries."""

from __future__ import annotations

import hashlib
import json
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    id_list,
    library_ids,
    generate_text,
    read_sample_rows,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    get_sample_data_dir,
)
from voltreel.llm import jobs, piece_model, word_memo
from voltreel.llm.backtracking import BacktrackingEncoder
from voltreel.llm.batches import ids_to_bytes, slice_by_bytes, unpack_binary_array
from voltreel.llm.byte_bpe import ByteBpe, tokenize
from voltreel.llm.corpus import get_tokenizer_path

BYTE_BPE = ByteBpe(get_tokenizer_path(jobs.BYTE_VOCABULARY))
PIECE_MODEL = piece_model.PieceModel(get_tokenizer_path(jobs.PIECE_VOCABULARY))
REFERENCE_PROCESSOR = SentencePieceProcessor(
    model_file=str(get_tokenizer_path(jobs.PIECE_VOCABULARY))
)

FRAGMENTS = [*" \n\t\r,.'s1é×÷ßяΩ!%▁\u00a0\u2003\x85\x00🙂語"]
FRAGMENTS += ["   ", "the", "ing", "<|endoftext|>", "<s>"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)
hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(TEXTS)
def test_byte_bpe_matches_whole_text_reference_encoding(texts):
    encoded = BYTE_BPE(pa.array(texts, pa.string()))
    assert list(map(id_list, encoded.to_pylist())) == list(map(library_ids, texts))


@hypothesis_settings
@given(TEXTS)
def test_sentencepiece_encoding_matches_reference(texts):
    encoded = PIECE_MODEL.encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(id_list, encoded)) == [
        [1, *REFERENCE_PROCESSOR.encode(text), 2] for text in texts
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 4) | st.integers(0, 300) | st.integers(0, 31_999)))
def test_sentencepiece_decoding_matches_reference(ids):
    assert PIECE_MODEL.decode(pa.array([ids_to_bytes(ids)])).to_pylist() == [
        REFERENCE_PROCESSOR.decode(ids) or ""
    ]


@hypothesis_settings
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 3), min_size=1
    ),
    st.text("abc", max_size=30),
)
def test_backtracking_matches_naive_bpe_with_ties_and_unreachable_pieces(scores, text):
    pieces = list(text)
    while scores.keys() & (pairs := list(map("".join, pairwise(pieces)))):
        _, index = min(
            (-scores[pair], index) for index, pair in enumerate(pairs) if pair in scores
        )
        pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
    assert BacktrackingEncoder(scores).segment(text) == pieces


def test_sentencepiece_matches_reference_for_space_runs_and_full_vocabulary():
    texts = [f"a{' ' * n}b" for n in range(70)] + REFERENCE_PROCESSOR.id_to_piece(
        list(range(32_000))
    )
    encoded = PIECE_MODEL.encode(pa.array(texts)).to_pylist()
    assert list(map(id_list, encoded)) == REFERENCE_PROCESSOR.encode(
        texts, add_bos=True, add_eos=True
    )


def test_byte_bpe_matches_reference_for_all_two_byte_characters():
    texts = [
        f"a{char}b {char}, {char} {char}\n{char}" for char in map(chr, range(0x800))
    ]
    encoded = BYTE_BPE(pa.array(texts)).to_pylist()
    assert list(map(id_list, encoded)) == list(map(library_ids, texts))


@pytest.mark.parametrize(
    ("limit", "value"), [("MEMO_BYTES", 2_000), ("SLOTS", 1), ("SLOTS", 7)]
)
def test_full_word_cache_does_not_change_results(monkeypatch, limit, value):
    monkeypatch.setattr(word_memo, limit, value)
    tokenizer = ByteBpe(get_tokenizer_path(jobs.BYTE_VOCABULARY))
    for text in (generate_text(1, 500), generate_text(2, 500)):
        assert id_list(tokenizer(pa.array([text]))[0].as_py()) == library_ids(text)


def test_cached_words_are_not_recomputed():
    converted_words = []

    def record_and_uppercase(word: str) -> str:
        converted_words.append(word)
        return word.upper()

    cache = word_memo.WordCache(word_memo.vectorize_word_function(record_and_uppercase))
    for texts in (["a b b", "", "a c"], ["a c d"], ["a b"], [""], []):
        content, offsets = unpack_binary_array(pa.array(texts, pa.string()))
        rewritten = cache.rewrite(content, offsets, content == ord(" "))
        assert rewritten.to_pylist() == [text.upper().encode() for text in texts]
    assert converted_words == ["a", " b", " c", " d"]


def test_slices_cover_all_rows_once():
    values = pa.array(["", "x" * 100, "", "ab", "x" * 7, ""])
    assert [
        text for row_slice in slice_by_bytes(values, 8) for text in values[row_slice]
    ] == list(values)
    assert slice_by_bytes(values[:0]) == []


def test_rejects_tokenizer_that_modifies_input_text():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe(get_tokenizer_path("word_bpe_49k.json"))


def test_rejects_tokenizer_with_ignore_merges(tmp_path):
    config = json.loads(get_tokenizer_path(jobs.BYTE_VOCABULARY).read_bytes())
    config["model"]["ignore_merges"] = True
    (tmp_path / "words.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe(tmp_path / "words.json")


ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (4, "a"),
    (99, generate_text(0, 60_000)),
]


def test_tokenizes_edge_case_rows(spark):
    tokens_df = tokenize(make_documents_df(spark, ROWS), BYTE_BPE)
    assert_rows_equal(
        tokens_df, [(doc_id, ids_to_bytes(library_ids(text))) for doc_id, text in ROWS]
    )


def test_encodes_and_decodes_edge_case_rows_without_shuffle(spark):
    encoded_df = piece_model.encode(make_documents_df(spark, ROWS), PIECE_MODEL)
    expected_ids = [
        (doc_id, [1, *REFERENCE_PROCESSOR.encode(text or ""), 2])
        for doc_id, text in ROWS
    ]
    assert_rows_equal(
        encoded_df, [(doc_id, ids_to_bytes(ids)) for doc_id, ids in expected_ids]
    )
    decoded_df = piece_model.decode(encoded_df, PIECE_MODEL)
    assert_rows_equal(
        decoded_df,
        [(doc_id, REFERENCE_PROCESSOR.decode(ids)) for doc_id, ids in expected_ids],
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_handles_null_ids_invalid_utf8_and_empty_input(spark):
    null_ids_df = make_df(spark, [(1, None)], "doc_id bigint, ids binary")
    assert_rows_equal(piece_model.decode(null_ids_df, PIECE_MODEL), [(1, "")])
    # The bytes are intentionally invalid UTF-8.
    invalid_utf8_df = null_ids_df.withColumn("text", lit(b"a\xffb").cast("string"))
    assert (
        piece_model.round_trip(invalid_utf8_df, PIECE_MODEL).first().decoded
        == "a\ufffdb"
    )
    assert piece_model.round_trip(make_documents_df(spark, []), PIECE_MODEL).isEmpty()


def test_round_trip_job_digests_match_reference(spark):
    expected = []
    for row in read_sample_rows("documents"):
        ids = REFERENCE_PROCESSOR.encode(row["text"], add_bos=True, add_eos=True)
        contents = ids_to_bytes(ids), REFERENCE_PROCESSOR.decode(ids).encode()
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(
        jobs.piece_round_trip(spark, get_sample_data_dir("sf0.001")), expected
    )

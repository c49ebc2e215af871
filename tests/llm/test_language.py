"""Tests for language identification on unseen texts. The languages are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, get_sample_data_dir
from voltreel.llm import jobs
from voltreel.llm.language import (
    fit_language_model,
    predict_languages,
    filter_identified_documents,
)
from voltreel.llm.linear_models import fit_svm

SYLLABLES = {
    "da": "sk en er de hv øj æg",
    "nb": "sk en er de hv øy kj",
    "sv": "sk en er de ön äg",
    "es": "la os ra ción ue",
    "pt-BR": "la os ra ção nh",
    "xx": "жи ши ко на",
}


def make_labelled_df(spark, rows):
    return add_conflicting_columns(make_df(spark, rows, "text string, lang string"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(90)
    ]
    edge_case_rows = [
        (None, "da"),
        ("123", "numbers"),
        ("no label", None),
        *200 * rows[:1],
    ]
    return fit_language_model(
        make_labelled_df(spark, rows + edge_case_rows), sample_per_language=30
    )


def test_model_has_one_svm_per_family_pair_and_within_family_pair(model):
    assert model.families == (("da", "nb", "sv"), ("es", "pt-BR"), ("xx",))
    assert model.weights.shape[1] == 3 + 3 + 1


def test_distinguishes_closely_related_languages(model):
    for lang, syllables in SYLLABLES.items():
        assert {
            model.predict(generate_text(n, 25, syllables).upper())[0]
            for n in range(500, 540)
        } == {lang}


def test_prediction_uses_full_text(model):
    text = f"{generate_text(1, 2_000, SYLLABLES['es'])} {generate_text(2, 100_000, SYLLABLES['sv'])}"
    assert model.predict(text)[0] == "sv"


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + ½ 🙂"]
    docs = make_documents_df(spark, [*enumerate(texts), (4, "a")])
    predictions = predict_languages(docs, model).collect()
    assert len(predictions) == len(texts) + 1
    for doc_id, language, score in predictions:
        if any(map(str.isalpha, texts[doc_id] or "")):
            assert language in SYLLABLES and 0 < score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_filter_keeps_only_identified_documents(spark, model):
    docs = make_documents_df(
        spark, [(None, generate_text(0, 30, SYLLABLES["es"])), (2, None), (3, "1 2 3")]
    )
    assert filter_identified_documents(docs, model).collect() == docs.collect()[:1]


def test_accepts_mixed_known_languages_and_rejects_unknown_scripts(model):
    danish, spanish = SYLLABLES["da"], SYLLABLES["es"]
    mixed_texts = [
        f"{generate_text(n, n, danish)} {generate_text(n, 100 - n, spanish)}"
        for n in range(100)
    ]
    assert all(map(model.accepts, mixed_texts))
    assert not all(model.accepts(text, min_score=0.6) for text in mixed_texts)
    for syllables in ["και το να ος με", "の に は を 日 本", "ال في من ها"]:
        assert not any(
            model.accepts(generate_text(n, 40, syllables)) for n in range(20)
        )


def test_single_language_and_empty_models(spark):
    docs = make_documents_df(spark, [(1, "word"), (2, "")])
    single_language_model = fit_language_model(make_labelled_df(spark, [("ord", "da")]))
    assert_rows_equal(
        predict_languages(docs, single_language_model),
        [(1, "da", 1.0), (2, "und", 0.0)],
    )
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert_rows_equal(
        predict_languages(docs, empty_model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_rows_equal(
        filter_identified_documents(docs, empty_model).select("doc_id"), [(1,)]
    )


def test_svm_finds_maximum_margin():
    points = np.array([[1.0, 1.0], [3.0, 4.0], [1.0, -1.0], [-2.0, -5.0]])
    rows = [(np.arange(2), point) for point in points]
    assert fit_svm(rows, np.array([1, 1, -1, -1]), 2, 1e3) == pytest.approx(
        [0, 1], abs=0.05
    )


def test_job_is_accurate_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows("documents", "sf0.01")
    }
    rows = jobs.document_languages(spark, get_sample_data_dir("sf0.01")).collect()
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert {row.doc_id: row.held_out for row in rows} == expected_held_out
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )

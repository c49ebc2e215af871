"""Tests for secret scanning against a pure Python reference. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, read_sample_rows
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    get_sample_data_dir,
)
from voltreel.llm import jobs
from voltreel.llm.secret_scan import (
    CHARACTER_CLASSES,
    REDACTED,
    peak_entropy,
    redact,
    scan_documents,
)

ASSIGNMENT_REGEX = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = [
    ("assign", f"(?ai){ASSIGNMENT_REGEX}", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
]
REFERENCE_PATTERNS += [("hex", "[0-9a-f]+", 0, 24)]
HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"
HIGH_ENTROPY_SECRET = "q7Zk2LpX9vRt4MwB8nYc3HsJ"
FRAGMENTS = [
    *" =:'\"\n🙂é\ufeff",
    *"token PassWord api_key apikey ſecret abc abcdef AKIA AKIAQQQQQQQQ7777 7777".split(),
    HEX_SECRET[:23],
    HEX_SECRET,
    HIGH_ENTROPY_SECRET,
]


def reference_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts: list, **options) -> list[list[tuple]]:
    rows = sorted(
        scan_documents(make_documents_df(spark, enumerate(texts)), **options).collect()
    )
    return [list(map(tuple, row.spans)) for row in rows]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(600)
    ]
    return [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        f"🙂 token = '{HEX_SECRET}' " * 2_000,
        *random_texts,
    ]


def test_pattern_spans_match_regex_reference(spark, texts):
    for text, spans in zip(texts, collect_spans(spark, texts)):
        assert [span for span in spans if "entropy" not in span[0]] == reference_spans(
            text
        ), text


def test_redacts_only_detected_spans(spark, texts):
    docs = make_documents_df(spark, enumerate(texts))
    redacted_df = redact(docs)
    assert redacted_df.columns == docs.columns
    for text, spans, row in zip(
        texts, collect_spans(spark, texts), sorted(redacted_df.collect())
    ):
        secret_offsets = {i for _, start, end in spans for i in range(start, end)}
        masked_text = "".join(
            "\x01" if i in secret_offsets else char for i, char in enumerate(text or "")
        )
        assert row.text == (re.sub("\x01+", REDACTED, masked_text) if spans else text)


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    def reference_peak_entropy(run: str) -> float:
        window_counts = (Counter(run[i : i + 20]) for i in range(len(run) - 19))
        return max(
            -sum(n / 20 * math.log2(n / 20) for n in counts.values())
            for counts in window_counts
        )

    rng = random.Random(1)
    alphabets = [
        rng.sample(characters.alphabet, rng.randint(1, 22)) for _ in range(100)
    ]
    runs = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 200))) for alphabet in alphabets
    ]
    runs_df = make_df(spark, zip(runs), "run string")
    for run, entropy in runs_df.select(
        "run", peak_entropy(col("run"), characters)
    ).collect():
        assert entropy == pytest.approx(reference_peak_entropy(run), abs=1e-5)


def test_entropy_detects_secrets_missed_by_patterns_even_when_padded(spark):
    padded = "z" * 300 + HIGH_ENTROPY_SECRET + "z" * 300
    assert collect_spans(
        spark, [f"é {HIGH_ENTROPY_SECRET}.", padded, f"({HEX_SECRET.upper()})"]
    ) == [
        [("entropy_base64", 2, 26)],
        [("entropy_base64", 0, 624)],
        [("entropy_hex", 1, 33)],
    ]


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    benign_texts = [
        "3f2b8c1e-9a47-4d06-b5e3-7c90a1d24f68",
        "the_quick-brown/fox/v2/jumps/2024/README",
        "quickBrownFoxJumpsOverLazyDogs",
        f"{HIGH_ENTROPY_SECRET}EXAMPLE",
        "31415926503897932084762",
        "very-long-" * 20_000 + "quickbrownfoxjumpsvlazy",
    ]
    assert not any(collect_spans(spark, benign_texts))
    assert all(collect_spans(spark, benign_texts[:-1], allow_list=()))
    assert collect_spans(
        spark, [f"token={HIGH_ENTROPY_SECRET}"], allow_list=[HIGH_ENTROPY_SECRET]
    ) == [[("assign", 6, 30)]]


def test_handles_edge_cases_and_plan_has_no_udfs_or_shuffles(spark):
    findings_df = scan_documents(
        make_documents_df(spark, [(None, None), (1, ""), (1, "")])
    )
    assert_rows_equal(findings_df, [(None, ()), (1, ()), (1, ())])
    assert scan_documents(make_documents_df(spark, [])).isEmpty()
    parquet_df = spark.read.parquet(
        f"{get_sample_data_dir('sf0.001')}/documents.parquet"
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(redact(parquet_df)))


def test_job_reports_spans_only_for_documents_with_secrets(spark):
    rows = jobs.secret_findings(spark, get_sample_data_dir("sf0.01")).collect()
    findings_by_id = {row.doc_id: row for row in rows}
    for document in read_sample_rows("documents", "sf0.01"):
        spans, row = (
            reference_spans(document["text"], whole_matches=True),
            findings_by_id[document["doc_id"]],
        )
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert (
            set(formatted_spans) <= set(row.spans.split(","))
            if spans
            else not row.spans
        )


def test_job_assignment_spans_start_at_keyword(spark, tmp_path):
    # Synthetic credentials. The last value is below the minimum length, though its full match is not.
    expected = {
        f"🙂 Token = '{'a' * 24}'": "assign:2:35,hex:11:35",
        f"{'0' * 23}api_key:abcdef": "hex:0:24,assign:23:37",
        "password=abcde": "",
    }
    make_documents_df(spark, enumerate(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(jobs.secret_findings(spark, str(tmp_path)).collect())
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]


def test_whole_match_spans_match_regex_reference(spark, texts):
    for text, spans in zip(
        texts, collect_spans(spark, texts, whole_matches=True), strict=True
    ):
        pattern_spans = [span for span in spans if "entropy" not in span[0]]
        assert pattern_spans == reference_spans(text, whole_matches=True), text

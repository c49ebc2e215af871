"""Jobs that run each operator on a full table in a data directory and return compact results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from voltreel.llm import secret_scan
from voltreel.llm.byte_bpe import ByteBpe, tokenize
from voltreel.llm.corpus import in_fold, read_corpus, spread, get_tokenizer_path
from voltreel.llm.exact_dedup import find_duplicates
from voltreel.llm.language import fit_language_model, predict_languages
from voltreel.llm.neighbours import build_index, search
from voltreel.llm.packing import split_into_pieces, pack_pieces
from voltreel.llm.piece_model import PieceModel, round_trip
from voltreel.llm.simhash import find_near_duplicate_groups
from voltreel.llm.style_tree import extract_main_text
from voltreel.llm.token_store import read_tokens, write_tokens
from voltreel.llm.toxicity import fit_toxicity, score_toxicity
from voltreel.storage.scratch import materialize, output_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Folds held out for model evaluation, as (fold index, number of folds).
TOXICITY_TEST_FOLD = (0, 5)
LANGUAGE_TEST_FOLD = (1, 3)

# DuckDB reference query for ``exact_duplicates``.
EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top ``k`` cosine neighbours of embeddings with ids divisible by ``query_every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    return search(materialize(build_index(embeddings)), queries, k)


def token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    vocabularies: str | None = None,
) -> DataFrame:
    """Write all documents as entropy-coded token ids, then read back and summarise each one."""
    store_path = output_path(spark, target, "tokens")
    tokenizer = ByteBpe(get_tokenizer_path(BYTE_VOCABULARY, vocabularies))
    write_tokens(read_corpus(spark, data_dir, "documents"), store_path, tokenizer)
    return read_tokens(spark, store_path).select(
        "doc_id", "start", _token_count(), crc32("ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` and count the matches per pattern.

    Spans cover the full match, so the span of an assignment starts at its keyword.
    """
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return secret_scan.scan_documents(
        _read_documents(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a fifth of the labels held out, then score every document."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(*TOXICITY_TEST_FOLD)
    model = fit_toxicity(
        documents, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose SimHash fingerprints are within Hamming distance 4."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text and mark the one to keep in each group."""
    return find_duplicates(read_corpus(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing site boilerplate."""
    texts = extract_main_text(spread(read_corpus(spark, data_dir, "pages")))
    return texts.withColumn("n_chars", length("text").cast("long"))


def packing_plan(
    spark: SparkSession, data_dir: str, *, vocabularies: str | None = None
) -> DataFrame:
    """Plan how to pack all documents into as few 2,048-token sequences as possible."""
    return plan_packing(_read_documents(spark, data_dir), vocabularies)


def plan_packing(documents: DataFrame, vocabularies: str | None = None) -> DataFrame:
    """Return each document piece's sequence and offset, replacing its token ids with a checksum."""
    tokenizer = ByteBpe(get_tokenizer_path(BYTE_VOCABULARY, vocabularies))
    pieces = split_into_pieces(tokenize(documents, tokenizer))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, vocabularies: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece and return digests of both outputs."""
    model = PieceModel(get_tokenizer_path(PIECE_VOCABULARY, vocabularies))
    return round_trip(_read_documents(spark, data_dir), model).select(
        "doc_id",
        _token_count(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_TEST_FOLD)
    return predict_languages(
        documents, fit_language_model(documents.filter(~held_out))
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus(spark, data_dir, "documents"))


def _token_count() -> Column:
    return expr("length(ids) div 4").alias("n_tokens")

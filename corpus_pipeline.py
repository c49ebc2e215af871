"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is materialized as Parquet in shared storage, so losing an executor recomputes at most part
of one stage. Every stage except the last preserves its input columns, including any extra ones,
and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from voltreel.llm.corpus import read_corpus, spread
from voltreel.llm.exact_dedup import drop_duplicates
from voltreel.llm.jobs import plan_packing
from voltreel.llm.language import fit_language_model, filter_identified_documents
from voltreel.llm.secret_scan import REDACTED, redact
from voltreel.llm.simhash import drop_near_duplicates
from voltreel.storage.scratch import materialize, release_materialized


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or poorly matches its predicted language.

    The model is trained on the rows with a non-null ``lang``.
    """
    return filter_identified_documents(docs, fit_language_model(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ``doc_id``."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each SimHash group. Rows with a null id are always kept."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` on redacted rows. Preserve all rows and null texts."""
    length = when(col("text").contains(REDACTED), F.length("text")).otherwise(
        col("n_chars")
    )
    return redact(docs).withColumn("n_chars", length)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences. A null text yields only the EOS token."""
    return plan_packing(docs)


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("secret_scan", without_secrets),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = spread(read_corpus(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = result
    return docs

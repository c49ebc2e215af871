"""Streaming exact deduplication over Parquet files, using only built-in Spark functions.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
The RocksDB state store has no TTL and maps each digest to the ``doc_id`` and *locator* (file and
row index) of its first occurrence. It stores no text. When a digest recurs, both texts are read
by locator and compared in full, so hash collisions never produce false duplicates. The source
files must therefore not be moved or deleted.

Null text is treated as empty, and every input row produces a result. Each duplicate group keeps
the row with the smallest ``doc_id`` (nulls last), with ties broken by file and row index.
Empty input produces an empty result.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    least,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from voltreel.llm.corpus import sanitise_text
from voltreel.operators.joins import find_hot_keys, lookup_join, salted_join
from voltreel.session import scoped_settings
from voltreel.storage.scratch import (
    materialize,
    new_scratch_folder,
    release_materialized,
)
from voltreel.storage.tables import VersionedTable
from voltreel.streaming.runner import AVAILABLE_NOW, start_stream

# ``clash`` holds the normalised text if it differs from the first text with the same digest.
VERDICT_SCHEMA = (
    "doc_id long, file string, row long, text_sha256 binary, "
    "first_id long, first_file string, first_row long, clash string"
)

_LOCATOR_COLUMNS = ["file", "row"]
_FIRST_LOCATOR_COLUMNS = ["first_file", "first_row"]
_GROUP_KEYS = [*_FIRST_LOCATOR_COLUMNS, "clash"]
# Matches whitespace runs other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_ROWS_PER_MASK = 64


def normalise_text() -> Column:
    """Sanitise ``text`` and collapse its whitespace for comparison."""
    return regexp_replace(sanitise_text(), _IRREGULAR_WHITESPACE_PATTERN, " ")


def start_deduplication(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    interval: float | None = AVAILABLE_NOW,
    files_per_batch: int | None = None,
    digest_bytes: int = 32,
) -> StreamingQuery:
    """Start a stream that appends a result to the ``target`` table per document in ``source``.

    Restarts resume from the checkpointed state with exactly-once output. State is keyed by the
    first ``digest_bytes`` of the SHA-256; shorter digests save disk but need more comparisons.
    """
    reader = spark.readStream.schema("doc_id long, text string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    documents = reader.parquet(source)
    text_sha256 = unhex(sha2(normalise_text(), 256)).alias("text_sha256")
    # Both branches below share this shuffle, so each text is hashed once. Spark only reuses the
    # exchange if no source column passes through under its original name.
    hashed_docs = (
        documents.select(
            col("doc_id").alias("id"), *_get_locator_columns(documents), text_sha256
        )
        .repartition(*_LOCATOR_COLUMNS)
        .withColumnRenamed("id", "doc_id")
        .withColumn("digest", substring("text_sha256", 1, digest_bytes))
    )
    # Ordering by batch timestamp stops later batches from replacing the first occurrence. Partial
    # aggregation reduces the duplicates of a digest to one row per task before the shuffle.
    state = (
        hashed_docs.withColumn("since", current_timestamp())
        .groupBy("digest")
        .agg(F.min(struct("since", "doc_id", *_LOCATOR_COLUMNS)).alias("first"))
    )
    table = VersionedTable(spark, target, VERDICT_SCHEMA)

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        _judge(spark, batch, source, lambda results: table.append(results, batch_name))

    docs_and_state = hashed_docs.unionByName(state, allowMissingColumns=True)
    return start_stream(docs_and_state, write_batch, table, interval)


def read_duplicate_groups(spark: SparkSession, target: str) -> DataFrame:
    """Return every processed document with its ``file``, ``row`` and duplicate group.

    Output also includes ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    results = VersionedTable(spark, target, VERDICT_SCHEMA).read()
    sort_key = struct(
        col("doc_id").isNull().alias("lacks_id"), "doc_id", *_LOCATOR_COLUMNS
    )
    is_first = _is_first_occurrence()
    # Only repeat occurrences are aggregated; each carries its first occurrence's id and locator.
    first_sort_key = struct(
        col("first_id").isNull().alias("lacks_id"),
        col("first_id").alias("doc_id"),
        *(col(f"first_{name}").alias(name) for name in _LOCATOR_COLUMNS),
    )
    matches_first = col("clash").isNull()
    groups = (
        results.filter(~is_first)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.min(least(sort_key, when(matches_first, first_sort_key))).alias("keeper"),
            (count("*") + matches_first.cast("long")).alias("size"),
        )
    )
    canonical_key = coalesce("keeper", sort_key)
    return lookup_join(
        results, materialize(groups), _GROUP_KEYS, "left", nulls_match=True
    ).select(
        "doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        canonical_key.eqNullSafe(sort_key).alias("kept"),
        lower(F.hex("text_sha256")).alias("text_sha256"),
        *_LOCATOR_COLUMNS,
    )


def find_duplicates(documents: DataFrame) -> DataFrame:
    """Group duplicate ``(doc_id, text)`` rows using fresh state; see ``read_duplicate_groups``."""
    return _run_dedup_to_completion(
        documents.sparkSession, _materialise_as_parquet(documents)
    ).drop(*_LOCATOR_COLUMNS)


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one row per group with all its columns unchanged."""
    spark = documents.sparkSession
    source = _materialise_as_parquet(documents)
    duplicate_masks = materialize(
        _masks(_run_dedup_to_completion(spark, source).filter(~col("kept")))
    )
    source_df = spark.read.schema(documents.schema).parquet(source)
    with_locators = source_df.select(
        *_get_locator_columns(source_df), struct("*").alias("content")
    )
    return (
        _mark_rows(with_locators, duplicate_masks, "left")
        .filter(~col("is_marked"))
        .select("content.*")
    )


def _run_dedup_to_completion(spark: SparkSession, source: str) -> DataFrame:
    target = new_scratch_folder(spark, "verdicts")
    # There are no further batches, so unload the state stores to free executor memory.
    with scoped_settings(
        spark, {"spark.sql.streaming.stateStore.unloadOnCommit": True}
    ):
        query = start_deduplication(spark, source, target.path)
    query.awaitTermination()
    target.remove_on_exit()
    return read_duplicate_groups(spark, target.path)


def _materialise_as_parquet(documents: DataFrame) -> str:
    """Return a glob for Parquet files with exactly these rows, writing a copy if needed."""
    if not (path := _find_source_path(documents)):
        scratch_dir = new_scratch_folder(documents.sparkSession, "documents")
        documents.write.parquet(scratch_dir.path)
        scratch_dir.remove_on_exit()
        path = scratch_dir.path
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return "{}/{{{}}}".format(*posixpath.split(path))


def _find_source_path(documents: DataFrame) -> str | None:
    """Return the Parquet file or directory if ``documents`` is a plain full scan, else None."""
    plan = documents._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    files = documents.inputFiles()
    candidate_paths = set(files if len(files) == 1 else map(posixpath.dirname, files))
    if len(candidate_paths) != 1:
        return None
    path = unquote(candidate_paths.pop())
    files_at_path = (
        documents.sparkSession.read.schema(documents.schema).parquet(path).inputFiles()
    )
    return path if sorted(files_at_path) == sorted(files) else None


def _judge(
    spark: SparkSession,
    batch: DataFrame,
    source: str,
    write: Callable[[DataFrame], None],
) -> None:
    """Join a batch's documents to their state rows, check for hash collisions and write results."""
    batch_df = materialize(batch, session=spark)
    first_docs = (
        batch_df.filter(col("first").isNotNull())
        .select("digest", "first.*")
        .drop("since")
    )
    new_docs = batch_df.filter(col("first").isNull()).drop("first")
    first_by_digest = first_docs.toDF("digest", "first_id", *_FIRST_LOCATOR_COLUMNS)
    matched = materialize(
        lookup_join(new_docs, first_by_digest, ["digest"]).drop("digest")
    )
    collisions = _find_hash_collisions(matched.filter(~_is_first_occurrence()), source)
    write(lookup_join(matched, collisions, _LOCATOR_COLUMNS, "left"))
    release_materialized(batch_df, matched, collisions)


def _find_hash_collisions(candidates: DataFrame, source: str) -> DataFrame:
    """Materialise the locator and text of each candidate that differs from its first occurrence."""
    candidates = candidates.select(*_LOCATOR_COLUMNS, *_FIRST_LOCATOR_COLUMNS)
    first_locators = candidates.select(*_FIRST_LOCATOR_COLUMNS)
    row_masks = materialize(
        _masks(candidates.select(*_LOCATOR_COLUMNS).union(first_locators))
    )
    files = [row.file for row in row_masks.select("file").distinct().collect()]
    source_df = candidates.sparkSession.read.schema("text string").parquet(source)
    with_locators = source_df.select(*_get_locator_columns(source_df), "text").filter(
        col("file").isin(files)
    )
    texts = materialize(
        _mark_rows(with_locators, row_masks)
        .filter("is_marked")
        .select(*_LOCATOR_COLUMNS, normalise_text().alias("text"))
    )

    # Force sort-merge joins: duplicates compress so well that their size could trigger a broadcast.
    first_texts = texts.toDF(*_FIRST_LOCATOR_COLUMNS, "first_text").hint("merge")
    candidate_texts = candidates.join(texts.hint("merge"), _LOCATOR_COLUMNS)
    pairs = salted_join(
        candidate_texts,
        first_texts,
        _FIRST_LOCATOR_COLUMNS,
        find_hot_keys(first_locators, _FIRST_LOCATOR_COLUMNS),
    )
    mismatches = pairs.filter(col("text") != col("first_text"))
    collisions = materialize(
        mismatches.select(*_LOCATOR_COLUMNS, col("text").alias("clash"))
    )
    if texts.count() != (row_masks.agg(F.sum(bit_count("mask"))).first()[0] or 0):
        raise FileNotFoundError(f"{source} has lost documents that the state points to")
    release_materialized(row_masks, texts)
    return collisions


def _get_locator_columns(source_df: DataFrame) -> list[Column]:
    metadata = source_df.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row")]


def _is_first_occurrence() -> Column:
    return (col("file") == col("first_file")) & (col("row") == col("first_row"))


def _masks(locators: DataFrame) -> DataFrame:
    """Encode locators as bitmasks (one bit per row), usually small enough to broadcast."""
    bit = expr(f"shiftleft(1L, row % {_ROWS_PER_MASK})")
    return locators.groupBy("file", _bitmask_index()).agg(bit_or(bit).alias("mask"))


def _mark_rows(rows: DataFrame, masks: DataFrame, how: str = "inner") -> DataFrame:
    """Add an ``is_marked`` column indicating whether each row's locator is set in ``masks``."""
    joined = lookup_join(
        rows.select("*", _bitmask_index()), masks, ["file", "mask_number"], how
    )
    bit = bit_get("mask", (col("row") % _ROWS_PER_MASK).cast("int"))
    return joined.withColumn("is_marked", bit.eqNullSafe(1))


def _bitmask_index() -> Column:
    return expr(f"row div {_ROWS_PER_MASK}").alias("mask_number")

"""Corpus tables and conventions shared by all operators.

==============  ==================================================================
``documents``   ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``      ``doc_id`` and ``toxic`` (0 or 1), for a subset of the documents
``pages``       ``page_id``, ``url``, ``html``
``embeddings``  ``vec_id``, ``embedding``
==============  ==================================================================

Operators select only the columns they need, so extra input columns cannot cause name collisions.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8

from voltreel.operators.sizing import estimated_bytes, partitions_for
from voltreel.sources.tables import resolve_catalog_table

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ROW_GROUP_BYTES = 128 * 2**20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from a data directory or a ``catalog://<database>`` URI."""
    if catalog_table := resolve_catalog_table(data_dir, table_name):
        return spark.read.table(catalog_table)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small single-file input, which Spark might otherwise process in one task."""
    if len(df.inputFiles()) == 1 and estimated_bytes(df) <= ROW_GROUP_BYTES:
        return df.repartition(partitions_for(df))
    return df


def sanitise_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` cleaned by ``sanitise_text``."""
    return documents.select(col("doc_id").cast("long").alias("doc_id"), sanitise_text())


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the ``doc_id`` string hashes (CRC-32) to ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    The file only needs to exist on the driver because its contents are broadcast.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(tokenizer_dir) / filename

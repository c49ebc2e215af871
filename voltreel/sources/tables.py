"""Batch readers.

``data_dir`` is a folder that stores each table as ``<name>.parquet`` (a file or a folder).
Alternatively, ``catalog://<database>`` selects a database in the session's catalog, whose tables
may be partitioned, bucketed or in any format that Spark reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from voltreel.sources.schemas import SCHEMAS

CATALOG_SCHEME = "catalog://"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. The explicit schema avoids inference from file footers."""
    if table := resolve_catalog_table(data_dir, name):
        return project_to_schema(spark.read.table(table), SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def resolve_catalog_table(data_dir: str, name: str) -> str | None:
    """Return the qualified catalog table name, or None if ``data_dir`` is a folder."""
    _, scheme, database = str(data_dir).partition(CATALOG_SCHEME)
    return f"{database}.{name}" if scheme else None


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with the ``file_lines`` schema. ``line_id`` increases within each file."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line"),
    )


def read_lines(
    spark: SparkSession, data_dir: str, file_name: str, text_path: str | None = None
) -> DataFrame:
    """Read one file's lines from the ``file_lines`` table, or from ``text_path`` if given."""
    if text_path:
        return read_text(spark, text_path)
    return read_table(spark, data_dir, "file_lines").filter(
        col("file_name") == file_name
    )


def project_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, cast and rename columns to match a DDL schema.

    Name matching ignores case and underscores, so ``addedDate`` matches ``added_date``.
    """
    columns = {_normalize_name(name): name for name in df.columns}
    target_schema = StructType.fromDDL(schema)
    missing_fields = [
        name for name in target_schema.names if _normalize_name(name) not in columns
    ]
    if missing_fields:
        raise ValueError(f"no column for the record fields {missing_fields}")
    return df.select(
        [
            col(columns[_normalize_name(field.name)])
            .cast(field.dataType)
            .alias(field.name)
            for field in target_schema
        ]
    )


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()

"""Physical layout: how rows are distributed across partitions and files.

Each writer fails if the path already exists, and returns a DataFrame that reads the written files.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from voltreel.functions.evaluation import row_index_in_partition
from voltreel.functions.numbers import percent, integer_divide
from voltreel.operators.sizing import estimated_bytes

BYTES_PER_FILE = 128 * 2**20


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> DataFrame:
    """Write output partitioned by ``bucket``, a hash of the key, to co-locate equal keys.

    Every task writes its own part of each bucket. There is no shuffle, so a hot key produces a
    large directory but no skewed task.
    """
    bucket = pmod(xxhash64(key), lit(num_buckets)).cast("int")
    return _write(df.withColumn("bucket", bucket), path, "bucket")


def write_balanced(df: DataFrame, path: str, num_files: int) -> DataFrame:
    """Write ``num_files`` files (fewer if rows run out) whose row counts differ by at most one."""
    # Assign rows round-robin, offsetting each partition by the row count of the preceding ones.
    counts = dict(df.groupBy(spark_partition_id()).count().collect())
    sizes = np.array(
        [
            counts.get(partition_id, 0)
            for partition_id in range(1 + max(counts, default=0))
        ]
    )
    offset = lit(np.cumsum(sizes) - sizes)[spark_partition_id()]
    file_id = ((offset + row_index_in_partition()) % num_files).cast("int")
    repartitioned = df.withColumn("_file", file_id).repartitionById(num_files, "_file")
    return _write(repartitioned.drop("_file"), path)


def write_sorted(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    pieces: int,
    bytes_per_file: int = BYTES_PER_FILE,
) -> DataFrame:
    """Write output partitioned by ``piece``, a key range with a roughly equal share of the rows.

    A large range is written by multiple tasks, as sorted files whose names follow the key order.
    """
    files_per_piece = max(1, math.ceil(estimated_bytes(df) / (pieces * bytes_per_file)))
    sorted_df = (
        df.repartitionByRange(pieces * files_per_piece, *keys)
        .withColumn(
            "piece", integer_divide(spark_partition_id(), files_per_piece).cast("int")
        )
        .sortWithinPartitions("piece", *keys)
    )
    return _write(sorted_df, path, "piece")


def file_size_stats(df: DataFrame) -> DataFrame:
    """Summarize a file-backed DataFrame in one row: file count, row count and max rows per file."""
    rows_per_file = df.groupBy("_metadata.file_path").count()
    return rows_per_file.agg(
        count("*").alias("file_count"),
        zeroifnull(F.sum("count")).alias("row_count"),
        zeroifnull(F.max("count")).alias("largest_file_rows"),
    )


def partition_sizes(df: DataFrame) -> DataFrame:
    """Return each partition's size, including empty ones. ``skew`` is its ratio to the mean."""
    num_partitions = df.rdd.getNumPartitions()
    row_partitions = df.select(
        spark_partition_id().alias("partition_id"), lit(1).alias("rows")
    )
    all_partitions = df.sparkSession.range(num_partitions).select(
        col("id").cast("int"), lit(0)
    )
    sizes = (
        row_partitions.union(all_partitions)
        .groupBy("partition_id")
        .agg(F.sum("rows").alias("row_count"))
    )
    row_percent = percent(col("row_count"), sizes.agg(F.sum("row_count")).scalar())
    sizes = sizes.withColumns(
        {"partition_count": lit(num_partitions), "row_percent": row_percent}
    )
    return sizes.withColumn("skew", col("row_percent") * num_partitions / 100)


def key_size_stats(df: DataFrame, key: str) -> DataFrame:
    """Summarize key cardinality and the largest group's size in one row. Null counts as a key."""
    max_rows = zeroifnull(F.max("count"))
    total_rows = zeroifnull(F.sum("count"))
    rows_per_key = df.groupBy(key).count()
    return rows_per_key.agg(
        total_rows.alias("row_count"),
        count("*").alias("key_count"),
        max_rows.alias("largest_key_rows"),
        percent(max_rows, total_rows).alias("largest_key_percent"),
    )


def _write(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    df.write.partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Jobs that write the video catalogue in alternative physical layouts and measure data skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from voltreel.operators.layout import (
    file_size_stats,
    key_size_stats,
    partition_sizes,
    write_buckets,
    write_balanced,
)
from voltreel.sources.tables import read_table
from voltreel.storage.scratch import output_path
from voltreel.storage.tables import save

POPULAR_TITLES = ("Ombrelth River", "Quillmarsh Lanterns", "Kites over Drenmoor")

# Grouping, join and partition keys of the large tables.
GROUPING_KEYS = [
    ("device_readings", "device_id"),
    ("click_feed", "line"),
    ("ratings_by_video", "video_id"),
    ("playlists_by_user", "movie_id"),
    ("videos_by_actor", "actor"),
    ("videos", "release_date"),
]


def popular_title_split(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    titles: Sequence[str] = POPULAR_TITLES,
) -> DataFrame:
    """Write popular titles and all other videos to separate tables and return their union."""
    target = output_path(spark, target, "split")
    columns = ["title", "release_date", "mpaa_rating", "genres"]
    videos = read_table(spark, data_dir, "videos").select(columns)
    is_popular = col("title").isNotNull() & col("title").isin(*titles)
    splits = [
        save(videos.filter(condition), f"{target}/{name}").select(
            lit(name).alias("target"), "*"
        )
        for name, condition in [("favorite", is_popular), ("other", ~is_popular)]
    ]
    return reduce(DataFrame.unionByName, splits)


def videos_hash_partition(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    num_buckets: int = 9,
) -> DataFrame:
    """Hash-partition the catalogue by title, writing one directory per bucket."""
    videos = read_table(spark, data_dir, "videos")
    bucketed = write_buckets(
        videos, output_path(spark, target, "buckets"), "title", num_buckets
    )
    return bucketed.select("video_id", "title", "bucket")


def videos_rebalance(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Write the catalogue as balanced files and as a single file, and return size stats for both.

    Each file is written by one task, so the single-file layout only suits small catalogues.
    """
    target = output_path(spark, target, "rebalanced")
    videos = read_table(spark, data_dir, "videos")
    reports = []
    for layout, num_files in [("spread", 2 * parallelism), ("single", 1)]:
        written = write_balanced(videos, f"{target}/{layout}", num_files)
        reports.append(
            file_size_stats(written).select(lit(layout).alias("layout"), "*")
        )
    return reduce(DataFrame.unionByName, reports)


def partition_size_report(
    spark: SparkSession, data_dir: str, *, table: str = "videos"
) -> DataFrame:
    """Report the row count of each partition in a table scan, to detect skew."""
    return partition_sizes(read_table(spark, data_dir, table))


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key skew for each large table, to assess the key before partitioning by it."""
    reports = []
    for table, key in GROUPING_KEYS:
        labels = [lit(table).alias("table_name"), lit(key).alias("key_column")]
        reports.append(
            key_size_stats(read_table(spark, data_dir, table), key).select(*labels, "*")
        )
    return reduce(DataFrame.unionByName, reports)

"""Referential integrity checks for tables that reference the catalogues."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from voltreel.operators.joins import find_orphans
from voltreel.operators.keyed import sum_per_key
from voltreel.sources.tables import read_table

# (child table, parent table, join key)
FOREIGN_KEYS = [
    ("ratings_by_video", "videos", "video_id"),
    ("videos_by_actor", "videos", "video_id"),
    ("playlists_by_user", "movies", "movie_id"),
]


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings whose video is missing from the catalogue."""
    ratings = read_table(spark, data_dir, "ratings_by_video")
    return find_orphans(ratings, read_table(spark, data_dir, "videos"), "video_id")


def orphan_playlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playlist entries that reference a nonexistent movie."""
    entries = read_table(spark, data_dir, "playlists_by_user")
    return find_orphans(entries, read_table(spark, data_dir, "movies"), "movie_id")


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a referential integrity report for all tables that reference the two catalogues."""
    reports = []
    for child, parent, key in FOREIGN_KEYS:
        child_df = read_table(spark, data_dir, child)
        parent_df = read_table(spark, data_dir, parent)
        counts = check_foreign_key(child_df, parent_df, key)
        reports.append(counts.select(lit(child).alias("child_table"), "*"))
    return reduce(DataFrame.unionByName, reports)


def check_foreign_key(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return one row of foreign key metrics, using one pre-aggregated shuffle and no join."""
    tagged_keys = child_df.select(
        key, lit(1).alias("children"), lit(0).alias("parents")
    ).union(parent_df.select(key, lit(0), lit(1)))
    is_orphan = col("parents") == 0
    is_unreferenced = col("children") == 0
    return sum_per_key(tagged_keys, [key]).agg(
        zeroifnull(F.sum("children")).alias("row_count"),
        zeroifnull(F.sum(when(is_orphan, col("children")))).alias("orphan_rows"),
        count_if(is_orphan).alias("missing_ids"),
        count_if(is_unreferenced).alias("unreferenced_parents"),
    )

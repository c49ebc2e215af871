"""Genre share and co-occurrence reports for the video catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from voltreel.functions.numbers import percent
from voltreel.functions.text import as_set
from voltreel.operators.joins import distinct_pairs
from voltreel.sources.tables import read_table


def comedy_share(
    spark: SparkSession,
    data_dir: str,
    *,
    genre: str = "Comedy",
    years: Sequence[int] = (2013, 2014),
) -> DataFrame:
    """Compute the percentage of videos in ``genre`` for each given release year, in one scan."""
    videos = read_table(spark, data_dir, "videos")
    release_date = col("release_date")
    has_genre = array_contains("genres", genre)
    yearly_counts = [
        struct(
            lit(year).alias("release_year"),
            count_if(release_date == str(year)).alias("video_count"),
            count_if((release_date == str(year)) & has_genre).alias("comedy_count"),
        )
        for year in years
    ]
    return (
        videos.filter(release_date.isin(*map(str, years)))
        .agg(array(*yearly_counts).alias("years"))
        .select(inline("years"))
        .withColumn("comedy_percent", percent(col("comedy_count"), col("video_count")))
    )


def genre_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of videos per release year."""
    # Add a null genre to every video so that the null row holds the year's total.
    genres = array_union(coalesce("genres", array()), array(lit(None)))
    counts = (
        read_table(spark, data_dir, "videos")
        .select("release_year", explode(genres).alias("genre"))
        .groupBy("release_year", "genre")
        .agg(count("*").alias("genre_count"))
    )
    year_total = F.max("genre_count").over(Window.partitionBy("release_year"))
    return (
        counts.select(
            "release_year", "genre", year_total.alias("video_count"), "genre_count"
        )
        .dropna(subset="genre")
        .withColumn("genre_percent", percent(col("genre_count"), col("video_count")))
    )


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of genres occurs on the same video.

    Videos are pre-aggregated by genre set, so each distinct set is exploded into pairs only once.
    """
    videos = read_table(spark, data_dir, "videos")
    genre_set_counts = videos.groupBy(as_set(col("genres")).alias("genres")).count()
    pairs = (
        genre_set_counts.withColumn("genre_a", explode("genres"))
        .withColumn("genre_b", explode("genres"))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("count").alias("video_count"))
    )
    # A genre's self-pair counts all of its videos, so the maximum pair count is the genre total.
    genre_a_total = F.max("video_count").over(Window.partitionBy("genre_a"))
    return pairs.withColumn(
        "percent_of_a", percent(col("video_count"), genre_a_total)
    ).filter(col("genre_a") != col("genre_b"))


def genre_pairs(spark: SparkSession, data_dir: str, *, year: int = 2010) -> DataFrame:
    """Return all ordered pairs of distinct genres among the videos released in ``year``."""
    videos = read_table(spark, data_dir, "videos").filter(col("release_year") == year)
    return distinct_pairs(videos.select(explode("genres")), "genre_a", "genre_b")

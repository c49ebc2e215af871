"""Listings and aggregate reports on the video and movie catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    size,
    sort_array,
    substring,
    when,
    zeroifnull,
)

from voltreel.functions.numbers import integer_divide
from voltreel.functions.text import DECIMAL_PATTERN, is_non_empty, trim_blanks
from voltreel.operators.joins import lookup_join
from voltreel.operators.keyed import rank_per_key
from voltreel.operators.means import decimal_terms, exact_means
from voltreel.sources.tables import read_table
from voltreel.storage.scratch import materialize

MISSING_TITLE = "0.0"


def catalog_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the release years and titles of both catalogues, keeping duplicates."""
    return _union_catalogues(spark, data_dir).select("release_year", "title")


def catalog_shared_year_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all titles from either catalogue whose release year appears in both."""
    entries = _union_catalogues(spark, data_dir)
    shared_years = (
        entries.groupBy("release_year")
        .agg((F.min("origin") < F.max("origin")).alias("shared"))
        .filter("shared")
    )
    return lookup_join(
        entries, materialize(shared_years), ["release_year"], "semi", nulls_match=True
    ).select("release_year", "title")


def catalog_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match movies to videos on exact title and year, since the catalogues share no ids.

    ``video_id`` is set only when exactly one video matches. Videos are aggregated by title and
    year before the join, so duplicate join keys do not cause fan-out.
    """
    join_keys = ["title", "release_year"]
    video_counts = (
        read_table(spark, data_dir, "videos")
        .filter(is_non_empty(col("title")))
        .groupBy(join_keys)
        .agg(count("*").alias("video_count"), F.min("video_id").alias("video_id"))
    )
    movies = read_table(spark, data_dir, "movies").select("movie_id", *join_keys)
    return lookup_join(movies, materialize(video_counts), join_keys, "left").select(
        *movies.columns,
        zeroifnull("video_count").alias("video_count"),
        when(col("video_count") == 1, col("video_id")).alias("video_id"),
    )


def movie_title_lookup(
    spark: SparkSession, data_dir: str, *, video_type: str = "Movie"
) -> DataFrame:
    """Return all titles of one video type, replacing null titles with a default."""
    videos = read_table(spark, data_dir, "videos").filter(
        col("video_type") == video_type
    )
    return videos.select(coalesce("title", lit(MISSING_TITLE)).alias("title"))


def catalog_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall mean of the catalogue's ratings, which are stored as strings.

    Values that are not plain decimals are counted and skipped. The sum is exact, so a mean of
    3.05 rounds to 3.1, while a mean just below it, however close, rounds to 3.0.
    """
    rating_text = trim_blanks(col("avg_rating")).alias("text")
    ratings = (
        read_table(spark, data_dir, "videos")
        .dropna(subset="avg_rating")
        .select(rating_text)
    )
    terms = when(col("text").rlike(DECIMAL_PATTERN), decimal_terms(col("text")))
    return exact_means(ratings, [], terms).toDF(
        "rating_count", "skipped_count", "mean_rating", "mean_text"
    )


def videos_by_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video count and sorted video ids for each release date.

    Ids are first collected and sorted per two-character prefix, so the final aggregation only
    concatenates sorted runs. All ids for a date must still fit in one row; for larger groups,
    use ``videos_by_release_date_pages``.
    """
    sorted_runs = (
        read_table(spark, data_dir, "videos")
        .groupBy("release_date", substring("video_id", 1, 2))
        .agg(sort_array(collect_list("video_id")).alias("run"))
    )
    return sorted_runs.groupBy("release_date").agg(
        F.sum(size("run")).alias("video_count"),
        flatten(sort_array(collect_list("run"))).alias("video_ids"),
    )


def videos_by_release_date_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = 50
) -> DataFrame:
    """Paginate the sorted video ids for each release date. Supports groups of any size."""
    videos = read_table(spark, data_dir, "videos").select("release_date", "video_id")
    page = integer_divide(col("place") - 1, page_size) + 1
    return (
        rank_per_key(videos, ["release_date"], ["video_id"])
        .groupBy("release_date", page.alias("page"))
        .agg(
            count("*").alias("video_count"),
            sort_array(collect_list("video_id")).alias("video_ids"),
        )
    )


def _union_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union years and titles, keeping ``id`` so a salted join can distribute duplicate rows."""
    videos, movies = (
        read_table(spark, data_dir, table).select(
            "release_year",
            "title",
            lit(origin).alias("origin"),
            col(id_column).alias("id"),
        )
        for origin, (table, id_column) in enumerate(
            [("videos", "video_id"), ("movies", "movie_id")]
        )
    )
    return videos.unionByName(movies)

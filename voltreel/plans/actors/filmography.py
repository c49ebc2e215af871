"""Filmography reports for a single actor or for all actors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    format_string,
    isnan,
    lit,
    lower,
    struct,
    when,
)

from voltreel.functions.numbers import finite_or_null, is_finite
from voltreel.operators.keyed import top_k_per_key
from voltreel.operators.means import exact_means, float_terms
from voltreel.plans.actors import FEATURED_ACTOR
from voltreel.sources.tables import project_to_schema, read_table

VIDEO_RECORD_SCHEMA = "added_date string, title string, description string"
DEFAULT_DESCRIPTION = "No description"


def read_actor_videos(spark: SparkSession, data_dir: str, actor: str) -> DataFrame:
    """Read one actor's videos. Predicate pushdown skips row groups that hold only other actors."""
    return read_table(spark, data_dir, "videos_by_actor").filter(col("actor") == actor)


def actor_video_records(
    spark: SparkSession, data_dir: str, *, actor: str = FEATURED_ACTOR
) -> DataFrame:
    """Read one actor's videos as typed records of date, title and optional description."""
    return project_to_schema(
        read_actor_videos(spark, data_dir, actor), VIDEO_RECORD_SCHEMA
    )


def actor_title_search(
    spark: SparkSession,
    data_dir: str,
    *,
    actor: str = FEATURED_ACTOR,
    word: str = "river",
) -> DataFrame:
    """Search one actor's titles for a word, ignoring case, and format each match as a label."""
    description = coalesce("description", lit(DEFAULT_DESCRIPTION))
    return (
        read_actor_videos(spark, data_dir, actor)
        .filter(lower("title").contains(word.lower()))
        .select(
            format_string("%s (%s) [%s]", "title", "added_date", description).alias(
                "label"
            )
        )
    )


def actor_count_by_added_date(
    spark: SparkSession, data_dir: str, *, actor: str = FEATURED_ACTOR
) -> DataFrame:
    """Count one actor's videos by date added."""
    videos = read_actor_videos(spark, data_dir, actor)
    return videos.groupBy("added_date").agg(count("*").alias("video_count"))


def actor_average_rating_by_year(
    spark: SparkSession, data_dir: str, *, actor: str = FEATURED_ACTOR
) -> DataFrame:
    """Return one actor's exact average rating per release year, formatted to one decimal place."""
    rated_videos = read_actor_videos(spark, data_dir, actor).filter(
        is_finite(col("rating"))
    )
    means = exact_means(rated_videos, ["release_year"], float_terms(col("rating")))
    return means.selectExpr(
        "release_year", "count AS rating_count", "text AS avg_rating"
    )


def actor_best_title_by_year(
    spark: SparkSession, data_dir: str, *, actor: str = FEATURED_ACTOR
) -> DataFrame:
    """Return one actor's top-rated title per release year.

    A year whose ratings include none above zero gets an empty title and a rating of 0.0.
    """
    rating = col("rating")
    positive_rating = when((rating > 0) & ~isnan(rating), rating)
    return (
        read_actor_videos(spark, data_dir, actor)
        .filter(rating.isNotNull())
        .groupBy("release_year")
        .agg(
            when(count(positive_rating) > 0, _best_title(positive_rating))
            .otherwise("")
            .alias("title"),
            coalesce(F.max(positive_rating), lit(0).cast("float")).alias("rating"),
        )
    )


def actor_latest_five(
    spark: SparkSession, data_dir: str, *, actor: str = FEATURED_ACTOR, places: int = 5
) -> DataFrame:
    """Return one actor's most recently added videos (five by default)."""
    return _latest_videos_per_actor(
        read_actor_videos(spark, data_dir, actor), places
    ).select("place", "title", "added_date")


def latest_five_per_actor(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """Return each actor's most recently added videos (five by default)."""
    latest_videos = _latest_videos_per_actor(
        read_table(spark, data_dir, "videos_by_actor"), places
    )
    return latest_videos.select("actor", "place", "video_id", "title", "added_date")


def actor_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, average rating and top-rated title per actor and release year."""
    rating = finite_or_null(col("rating"))
    return (
        read_table(spark, data_dir, "videos_by_actor")
        .groupBy("actor", "release_year")
        .agg(
            count("*").alias("entry_count"),
            count(rating).alias("rating_count"),
            avg(rating).alias("avg_rating"),
            _best_title(rating).alias("best_title"),
        )
    )


def _latest_videos_per_actor(videos: DataFrame, places: int) -> DataFrame:
    return top_k_per_key(
        videos, ["actor"], [desc("added_date"), desc("video_id")], places
    )


def _best_title(rating: Column) -> Column:
    """Return the title with the highest non-null rating, breaking ties by title, nulls last."""
    sort_key = struct(-rating, col("title").isNull(), "title")
    return F.min(when(rating.isNotNull(), sort_key))["title"]

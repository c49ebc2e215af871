"""Aggregations and predictions of user ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from voltreel.functions.numbers import clamp, format_mean
from voltreel.models.factorization import fit_ratings
from voltreel.models.recommendation import recommend
from voltreel.sources.tables import read_table
from voltreel.storage.scratch import materialize, output_path
from voltreel.storage.tables import writable_copy

RATING_SCALE = (1, 5)
# Regularization for recommendations: treat each video as having this many extra average ratings.
# Otherwise the top of thousands of estimates is likely to be overfit to a couple of high ratings.
RECOMMENDATION_VIDEO_PENALTY = 3.0


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows whose rating is within ``RATING_SCALE``."""
    return ratings.filter(col("rating").between(*RATING_SCALE))


def ratings_count_first_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test the ratings table by returning its row count, rating sum and one row's key.

    Only ``rating`` is scanned in full. The key comes from whichever row is found first.
    """
    ratings = read_table(spark, data_dir, "ratings_by_video")
    first_key = ratings.select(struct("video_id", "user_id")).limit(1).scalar()
    totals = ratings.agg(
        count("*").alias("row_count"), zeroifnull(F.sum("rating")).alias("rating_sum")
    )
    # Use a single subquery so that both ids come from the same row.
    return totals.select(
        "*", inline(array(first_key)).alias("first_video_id", "first_user_id")
    )


def video_rating_refresh(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Recompute average ratings in a copy of the video table, leaving unrated videos unchanged."""
    videos = read_table(spark, data_dir, "videos")
    table = writable_copy(videos, output_path(spark, target, "videos"))
    rating_stats = materialize(
        filter_valid_ratings(read_table(spark, data_dir, "ratings_by_video"))
        .groupBy("video_id")
        .agg(
            count("*").alias("rating_count"),
            format_mean(F.sum("rating"), count("*")).alias("fresh_rating"),
        )
    )
    joined = table.read().join(rating_stats, "video_id", "left")
    table.replace(
        joined.withColumn("avg_rating", coalesce("fresh_rating", "avg_rating"))
    )
    return (
        table.read()
        .join(rating_stats, "video_id", "left")
        .select(
            "video_id", zeroifnull("rating_count").alias("rating_count"), "avg_rating"
        )
    )


def rating_prediction(
    spark: SparkSession, data_dir: str, *, training_end: str = "2023-11-01 00:00:00"
) -> DataFrame:
    """Train on ratings before ``training_end`` and predict those at or after it.

    The model uses only user and video biases, so it is robust when videos have few ratings.
    """
    ratings = filter_valid_ratings(read_table(spark, data_dir, "ratings_by_video"))
    is_training = col("rated_at") < lit(training_end).cast("timestamp_ntz")
    test_df = ratings.filter(~is_training).select("video_id", "user_id", "rating")
    model = fit_ratings(ratings.filter(is_training), rank=0, sweeps=2)
    predictions = model.predict(test_df).dropna(subset="prediction")
    return predictions.select(*test_df.columns, _clamp_to_rating_scale("prediction"))


def video_recommendations(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """Recommend each user's top ``places`` unrated catalogue videos by predicted rating.

    Returns ``user_id``, ``place`` (1-based), ``video_id``, ``title`` and ``predicted_rating``. A
    user gets fewer recommendations only if the catalogue has no more unrated videos.
    """
    ratings = read_table(spark, data_dir, "ratings_by_video")
    videos = read_table(spark, data_dir, "videos").select("video_id", "title")
    model = fit_ratings(
        filter_valid_ratings(ratings),
        rank=2,
        sweeps=7,
        video_penalty=RECOMMENDATION_VIDEO_PENALTY,
    )
    return recommend(
        model, ratings.select("user_id", "video_id"), videos, places
    ).select(
        "user_id", "place", "video_id", "title", _clamp_to_rating_scale("prediction")
    )


def _clamp_to_rating_scale(column: str) -> Column:
    is_not_null = col(column).isNotNull()
    return when(is_not_null, clamp(col(column), *RATING_SCALE)).alias(
        "predicted_rating"
    )

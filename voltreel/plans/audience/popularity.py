"""Popularity reports: the most clicked and rated videos, and the most frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    hll_sketch_estimate,
    inline,
    lit,
    pmod,
    split,
    xxhash64,
)

from voltreel.functions.sketches import distinct_sketch, frequent_items
from voltreel.functions.text import as_set
from voltreel.operators.joins import lookup_join
from voltreel.operators.keyed import top_k_per_key
from voltreel.plans.audience.ratings import filter_valid_ratings
from voltreel.sources.tables import read_table

# Words are hash-partitioned to spread sketch merging across this many tasks.
VOCABULARY_PARTITIONS = 16


def video_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video with its click count, rating statistics and cast size.

    Each table is aggregated by video before the join, so popular videos do not cause skew.
    """
    rating_stats = (
        filter_valid_ratings(read_table(spark, data_dir, "ratings_by_video"))
        .groupBy("video_id")
        .agg(count("*").alias("rating_count"), avg("rating").alias("mean_rating"))
    )
    actor_counts = (
        read_table(spark, data_dir, "videos_by_actor")
        .groupBy("video_id")
        .agg(count_distinct("actor").alias("actor_count"))
    )
    return (
        read_table(spark, data_dir, "videos")
        .select("video_id", "title")
        .join(_count_clicks(spark, data_dir), "video_id", "left")
        .join(rating_stats, "video_id", "left")
        .join(actor_counts, "video_id", "left")
        .fillna(0, ["click_count", "rating_count", "actor_count"])
    )


def top_clicked_per_genre(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """Return the most clicked videos in each genre (five by default)."""
    candidates = (
        read_table(spark, data_dir, "videos")
        .join(_count_clicks(spark, data_dir), "video_id")
        .withColumn("genre", explode(as_set(col("genres"))))
    )
    top_videos = top_k_per_key(
        candidates, ["genre"], [desc("click_count"), "video_id"], places
    )
    return top_videos.select("genre", "place", "video_id", "title", "click_count")


def approx_raters_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated a video in each genre."""
    # The sketch only needs a hash of the user id, which is much smaller to shuffle than the id.
    user_hash = xxhash64("user_id").alias("user")
    ratings = read_table(spark, data_dir, "ratings_by_video").select(
        "video_id", user_hash
    )
    videos = read_table(spark, data_dir, "videos").select(
        "video_id", as_set(col("genres")).alias("genres")
    )
    return (
        lookup_join(ratings, videos, ["video_id"])
        .select(explode("genres").alias("genre"), "user")
        .groupBy("genre")
        .agg(
            count("*").alias("rating_count"),
            hll_sketch_estimate(distinct_sketch(col("user"))).alias("estimated_users"),
        )
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find words that make up at least ``share`` of the text feed, with approximate counts.

    Runs in one pass with constant memory regardless of vocabulary size. The count error is at most
    ``share / 10`` of the total word count, so no word below ``0.8 * share`` is reported.
    """
    max_error = share / 10
    partial_counts = (
        read_table(spark, data_dir, "text_feed")
        .select(explode(split("line", " ")).alias("word"))
        .filter(col("word") != "")
        .groupBy(pmod(F.hash("word"), lit(VOCABULARY_PARTITIONS)))
        .agg(
            count("*").alias("words"),
            frequent_items(col("word"), share, max_error).alias("top"),
        )
    )
    return (
        partial_counts.agg(
            F.sum("words").alias("words"), flatten(collect_list("top")).alias("top")
        )
        .select("words", inline("top").alias("word", "estimated_count"))
        .filter(col("estimated_count") >= (share - max_error) * col("words"))
        .drop("words")
    )


def _count_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = read_table(spark, data_dir, "click_feed")
    return clicks.groupBy(col("line").alias("video_id")).agg(
        count("*").alias("click_count")
    )

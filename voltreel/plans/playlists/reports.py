"""Playlist summaries and movie co-occurrence reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    concat_ws,
    count_if,
    length,
    lit,
    posexplode_outer,
    sort_array,
    when,
    zeroifnull,
)

from voltreel.functions.numbers import finite_or_null
from voltreel.operators.baskets import build_cooccurrence_graph, top_k_neighbors
from voltreel.operators.joins import lookup_join
from voltreel.sources.tables import read_table


def playlist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's size, orphaned entry count, mean movie rating and distinct genres."""
    movies = read_table(spark, data_dir, "movies").select(
        "movie_id", "genres", "rating", lit(True).alias("found")
    )
    # Entries are exploded to one row per genre, so per-entry metrics use only the first row.
    # Aggregation state is then one genre set and three counters, regardless of playlist length.
    is_first_row = zeroifnull("position") == 0
    return (
        lookup_join(_entries(spark, data_dir), movies, ["movie_id"], "left")
        .select("*", posexplode_outer("genres").alias("position", "genre"))
        .groupBy("user_id", "playlist_name")
        .agg(
            count_if(is_first_row).alias("entry_count"),
            count_if(col("found").isNull()).alias("missing_count"),
            avg(when(is_first_row, finite_or_null(col("rating")))).alias("avg_rating"),
            sort_array(collect_set("genre")).alias("genres"),
        )
    )


def movies_listed_together(
    spark: SparkSession, data_dir: str, *, top_k: int = 5
) -> DataFrame:
    """Return each movie's ``top_k`` co-occurring movies, ranked by exact shared playlist count."""
    movies = read_table(spark, data_dir, "movies").select("movie_id")
    # The length prefix prevents key collisions when an id or name contains the delimiter.
    playlist_key = concat_ws(":", length("user_id"), "user_id", "playlist_name")
    basket_items = lookup_join(
        _entries(spark, data_dir), movies, ["movie_id"], "semi"
    ).select(col("movie_id").alias("item"), playlist_key.alias("basket"))
    return top_k_neighbors(build_cooccurrence_graph(basket_items), top_k).select(
        col("item").alias("movie_id"),
        "place",
        col("other").alias("other_movie_id"),
        col("shared").alias("shared_playlists"),
    )


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = read_table(spark, data_dir, "playlists_by_user")
    return entries.select("user_id", "playlist_name", "movie_id")

"""Column-level upserts into a copy of ``favorite_movies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    count,
    lit,
    max_by,
    size,
    when,
)

from voltreel.functions.text import as_set, is_non_empty
from voltreel.operators.keyed import latest_per_key, upsert
from voltreel.plans.actors import FEATURED_ACTOR
from voltreel.plans.actors.filmography import read_actor_videos
from voltreel.sources.tables import read_table
from voltreel.storage.scratch import output_path
from voltreel.storage.tables import VersionedTable, quarantine, writable_copy

PRIMARY_KEY = ["title", "added_date"]
UPDATABLE_COLUMNS = ["genres", "details"]


def favorites_partial_upsert(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Upsert pending updates to genres or details, leaving all other columns unchanged.

    For each key and column, the latest update that sets the column wins, even if it writes null.
    Updates with an incomplete primary key are quarantined.
    """
    table = _open_favorites_table(spark, data_dir, target)
    updates = read_table(spark, data_dir, "favorite_updates")
    has_key = is_non_empty(col("title")) & col("added_date").isNotNull()
    quarantine(table, "updates", updates.filter(~has_key))

    update_flags = {column: f"sets_{column}" for column in UPDATABLE_COLUMNS}
    agg_exprs = []
    for column in UPDATABLE_COLUMNS:
        column_update_id = when(array_contains("written", column), col("update_id"))
        agg_exprs.append(max_by(column, column_update_id).alias(column))
        agg_exprs.append((count(column_update_id) > 0).alias(update_flags[column]))
    genres = as_set(col("genres"))
    changes = (
        updates.filter(has_key & arrays_overlap("written", lit(UPDATABLE_COLUMNS)))
        .groupBy(PRIMARY_KEY)
        .agg(*agg_exprs)
        .withColumn("genres", when(size(genres) > 0, genres))
    )
    table.replace(upsert(table.read(), changes, PRIMARY_KEY, update_flags))
    return table.read()


def actor_favorites_save(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    actor: str = FEATURED_ACTOR,
) -> DataFrame:
    """Upsert one actor's videos into favorites, updating descriptions and inserting new rows.

    Videos without a title are quarantined.
    """
    table = _open_favorites_table(spark, data_dir, target)
    videos = read_actor_videos(spark, data_dir, actor)
    has_title = is_non_empty(col("title"))
    quarantine(table, "videos", videos.filter(~has_title))

    changes = videos.filter(has_title).select(*PRIMARY_KEY, "video_id", "description")
    table.replace(
        upsert(
            table.read(), latest_per_key(changes, PRIMARY_KEY, "video_id"), PRIMARY_KEY
        )
    )
    return table.read()


def _open_favorites_table(
    spark: SparkSession, data_dir: str, target: str | None
) -> VersionedTable:
    source = read_table(spark, data_dir, "favorite_movies")
    return writable_copy(source, output_path(spark, target, "favorites"))

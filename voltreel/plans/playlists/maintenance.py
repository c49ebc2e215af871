"""Jobs that sync a copy of ``playlists_by_user`` with ``movies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from voltreel.operators.joins import lookup_join
from voltreel.sources.tables import read_table
from voltreel.storage.scratch import materialize, output_path
from voltreel.storage.tables import VersionedTable, quarantine, writable_copy

PRIMARY_KEY = ["user_id", "playlist_name", "movie_id"]


def playlist_enrich_write_back(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Enrich the playlist table with each movie's genres and rating, and write it back.

    Entries with no matching movie are left unchanged.
    """
    table = _open_playlists_table(spark, data_dir, target)
    table.add_columns("genres array<string>, rating float")
    movies = read_table(spark, data_dir, "movies").select(
        "movie_id", struct("genres", "rating").alias("movie")
    )
    current = coalesce("movie", struct("genres", "rating"))
    joined = lookup_join(table.read(), movies, ["movie_id"], "left")
    table.replace(
        joined.withColumns({"genres": current["genres"], "rating": current["rating"]})
    )
    return table.read()


def playlist_copy_repair(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Refresh stale denormalized titles and years, delete orphaned entries and return the changes.

    Orphaned entries are quarantined before the table version that removes them is committed.
    """
    table = _open_playlists_table(spark, data_dir, target)
    entries = table.read()
    movies = read_table(spark, data_dir, "movies").select(
        "movie_id", struct("title", "release_year").alias("movie")
    )
    joined = lookup_join(entries, movies, ["movie_id"], "left")
    is_orphaned = col("movie").isNull()
    is_up_to_date = col("movie").eqNullSafe(struct("title", "release_year"))
    changed = materialize(joined.filter(~is_up_to_date))

    quarantine(table, "entries", changed.filter(is_orphaned).select(entries.columns))
    refreshed_columns = {
        "title": col("movie.title"),
        "release_year": col("movie.release_year"),
    }
    table.replace(joined.filter(~is_orphaned).withColumns(refreshed_columns))
    return changed.select(
        *PRIMARY_KEY,
        when(is_orphaned, "removed").otherwise("updated").alias("outcome"),
        col("title").alias("old_title"),
        col("movie.title").alias("new_title"),
        col("release_year").alias("old_year"),
        col("movie.release_year").alias("new_year"),
    )


def _open_playlists_table(
    spark: SparkSession, data_dir: str, target: str | None
) -> VersionedTable:
    source = read_table(spark, data_dir, "playlists_by_user")
    return writable_copy(source, output_path(spark, target, "playlists"))

"""End-to-end jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` and is never modified. Jobs that write
output take a ``target`` path, which defaults to a new directory under ``spark.checkpoint.dir``.
Jobs that modify a table work on a copy at ``target``, and resume from that copy when rerun with
the same ``target``.
"""

from voltreel.plans.actors.filmography import (
    actor_average_rating_by_year,
    actor_best_title_by_year,
    actor_count_by_added_date,
    actor_latest_five,
    actor_title_search,
    actor_video_records,
    actor_year_summary,
    latest_five_per_actor,
)
from voltreel.plans.actors.network import (
    actor_influence_rank,
    actor_separation,
    costar_groups,
)
from voltreel.plans.audience.popularity import (
    approx_frequent_words,
    approx_raters_by_genre,
    top_clicked_per_genre,
    video_engagement,
)
from voltreel.plans.audience.ratings import (
    rating_prediction,
    ratings_count_first_sum,
    video_rating_refresh,
    video_recommendations,
)
from voltreel.plans.audience.streams import (
    click_count_titles_stream,
    click_ingest_stream,
    running_click_count_stream,
    trending_videos_stream,
    two_feed_count_join_stream,
    unknown_video_clicks_stream,
    word_count_stream,
)
from voltreel.plans.catalog.genres import (
    comedy_share,
    genre_cooccurrence,
    genre_pairs,
    genre_share_by_year,
)
from voltreel.plans.catalog.integrity import (
    integrity_report,
    orphan_playlist_entries,
    orphan_ratings,
)
from voltreel.plans.catalog.layouts import (
    key_skew_report,
    partition_size_report,
    popular_title_split,
    videos_hash_partition,
    videos_rebalance,
)
from voltreel.plans.catalog.reports import (
    catalog_average_rating,
    catalog_shared_year_titles,
    catalog_title_matches,
    catalog_union,
    movie_title_lookup,
    videos_by_release_date,
    videos_by_release_date_pages,
)
from voltreel.plans.catalog.text_files import (
    csv_catalog_load,
    csv_field_count,
    listed_title_length_stats,
    listed_titles_of_year,
)
from voltreel.plans.favorites.updates import (
    actor_favorites_save,
    favorites_partial_upsert,
)
from voltreel.plans.playlists.maintenance import (
    playlist_copy_repair,
    playlist_enrich_write_back,
)
from voltreel.plans.playlists.reports import movies_listed_together, playlist_summary
from voltreel.plans.telemetry.audits import (
    device_clock_audit,
    device_id_cleanup_audit,
    telemetry_checksum_audit,
    telemetry_overwrite_audit,
)
from voltreel.plans.telemetry.devices import (
    battery_capacity_estimate,
    battery_charge_sessions,
    device_daily_energy,
    device_latest_state,
    device_reporting_gaps,
    telemetry_outliers,
)
from voltreel.plans.telemetry.estimates import (
    approx_daily_active_devices,
    approx_sensor_quantiles,
    device_profile_clusters,
    device_temperature_forecast,
    soc_estimation,
)
from voltreel.plans.telemetry.log import (
    telemetry_decode_archive,
    telemetry_log_compaction,
    telemetry_merge_backfill,
    telemetry_rejects,
)
from voltreel.plans.telemetry.reshaping import (
    telemetry_hourly_rollup,
    telemetry_sorted_export,
    telemetry_wide_forward_fill,
    telemetry_wide_table,
)
from voltreel.plans.telemetry.streams import (
    fleet_state_stream,
    ingest_health_stream,
    overheat_alarm_stream,
    telemetry_ingest_stream,
    telemetry_wide_stream,
    telemetry_window_stats_stream,
)
from voltreel.plans.telemetry.upkeep import (
    device_history_lookup,
    telemetry_retention,
    telemetry_table_compaction,
)

__all__ = sorted(name for name, value in globals().items() if callable(value))

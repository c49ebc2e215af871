"""Tests for jobs that write tables: idempotency, failure recovery and quarantined records."""

from __future__ import annotations

import pytest

from tests.awkward_tables import PLAYLISTS, START, TABLES, VIDEOS, make_uuid
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_payload,
    write_tables,
)
from voltreel import plans
from voltreel.storage.folders import Folder
from voltreel.storage.tables import read_stored_table

IDEMPOTENT_JOBS = [
    "actor_favorites_save",
    "favorites_partial_upsert",
    "playlist_enrich_write_back",
    "popular_title_split",
    "telemetry_decode_archive",
    "telemetry_hourly_rollup",
    "telemetry_log_compaction",
    "telemetry_merge_backfill",
    "telemetry_rejects",
    "telemetry_wide_table",
    "video_rating_refresh",
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **TABLES)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def run(spark, data, target):
    return lambda name: getattr(plans, name)(spark, data, target=target)


@pytest.fixture
def run_and_fail(run, monkeypatch):
    """Run a job and inject a failure after it writes its data files but before it commits."""
    original_mark = Folder.mark

    def mark_quarantine_only(folder, name):
        if "/quarantine/" not in folder.path:
            raise OSError("power cut")
        original_mark(folder, name)

    def run_with_commit_failure(name):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(Folder, "mark", mark_quarantine_only)
            run(name)

    return run_with_commit_failure


@pytest.mark.parametrize("name", IDEMPOTENT_JOBS)
def test_job_is_idempotent_after_failure_and_success(run, run_and_fail, data, name):
    run_and_fail(name)
    first_result = run(name)
    assert_matches_sql(run(name), name, data)
    assert_matches_sql(first_result, name, data)


def test_repair_loses_no_entries_and_is_idempotent(
    spark, run, run_and_fail, data, target
):
    run_and_fail("playlist_copy_repair")
    assert_matches_sql(run("playlist_copy_repair"), "playlist_copy_repair", data)
    assert run("playlist_copy_repair").isEmpty()

    movies_by_id = {
        movie_id: (year, title) for movie_id, title, year, *_ in TABLES["movies"]
    }
    valid_entries = [
        (user, name, *movies_by_id[movie_id], movie_id)
        for user, name, _, _, movie_id in PLAYLISTS
        if movie_id in movies_by_id
    ]
    assert_rows_equal(read_stored_table(spark, target), valid_entries)
    orphaned_entries = [entry for entry in PLAYLISTS if entry[-1] not in movies_by_id]
    assert_rows_equal(
        read_stored_table(spark, f"{target}/quarantine/entries"), orphaned_entries
    )


def test_repair_preserves_enrichment_columns(spark, run, target):
    run("playlist_enrich_write_back")
    run("playlist_copy_repair")
    ratings_df = (
        read_stored_table(spark, target)
        .filter(f"movie_id = '{make_uuid(11)}'")
        .select("rating")
    )
    assert_rows_equal(ratings_df, [(7.5,)] * 3)


def test_catalogue_load_preserves_other_columns_and_records_reject_reasons(
    spark, run, target
):
    run("csv_catalog_load")
    loaded_df = read_stored_table(spark, target)
    assert run("csv_catalog_load").filter("outcome = 'inserted'").isEmpty()
    assert_rows_equal(read_stored_table(spark, target), loaded_df.collect())

    original_values = [(video[0], video[3], video[5], video[6]) for video in VIDEOS]
    other_columns_df = loaded_df.select(
        "video_id", "release_date", "genres", "avg_rating"
    )
    assert_rows_equal(
        other_columns_df, [*original_values, (make_uuid(30), None, None, None)]
    )
    reject_reasons = dict(
        read_stored_table(spark, f"{target}/quarantine/lines")
        .select("line_id", "reason")
        .collect()
    )
    assert reject_reasons == {
        0: "header",
        5: "field_count",
        6: "release_year",
        7: "release_year",
        8: "video_id",
        9: "video_id",
        10: "video_id",
        11: "field_count",
        12: "missing",
    }


def test_rating_refresh_preserves_other_columns(spark, run, target):
    run("video_rating_refresh")
    updated_video = (*VIDEOS[0][:6], "4.4", VIDEOS[0][7])
    assert_rows_equal(read_stored_table(spark, target), [updated_video, *VIDEOS[1:]])


def test_favorites_jobs_share_table_and_quarantine_rejected_rows(spark, run, target):
    for name in ["favorites_partial_upsert", "actor_favorites_save"] * 2:
        result = run(name)
    updated_df = result.filter("title = 'Driver'").select(
        "genres", "description", "details"
    )
    assert_rows_equal(updated_df, [(["b", "a", "a"], "later id", None)])
    rejected_updates_df = read_stored_table(spark, f"{target}/quarantine/updates")
    assert_rows_equal(rejected_updates_df.select("update_id"), [(12,), (13,), (14,)])
    rejected_videos_df = read_stored_table(spark, f"{target}/quarantine/videos")
    assert_rows_equal(
        rejected_videos_df.select("video_id"),
        [(make_uuid(2),), (make_uuid(4),), (make_uuid(9),)],
    )


def test_backfill_quarantines_invalid_entries(spark, run, data, target):
    run("telemetry_merge_backfill")
    assert_matches_sql(
        read_stored_table(spark, f"{target}/quarantine/entries"),
        "telemetry_rejects",
        data,
    )


def test_backfill_does_not_overwrite_newer_streamed_readings(spark, tmp_path, target):
    live_data_dir = write_tables(
        tmp_path / "live", device_log=[(9, START, make_payload("cell", 1, 1, 9.0))]
    )
    older_entries = [(n, START, make_payload("cell", n, 1, float(n))) for n in (1, 2)]
    plans.telemetry_ingest_stream(spark, live_data_dir, target=target)
    merged_df = plans.telemetry_merge_backfill(
        spark, write_tables(tmp_path / "old", device_log=older_entries), target=target
    )
    assert_rows_equal(
        merged_df.select("sample_time", "data_value"), [(1, 9.0), (2, 2.0)]
    )


@pytest.mark.parametrize(
    "name, text",
    [
        ("telemetry_decode_archive", make_payload("a", 1, 1, 1.0)),
        ("telemetry_rejects", ""),
    ],
)
def test_archive_and_quarantine_preserve_entries_from_previous_runs(
    spark, tmp_path, target, name, text
):
    for first_id in (1, 2):
        entries = [(entry_id, START, text) for entry_id in (first_id, first_id + 1)]
        result = getattr(plans, name)(
            spark,
            write_tables(tmp_path / str(first_id), device_log=entries),
            target=target,
        )
    assert_rows_equal(result.select("entry_id"), [(1,), (2,), (3,)])

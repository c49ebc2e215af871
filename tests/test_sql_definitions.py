"""Test that every job with a deterministic result matches its reference SQL definition."""

from __future__ import annotations

import pytest

from tests.awkward_tables import TABLES
from tests.support import assert_matches_sql, get_sample_data_dir, write_tables
from voltreel import plans
from voltreel.plans.definitions import has_sql

JOBS_WITH_SQL = [name for name in plans.__all__ if has_sql(name)]
JOBS_WITHOUT_SQL = [name for name in plans.__all__ if not has_sql(name)]
JOBS_WITH_JOINS = [
    "actor_separation",
    "catalog_shared_year_titles",
    "catalog_title_matches",
    "click_count_titles_stream",
    "costar_groups",
    "movies_listed_together",
    "orphan_playlist_entries",
    "orphan_ratings",
    "playlist_copy_repair",
    "playlist_enrich_write_back",
    "playlist_summary",
    "telemetry_outliers",
    "trending_videos_stream",
    "unknown_video_clicks_stream",
    "videos_by_release_date_pages",
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        "sample": get_sample_data_dir("sf0.01"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), **TABLES),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, folders, name, data):
    assert_matches_sql(getattr(plans, name)(spark, folders[data]), name, folders[data])


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_job_matches_sql_definition_without_broadcast_joins(
    spark, folders, at_scale, name
):
    assert_matches_sql(
        getattr(plans, name)(spark, folders["awkward"]), name, folders["awkward"]
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_has_same_schema_on_edge_case_and_empty_tables(
    spark, folders, name
):
    edge_case_df, empty_input_df = (
        getattr(plans, name)(spark, folders[data]) for data in ["awkward", "empty"]
    )
    assert edge_case_df.dtypes == empty_input_df.dtypes
    assert len(edge_case_df.collect()) >= len(empty_input_df.collect())

"""Test the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan, get_sample_data_dir
from voltreel import plans
from voltreel.session import scoped_settings
from voltreel.sources.tables import read_table
from voltreel.streaming.telemetry import filter_overheat_readings


@pytest.fixture
def plan_of(spark):
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with scoped_settings(spark, settings):
        yield lambda name: get_physical_plan(
            getattr(plans, name)(spark, get_sample_data_dir("sf0.001"))
        )


@pytest.mark.parametrize(
    "name, pushed, columns",
    [
        ("actor_count_by_added_date", "EqualTo(actor,", {"actor", "added_date"}),
        ("movie_title_lookup", "EqualTo(video_type,Movie)", {"title", "video_type"}),
        ("comedy_share", "In(release_date, [2013,2014])", {"release_date", "genres"}),
        (
            "approx_sensor_quantiles",
            "LessThan(data_value,Infinity)",
            {"data_type", "data_value"},
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, name, pushed, columns
):
    ((filters, schema),) = re.findall(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_of(name)
    )
    assert pushed in filters
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    "name", ["actor_latest_five", "latest_five_per_actor", "top_clicked_per_genre"]
)
def test_top_k_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("catalog_union", 0),
        ("actor_title_search", 0),
        ("device_latest_state", 1),
        ("actor_year_summary", 1),
        ("csv_field_count", 1),
        ("integrity_report", 3),
    ],
)
def test_hash_shuffle_count(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize(
    "name",
    ["telemetry_wide_forward_fill", "device_reporting_gaps", "approx_frequent_words"],
)
def test_branches_share_one_scan(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


def test_forward_fill_reuses_time_bucket_exchange(plan_of):
    fill_plan, _, branches = plan_of("telemetry_wide_forward_fill").partition("Union")
    assert "Exchange" not in fill_plan
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(device_id#\d+, _stretch#", branches
    )


@pytest.mark.parametrize(
    "name",
    ["telemetry_checksum_audit", "telemetry_overwrite_audit", "device_latest_state"],
)
def test_telemetry_is_decoded_and_aggregated_without_python_udfs_or_sorts(
    plan_of, name
):
    assert not re.search("Python|Pandas|Sort", plan_of(name))


def test_alarm_filters_do_not_decode_packets_again(spark):
    log = read_table(spark, get_sample_data_dir("sf0.001"), "device_log")
    plan = get_physical_plan(filter_overheat_readings(log, 45.0))
    assert "conv(" in plan
    assert not re.search(r"Filter .*conv\(", plan)

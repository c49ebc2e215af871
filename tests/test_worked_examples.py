"""Boundary and extreme-value tests, with expected results computed by hand or exact fractions."""

from __future__ import annotations

import math
import random
import struct
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.awkward_tables import START, START_SECONDS
from tests.support import (
    assert_rows_equal,
    make_df,
    make_packet,
    make_payload,
    write_tables,
)
from voltreel import plans
from voltreel.operators.means import decimal_terms, exact_means
from voltreel.plans.actors import FEATURED_ACTOR

NAN, INFINITY = math.nan, math.inf


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def one_decimal(values: list) -> str:
    mean = sum(map(Fraction, values)) / len(values)
    tenths = math.floor(abs(mean) * 10 + Fraction(1, 2))
    return f"{'-' * (mean < 0)}{tenths // 10}.{tenths % 10}"


def as_float(value: float) -> float:
    return struct.unpack("f", struct.pack("f", value))[0]


def make_cast_rows(*rows: tuple, actor: str = FEATURED_ACTOR) -> list:
    """Build ``videos_by_actor`` rows from (year, title, rating), with increasing added dates."""
    return [
        (actor, f"day {i:03}", f"v{i}", title, None, year, rating)
        for i, (year, title, rating) in enumerate(rows)
    ]


def make_readings(device_id: str, *rows: tuple) -> list:
    return [(device_id, time, data_type, value, 0) for time, data_type, value in rows]


def make_multi_sensor_readings(device_id: str, data_types: tuple, *rows: tuple) -> list:
    """Build readings from (time, *values) tuples with one value per data type."""
    return make_readings(
        device_id,
        *((time, *pair) for time, *values in rows for pair in zip(data_types, values)),
    )


def make_log_with_duplicates(*payloads: str) -> list:
    """Build a device log in which every entry appears twice."""
    return 2 * [(entry_id, START, payload) for entry_id, payload in enumerate(payloads)]


@pytest.mark.parametrize(
    "texts",
    [
        ["100000000", "3"],
        ["3.049999999999999999"],
        [f"{10**20}", "9", f"-{10**20}"],
        ["+3.1", " 003.00\t"],
        ["0.1", "-0." + "0" * 400 + "1"],
        ["-0.04"],
    ],
)
def test_catalogue_mean_is_exact(run, texts):
    ratings = [*texts, None, "", "3,5", "1e3"]
    videos = [
        {"video_id": str(n), "avg_rating": rating} for n, rating in enumerate(ratings)
    ]
    expected_mean = float(sum(map(Fraction, texts)) / len(texts))
    result = run(plans.catalog_average_rating, videos=videos)
    assert_rows_equal(
        result, [(len(texts), 3, expected_mean, one_decimal(texts))], tolerance=1e-15
    )


def test_arbitrary_precision_decimals_are_summed_exactly(spark):
    rng = random.Random(0)

    def generate_digits() -> str:
        return "".join(rng.choices("0459", k=rng.choice([1, 2, 17, 18, 19, 37, 400])))

    groups = [
        [f"{rng.choice('+-')}{generate_digits()}.{generate_digits()}" for _ in range(4)]
        for _ in range(100)
    ]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    means_df = exact_means(
        make_df(spark, rows, "n int, x string"), ["n"], decimal_terms(col("x"))
    )
    assert_rows_equal(
        means_df.select("n", "text"), list(enumerate(map(one_decimal, groups)))
    )


def test_actor_means_are_exact(run):
    rng = random.Random(1)
    ratings_by_year = [
        [1e30, 9, -1e30],
        [0.5, -1e-30],
        [3.4e38, 3.4e38],
        [-1e-45, 0],
        [0.25],
        [-0.0],
        [7],
    ]
    for _ in range(100):
        ratings_by_year.append(
            [rng.uniform(-1, 1) * 2.0 ** rng.randint(-140, 120) for _ in range(3)]
        )
    rows = [
        (year, "", rating)
        for year, ratings in enumerate(ratings_by_year)
        for rating in ratings
    ]
    rows += [(0, "", NAN), (0, "", INFINITY), (0, "", None), (-1, "", NAN)]
    result = run(
        plans.actor_average_rating_by_year, videos_by_actor=make_cast_rows(*rows)
    )
    expected_means = [
        one_decimal(list(map(as_float, ratings))) for ratings in ratings_by_year
    ]
    assert expected_means[:2] + expected_means[3:7] == [
        "3.0",
        "0.2",
        "-0.0",
        "0.3",
        "0.0",
        "7.0",
    ]
    assert_rows_equal(
        result,
        list(
            zip(range(len(ratings_by_year)), map(len, ratings_by_year), expected_means)
        ),
    )


def test_best_title_by_year(run):
    rows = [
        (1, "b", 9.0),
        (1, None, 9.0),
        (1, "B", 9.0),
        (1, "nan", NAN),
        (2, "zero", 0.0),
    ]
    rows += [(None, "endless", INFINITY), (3, "unrated", None), (4, "nan", NAN)]
    result = run(plans.actor_best_title_by_year, videos_by_actor=make_cast_rows(*rows))
    assert_rows_equal(
        result, [(1, "B", 9.0), (2, "", 0.0), (None, "endless", INFINITY), (4, "", 0.0)]
    )


def test_title_search_and_latest_five(run):
    titles = ["UPRIVER", "Rivet", None, "river", "e", "f"]
    rows = make_cast_rows(*((2000, title, 1.0) for title in titles))
    rows += make_cast_rows((2000, "river", 1.0), actor=FEATURED_ACTOR.upper())
    expected_labels = [
        ("UPRIVER (day 000) [No description]",),
        ("river (day 003) [No description]",),
    ]
    assert_rows_equal(
        run(plans.actor_title_search, videos_by_actor=rows), expected_labels
    )
    latest_df = run(plans.actor_latest_five, videos_by_actor=rows).drop("added_date")
    assert_rows_equal(
        latest_df, [(1, "f"), (2, "e"), (3, "river"), (4, None), (5, "Rivet")]
    )


def test_comedy_share(run):
    rows = [("2014", ["Comedy", "Comedy"]), ("2014", ["Dark Comedy", "comedy", None])]
    rows += [("2014", None), (" 2013", ["Comedy"]), ("2013-01-01", ["Comedy"])]
    videos = [
        {
            "video_id": str(n),
            "release_year": 2013,
            "release_date": date,
            "genres": genres,
        }
        for n, (date, genres) in enumerate(rows)
    ]
    assert_rows_equal(
        run(plans.comedy_share, videos=videos),
        [(2013, 0, 0, None), (2014, 3, 1, 100 / 3)],
    )


def test_daily_energy_at_midnight_and_at_max_gap(run):
    rows = make_multi_sensor_readings(
        "a", (2, 3), (86_300, 10.0, 3.6), (86_400, 5.0, NAN), (86_600, 10.0, -7.2)
    )
    rows += make_multi_sensor_readings(
        "a", (2, 3), (86_650, 1.0, 1.0), (86_951, 1.0, 1.0)
    )
    result = run(plans.device_daily_energy, device_readings=rows)
    assert_rows_equal(
        result, [("a", 0, 1, 3.0, 0.0), ("a", 86_400, 3, 0.0, 1.0)], tolerance=1e-6
    )


def test_capacity_across_time_buckets_and_at_min_charge_delta(run):
    boundary, data_types = 2**18, (3, 5)
    rows = make_multi_sensor_readings(
        "a",
        data_types,
        (boundary - 1, 12, 88),
        (boundary + 100, 1, 100.5),
        (boundary + 299, -24, 100),
    )
    rows += make_multi_sensor_readings(
        "a",
        data_types,
        (boundary + 449, 0, 92),
        (boundary + 450, 5, 0),
        (boundary + 751, 1, 50),
    )
    rows += make_multi_sensor_readings(
        "b", data_types, (-300, 12, 0), (0, 1, 10)
    ) + make_multi_sensor_readings("c", data_types, (0, 1, 1))
    rows += make_multi_sensor_readings(
        "d", data_types, (2**63 - 2, 3600, 30), (2**63 - 1, 1, 10), (-(2**63), 1, 1)
    )
    result = run(plans.battery_capacity_estimate, device_readings=rows)
    assert_rows_equal(
        result,
        [
            ("a", 3, 2.0, 20.0, 10.0),
            ("b", 1, 1.0, 10.0, 10.0),
            ("d", 1, 1.0, -20.0, None),
        ],
    )


def test_outliers_exceed_four_standard_deviations(run):
    def make_readings_with_spike(device_id, baseline_count, value):
        return make_readings(
            device_id,
            (-1, 1, value),
            *((time, 1, 0.0) for time in range(baseline_count)),
        )

    rows = make_readings_with_spike("within", 15, 16.0) + make_readings_with_spike(
        "beyond", 17, -(2.0**100)
    )
    rows += make_readings_with_spike("flat", 40, INFINITY)
    result = run(plans.telemetry_outliers, device_readings=rows)
    assert_rows_equal(result, [("beyond", -1, 1, -(2.0**100), -math.sqrt(17))])


def test_charge_sessions(run):
    rows = make_multi_sensor_readings(
        "a", (3,), (0, 1), (300, 3), (601, 5), (602, NAN), (603, -0.0), (604, -2)
    )
    expected = [("a", 0, 300, "charging", 2, 2.0), ("a", 601, 601, "charging", 1, 5.0)]
    expected += [
        ("a", 603, 603, "resting", 1, 0.0),
        ("a", 604, 604, "discharging", 1, -2.0),
    ]
    assert_rows_equal(
        run(plans.battery_charge_sessions, device_readings=rows), expected
    )


def test_checksum_and_overwrite_audits(run):
    # The second packet's checksum is corrupted on purpose.
    bad_checksum = int(make_packet(1, -0.0)[-2:], 16) ^ 1
    entries = make_log_with_duplicates(
        make_payload("a", 5, 1, 0.0),
        f"a, 5, {make_packet(1, -0.0, bad_checksum)}",
        make_payload("a", 5, 1, 2.0),
        *2 * [make_payload("b", 5, 1, NAN)],
    )
    assert_rows_equal(
        run(plans.telemetry_checksum_audit, device_log=entries),
        [("a", 3, 1), ("b", 2, 0)],
    )
    overwrites_df = run(plans.telemetry_overwrite_audit, device_log=entries)
    assert_rows_equal(overwrites_df, [("a", 5, 1, 3, 3, 0.0, 2.0)])


def test_id_cleanup_audit(run):
    entries = make_log_with_duplicates(
        *(
            make_payload(device_id, 1, 1, 1.0)
            for device_id in ["unit", "nit", "hub", "Unit", "uu"]
        )
    )
    expected = [("unit", "nit", 1, True, True), ("nit", "nit", 1, False, True)]
    expected += [("hub", "hb", 1, True, False), ("Unit", "Unit", 1, False, False)]
    assert_rows_equal(run(plans.device_id_cleanup_audit, device_log=entries), expected)


def test_clock_audit_and_fleet_state_at_timestamp_boundaries(run):
    sample_times = [946_684_799, 946_684_800, START_SECONDS + 60, START_SECONDS + 61]
    entries = make_log_with_duplicates(
        *(make_payload("a", time, 1, float(i)) for i, time in enumerate(sample_times))
    )
    assert_rows_equal(
        run(plans.device_clock_audit, device_log=entries), [("a", 1, 1, START)]
    )
    state_df = run(plans.fleet_state_stream, device_log=entries).drop("data_crc")
    assert_rows_equal(state_df, [("a", 1, START_SECONDS + 60, 2.0)])


def test_compaction_report(run):
    existing_readings = make_readings(
        "a", (-1, 1, 1.0), (0, 1, 1.0), (86_399, 1, 1.0), (2**40, 1, 1.0)
    )
    entries = make_log_with_duplicates(
        *(make_payload("a", time, 1, 2.0) for time in [0, 0, 5, 2**31 - 1]), "junk"
    )
    result = run(
        plans.telemetry_table_compaction,
        device_readings=existing_readings,
        device_log=entries,
    )
    expected = [
        (-86_400, 1, 0, 1, False),
        (0, 2, 3, 3, True),
        (2_147_472_000, 0, 1, 1, True),
    ]
    assert_rows_equal(result, [*expected, (2**40 // 86_400 * 86_400, 1, 0, 1, False)])


def test_retention_at_cutoff(run):
    cutoff = 1_696_291_200
    rows = make_readings("a", (cutoff - 1, 1, 1.0), (cutoff, 1, None), (2**62, 1, 1.0))
    result = run(
        plans.telemetry_retention,
        device_readings=rows + make_readings("b", (-5, 1, NAN)),
    )
    assert_rows_equal(result, [("a", 2, 1, cutoff), ("b", 0, 1, None)])


def test_title_matching_date_pagination_and_key_skew(run):
    titles = [
        ("Once", 2000),
        ("Twice", 2000),
        ("Twice", 2000),
        ("", 2000),
        ("Once", None),
    ]
    videos = [
        {"video_id": f"v{n:02}", "title": title, "release_year": year}
        for n, (title, year) in enumerate(titles + 46 * [(None, None)])
    ]
    movies = [(f"m{n}", *titles[n], None, None) for n in (0, 1, 3, 4)]
    matches_df = run(plans.catalog_title_matches, videos=videos, movies=movies)
    expected_matches = [
        ("m0", 1, "v00"),
        ("m1", 2, None),
        ("m3", 0, None),
        ("m4", 0, None),
    ]
    assert_rows_equal(matches_df.drop("title", "release_year"), expected_matches)
    expected_pages = [
        (None, 1, 50, [f"v{n:02}" for n in range(50)]),
        (None, 2, 1, ["v50"]),
    ]
    assert_rows_equal(
        run(plans.videos_by_release_date_pages, videos=videos), expected_pages
    )
    skew_df = run(plans.key_skew_report, videos=videos).filter("row_count > 0")
    assert_rows_equal(skew_df, [("videos", "release_date", 51, 1, 51, 100.0)])

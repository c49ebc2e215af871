"""Validate sketches against exact counts and models against held-out data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from tests.awkward_tables import START, TABLES
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    make_df,
    get_sample_data_dir,
    write_tables,
)
from voltreel import plans
from voltreel.models.factorization import RatingModel, fit_ratings, model_key
from voltreel.models.recommendation import recommend
from voltreel.plans.telemetry.estimates import TRAINING_END


@pytest.fixture(params=["sample", "awkward"])
def data(request, tmp_path):
    return (
        get_sample_data_dir("sf0.1")
        if request.param == "sample"
        else write_tables(tmp_path, **TABLES)
    )


def assert_estimates(result_df, exact_rows):
    """Assert that the first two columns match exactly and the rest to within 5% or +/-2."""
    estimates = {row[:2]: row[2:] for row in result_df.collect()}
    assert estimates.keys() == {row[:2] for row in exact_rows}
    for row in exact_rows:
        assert estimates[row[:2]] == pytest.approx(row[2:], rel=0.05, abs=2)


def test_active_devices(spark, data):
    exact_sql = """
        WITH days AS (
            SELECT sample_time - (sample_time % 86400 + 86400) % 86400 AS day, device_id,
                count(*) AS n
            FROM device_readings GROUP BY ALL
        )
        SELECT day, sum(n), count(*), (
            SELECT count(DISTINCT device_id) FROM days AS week
            WHERE week.day BETWEEN days.day - 6 * 86400 AND days.day
        )
        FROM days GROUP BY day
    """
    assert_estimates(
        plans.approx_daily_active_devices(spark, data),
        connect_duckdb(data).sql(exact_sql).fetchall(),
    )


def test_raters_by_genre(spark, data):
    exact_sql = """
        SELECT genre, count(*), count(DISTINCT user_id)
        FROM (SELECT video_id, unnest(list_distinct(genres)) AS genre FROM videos)
        JOIN ratings_by_video USING (video_id) GROUP BY genre
    """
    assert_estimates(
        plans.approx_raters_by_genre(spark, data),
        connect_duckdb(data).sql(exact_sql).fetchall(),
    )


def test_quantiles_are_observed_values_within_rank_error_bound(spark, data):
    exact_sql = """
        SELECT data_type, list(data_value ORDER BY data_value)
        FROM device_readings WHERE isfinite(data_value) GROUP BY data_type
    """
    values_by_type = dict(connect_duckdb(data).sql(exact_sql).fetchall())
    rows = plans.approx_sensor_quantiles(spark, data).collect()
    assert {row[:2] for row in rows} == {
        (key, len(values)) for key, values in values_by_type.items()
    }
    for data_type, count, *estimates in rows:
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            ranks = np.flatnonzero(np.array(values_by_type[data_type]) == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.002 * count + 1


def assert_frequent_words(spark, data_dir):
    lines = (
        connect_duckdb(data_dir)
        .sql("SELECT line FROM text_feed WHERE line IS NOT NULL")
        .fetchall()
    )
    counts = Counter(word for (line,) in lines for word in line.split(" ") if word)
    total = counts.total()
    rows = plans.approx_frequent_words(spark, data_dir).collect()
    estimates = dict(rows)
    assert len(estimates) == len(rows)
    assert estimates.keys() >= {
        word for word, count in counts.items() if 200 * count >= total
    }
    for word, estimate in estimates.items():
        assert 250 * counts[word] >= total
        assert 1000 * abs(estimate - counts[word]) <= total


def test_frequent_words(spark, data):
    assert_frequent_words(spark, data)


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark, tmp_path):
    # Of 400,000 words, two are just frequent enough and one is just too rare to be reported.
    rare_words = [f"w{i}" for i in range(394_401)]
    words = ["early"] * 2000 + rare_words + ["late"] * 2000 + ["nearly"] * 1599
    lines = [
        (START, " ".join(words[offset : offset + 100]))
        for offset in range(0, len(words), 100)
    ]
    assert_frequent_words(spark, write_tables(tmp_path, text_feed=lines))


def test_smoke_check_returns_exact_totals_and_existing_key(spark, data):
    ((count, total, *key),) = plans.ratings_count_first_sum(spark, data).collect()
    rows = (
        connect_duckdb(data)
        .sql("SELECT video_id, user_id, rating FROM ratings_by_video")
        .fetchall()
    )
    assert (count, total) == (len(rows), sum(rating or 0 for *_, rating in rows))
    assert tuple(key) in {row[:2] for row in rows}


def test_smoke_check_handles_empty_table(spark, tmp_path):
    assert_rows_equal(
        plans.ratings_count_first_sum(spark, write_tables(tmp_path)),
        [(0, 0, None, None)],
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_soc_model_outperforms_constant_baseline(spark, scale):
    held_out_sql = f"""
        SELECT device_id, sample_time, max(data_value) FILTER (data_type = 5)
        FROM device_readings
        WHERE data_type BETWEEN 2 AND 5 AND isfinite(data_value) AND sample_time >= {TRAINING_END}
        GROUP BY ALL HAVING count(*) = 4
    """
    rows = plans.soc_estimation(spark, get_sample_data_dir(scale)).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        connect_duckdb(get_sample_data_dir(scale)).sql(held_out_sql).fetchall(),
    )
    measured, estimated = np.array([row[2:] for row in rows]).T
    baseline_mae = np.abs(measured - np.median(measured)).mean()
    assert np.abs(measured - estimated).mean() < 0.25 * baseline_mae


def make_battery_readings(samples):
    return [
        ("cell", time, data_type, float(value), 0)
        for time, *values in samples
        for data_type, value in enumerate(values, 2)
    ]


def test_soc_model_is_robust_to_outliers_and_avoids_target_leakage(spark, tmp_path):
    training = [(time, 11 + time / 64, time % 3, 20, time / 2) for time in range(128)]
    outliers = [(200, 3e38, 0, 20, 5), (201, 12, 0, 20, -3e38)]
    held_out = [
        (TRAINING_END, 12, 1, 20, 9999),
        (TRAINING_END + 1, 3e38, -3e38, 3e38, 0),
    ]
    data_dir = write_tables(
        tmp_path, device_readings=make_battery_readings(training + outliers + held_out)
    )
    typical_estimate, outlier_estimate = (
        row.estimated_soc
        for row in sorted(plans.soc_estimation(spark, data_dir).collect())
    )
    assert typical_estimate == pytest.approx(32)
    assert 0 <= outlier_estimate < 200


@pytest.mark.parametrize(
    "training, estimates", [([], []), ([(0, 12, 1, 20, 40)], [(40.0,)])]
)
def test_soc_model_handles_zero_or_one_training_sample(
    spark, tmp_path, training, estimates
):
    readings = make_battery_readings([*training, (TRAINING_END, 13, 2, 21, 70)])
    result_df = plans.soc_estimation(
        spark, write_tables(tmp_path, device_readings=readings)
    )
    assert_rows_equal(result_df.select("estimated_soc"), estimates)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_device_clusters_explain_most_of_the_variance(spark, scale):
    means_sql = """
        SELECT device_id, avg(data_value) FILTER (data_type = 1),
            avg(data_value) FILTER (data_type = 4), avg(data_value) FILTER (data_type = 5)
        FROM device_readings WHERE data_type IN (1, 4, 5) AND isfinite(data_value)
        GROUP BY ALL HAVING count(DISTINCT data_type) = 3
    """
    rows = plans.device_profile_clusters(spark, get_sample_data_dir(scale)).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        connect_duckdb(get_sample_data_dir(scale)).sql(means_sql).fetchall(),
    )
    points, labels = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = [points[labels == label] for label in set(labels)]
    assert set(labels) <= {0, 1, 2, 3}
    assert (
        sum(((c - c.mean(axis=0)) ** 2).sum() for c in clusters)
        <= 0.3 * (points**2).sum()
    )


@pytest.mark.parametrize("levels", [[7], [7, 7], [7, 7, 9]])
def test_identical_devices_share_a_cluster(spark, tmp_path, levels):
    readings = [
        (f"device{i}", 0, data_type, float(level if data_type == 1 else 0.1), 0)
        for i, level in enumerate(levels)
        for data_type in (1, 4, 5)
    ]
    result_df = plans.device_profile_clusters(
        spark, write_tables(tmp_path, device_readings=readings)
    )
    assignments = result_df.select("mean_voltage_a", "cluster_id").collect()
    assert len(assignments) == len(levels)
    assert (
        len(set(assignments))
        == len({cluster for _, cluster in assignments})
        == len(set(levels))
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_rating_model_outperforms_constant_baseline(spark, scale):
    held_out_sql = """
        SELECT video_id, user_id, rating FROM ratings_by_video
        WHERE rating BETWEEN 1 AND 5 AND rated_at >= '2023-11-01'
    """
    rows = plans.rating_prediction(spark, get_sample_data_dir(scale)).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        connect_duckdb(get_sample_data_dir(scale)).sql(held_out_sql).fetchall(),
    )
    actual, predicted = np.array([row[2:] for row in rows]).T
    assert 1 <= predicted.min() and predicted.max() <= 5
    assert np.sqrt(np.mean((actual - predicted) ** 2)) < 0.75 * actual.std()


def test_rating_model_trains_only_on_valid_ratings_before_cutoff(
    spark, tmp_path, at_scale
):
    before_cutoff = datetime(2023, 10, 31, 23, 59, 59)
    cutoff = datetime(2023, 11, 1)
    history = [
        ("a", "x", 2, before_cutoff),
        ("b", "y", 5, before_cutoff),
        ("c", "z", 9, before_cutoff),
        ("c", "y", 1, None),
    ]
    held_out = [("c", "new", 1, cutoff), ("new", "z", 5, cutoff)]
    full_data_dir = write_tables(tmp_path / "all", ratings_by_video=history + held_out)
    result_df = plans.rating_prediction(spark, full_data_dir)
    assert_rows_equal(result_df, [("c", "new", 1, 3.5), ("new", "z", 5, 3.5)])
    held_out_dir = write_tables(tmp_path / "late", ratings_by_video=held_out)
    assert plans.rating_prediction(spark, held_out_dir).isEmpty()


def make_polarised_ratings():
    """Return a 50/50 train/test split of ratings: 5 if user and video parity match, else 1."""
    rng = random.Random(6)
    ratings = [
        (f"video{video}", f"user{user}", 5 if (user + video) % 2 == 0 else 1)
        for user in range(60)
        for video in range(60)
    ]
    rng.shuffle(ratings)
    return ratings[::2], ratings[1::2]


def test_latent_factors_outperform_bias_only_model_on_held_out_ratings(spark, at_scale):
    training_df, held_out_df = (
        make_df(spark, rows, "video_id string, user_id string, rating int")
        for rows in make_polarised_ratings()
    )
    prediction_dfs = [
        fit_ratings(training_df, rank, sweeps=4).predict(held_out_df) for rank in (0, 2)
    ]
    errors = [
        df.selectExpr("avg(abs(prediction - rating))").first()[0]
        for df in prediction_dfs
    ]
    assert errors[0] > 1.8 and errors[1] < 0.3


def test_recommendations_match_user_preferences(spark, tmp_path):
    training, held_out = make_polarised_ratings()
    videos = [{"video_id": f"video{i}"} for i in range(60)]
    result_df = plans.video_recommendations(
        spark, write_tables(tmp_path, ratings_by_video=training, videos=videos)
    )
    relevant_pairs = {(video, user) for video, user, rating in held_out if rating == 5}
    recommended_pairs = {(row.video_id, row.user_id) for row in result_df.collect()}
    assert len(recommended_pairs) == 60 * 5 and recommended_pairs <= relevant_pairs


def test_recommendations_fall_back_to_lower_ranked_unrated_videos(spark, at_scale):
    rng = random.Random(7)
    ranking = [f"video{i:03}" for i in range(300)]
    rated_by_user = {
        "all": ranking,
        "all but two": ranking[:100] + ranking[101:299],
        "the best": ranking[:250],
        "scattered": rng.sample(ranking, 270),
        "unlisted only": ["elsewhere"],
    }
    biases = [(video, [1 - i // 3 / 50]) for i, video in enumerate(ranking)]
    videos_df = make_df(spark, biases, "video_id string, terms array<double>")
    empty_users_df = make_df(spark, [], "user bigint, terms array<double>")
    model = RatingModel(
        3.0, 0, empty_users_df, videos_df.select(model_key("video"), "terms")
    )
    rated_pairs = [
        (user, video) for user, rated in rated_by_user.items() for video in rated
    ]
    rated_df = make_df(spark, rated_pairs, "user_id string, video_id string")
    result_df = recommend(model, rated_df, videos_df.select("video_id"), 5)
    expected = [
        (user, rank, video)
        for user, rated in rated_by_user.items()
        for rank, video in enumerate(
            [video for video in ranking if video not in rated][:5], 1
        )
    ]
    assert_rows_equal(result_df.select("user_id", "place", "video_id"), expected)


def test_every_user_gets_five_unrated_catalogue_videos_ranked_by_score(spark, data):
    rated_pairs = set(
        connect_duckdb(data)
        .sql("SELECT user_id, video_id FROM ratings_by_video")
        .fetchall()
    )
    titles = dict(
        connect_duckdb(data).sql("SELECT video_id, title FROM videos").fetchall()
    )
    recommendations_by_user = defaultdict(list)
    for row in sorted(plans.video_recommendations(spark, data).collect()):
        assert (row.user_id, row.video_id) not in rated_pairs and titles[
            row.video_id
        ] == row.title
        recommendations_by_user[row.user_id].append(row)

    assert recommendations_by_user.keys() == {user for user, _ in rated_pairs}
    for rows in recommendations_by_user.values():
        _, ranks, videos, _, predictions = zip(*rows)
        assert ranks == (1, 2, 3, 4, 5) and len(set(videos)) == 5
        assert list(predictions) == sorted(predictions, reverse=True)


@pytest.mark.parametrize("task_rows", [300, 1_000_000])
def test_recommendations_match_brute_force_for_random_factors(
    spark, at_scale, task_rows
):
    rng = np.random.default_rng(9)
    user_factors = rng.normal(0, 1, (300, 4))
    video_factors = rng.normal(0, 0.4, (500, 4))
    user_factors[:5], video_factors[::7] = 0, 0
    rating_probability = rng.choice([0.01, 0.1, 0.99], (300, 1), p=[0.8, 0.15, 0.05])
    is_rated = rng.random((300, 500)) < rating_probability
    is_rated[:, 0] = True

    def make_factors_df(entity, factors):
        rows = [(f"{i:03}", vector) for i, vector in enumerate(factors.tolist())]
        return make_df(spark, rows, f"{entity}_id string, terms array<double>")

    catalogue_df = make_factors_df("video", video_factors)
    factor_dfs = [
        make_factors_df("user", user_factors).select(model_key("user"), "terms")
    ]
    factor_dfs += [
        catalogue_df.filter("terms[0] != 0").select(model_key("video"), "terms")
    ]
    rated_pairs = [
        (f"{user:03}", f"{video:03}") for user, video in np.argwhere(is_rated)
    ]
    rated_df = make_df(spark, rated_pairs, "user_id string, video_id string")
    result_df = recommend(
        RatingModel(3.0, 3, *factor_dfs),
        rated_df,
        catalogue_df.drop("terms"),
        5,
        task_rows,
    )

    scores = (
        3.0
        + user_factors[:, :1]
        + video_factors[:, 0]
        + user_factors[:, 1:] @ video_factors[:, 1:].T
    )
    expected = [
        (f"{user:03}", rank, float(scores[user, video]), f"{video:03}")
        for user, ranking in enumerate(np.argsort(-scores, axis=1, kind="stable"))
        for rank, video in enumerate(ranking[~is_rated[user, ranking]][:5], 1)
    ]
    assert_rows_equal(result_df, expected)


def test_videos_with_few_ratings_are_rarely_recommended(spark):
    data_dir = get_sample_data_dir("sf0.1")
    valid_ratings = connect_duckdb(data_dir).sql(
        "SELECT video_id FROM ratings_by_video WHERE rating BETWEEN 1 AND 5"
    )
    rating_counts = dict(valid_ratings.aggregate("video_id, count(*)").fetchall())
    rows = plans.video_recommendations(spark, data_dir).collect()
    affected_users = {
        row.user_id for row in rows if rating_counts.get(row.video_id, 0) <= 2
    }
    assert len(affected_users) < 0.01 * len(rows) / 5


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_temperature_forecast_outperforms_device_mean_baseline(spark, scale):
    hourly_sql = """
        WITH warmth AS (FROM device_readings WHERE data_type = 4 AND isfinite(data_value))
        SELECT device_id, sample_time // 3600 * 3600, avg(data_value), usual
        FROM warmth JOIN (
            SELECT device_id, avg(data_value) AS usual FROM warmth
            WHERE sample_time < 1701388800 GROUP BY 1
        ) USING (device_id)
        WHERE sample_time >= 1701388800 GROUP BY ALL
    """
    expected = connect_duckdb(get_sample_data_dir(scale)).sql(hourly_sql).fetchall()
    rows = plans.device_temperature_forecast(
        spark, get_sample_data_dir(scale)
    ).collect()
    assert_rows_equal([row[:3] for row in rows], [row[:3] for row in expected])
    model_error, baseline_error = (
        sum(abs(row[2] - row[3]) for row in forecasts) for forecasts in (rows, expected)
    )
    assert model_error < 0.5 * baseline_error


def test_forecast_learns_fleet_wide_daily_seasonality_without_leakage(spark, tmp_path):
    def make_reading(device, time, mean_temperature):
        return (
            device,
            time,
            4,
            mean_temperature + 3 * float(np.sin(time * 2 * np.pi / 86_400)),
            0,
        )

    cutoff = 1_701_388_800
    rows = [make_reading("all day", time, 20) for time in range(0, 86_400, 60)]
    rows += [
        make_reading("once", 64_800, 25),
        ("once", cutoff, 4, 900.0, 0),
        ("new", cutoff, 4, 1.0, 0),
    ]
    result_df = plans.device_temperature_forecast(
        spark, write_tables(tmp_path, device_readings=rows)
    )
    assert_rows_equal(
        result_df,
        [("once", cutoff, 900.0, make_reading("once", 1_800, 25)[3])],
        tolerance=1e-3,
    )

"""Test join, keyed and time series operators against plain Python reference results."""

from __future__ import annotations

import random
from itertools import groupby, pairwise, permutations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support import assert_rows_equal, make_df, get_physical_plan
from voltreel.operators.joins import (
    distinct_pairs,
    find_hot_keys,
    lookup_join,
    find_orphans,
    prepare_lookup_join,
)
from voltreel.operators.keyed import latest_per_key, rank_per_key, upsert
from voltreel.operators.series import (
    TIME_BUCKET_BITS,
    forward_fill,
    find_gaps,
    find_state_runs,
)
from voltreel.session import scoped_settings
from voltreel.storage.scratch import materialize


@pytest.fixture(params=["broadcast", "salted"])
def either_way(request):
    if request.param == "salted":
        request.getfixturevalue("at_scale")
    return request.param


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_dict_lookup(spark, either_way, how, nulls_match):
    facts = list(
        zip(["hot"] * 20 + [None] * 5 + ["lost"] * 5 + ["cold", "stray"], range(99))
    )
    names = {"hot": "H", "cold": "C", "unused": "U", None: "N"}
    joined = lookup_join(
        make_df(spark, facts, "key string, row int"),
        materialize(make_df(spark, names.items(), "key string, name string")),
        ["key"],
        how,
        nulls_match=nulls_match,
    )
    enriched = [
        (key, row, names.get(key) if key or nulls_match else None) for key, row in facts
    ]
    expected = {
        "inner": [row for row in enriched if row[2]],
        "left": enriched,
        "semi": [row[:2] for row in enriched if row[2]],
        "anti": [row[:2] for row in enriched if not row[2]],
    }
    assert_rows_equal(joined, expected[how])
    assert ("Broadcast" in get_physical_plan(joined)) == (either_way == "broadcast")


@pytest.mark.parametrize("repeated", [False, True])
def test_lookup_join_distributes_hot_key_across_partitions(spark, repeated):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    facts = spark.range(60_000).withColumn("key", key)
    dimension = spark.range(60_000).toDF("key")
    with scoped_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": 1000,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        if repeated:
            joined = prepare_lookup_join(facts, ["key"])(dimension)
        else:
            joined = lookup_join(facts, dimension, ["key"])
        sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 60_000
    assert max(sizes) < 60_000 / 5


def test_salt_count_is_proportional_to_key_frequency(spark, at_scale):
    key = (
        when(col("id") < 3200, -1).when(col("id") < 4000, -2).otherwise(col("id") % 500)
    )
    assert list(
        find_hot_keys(spark.range(12_800).withColumn("key", key), ["key"]).values()
    ) == [32, 8]


def test_hot_keys_match_across_integer_widths(spark, at_scale):
    facts = spark.range(50).withColumn("key", lit(7).cast("int"))
    assert lookup_join(facts, spark.range(10).toDF("key"), ["key"]).count() == 50


def test_find_orphans_preserves_columns_and_duplicates(spark, either_way):
    children = make_df(
        spark, [(1, "a"), (2, "b"), (2, "b"), (3, None)], "row int, key string"
    )
    parents = make_df(spark, [("a",), ("a",)], "key string")
    assert_rows_equal(
        find_orphans(children, parents, "key"), [(2, "b"), (2, "b"), (3, None)]
    )
    parents_with_null = parents.union(make_df(spark, [(None,)], "key string"))
    assert_rows_equal(
        find_orphans(children, parents_with_null, "key"), [(2, "b"), (2, "b")]
    )


def test_distinct_pairs_uses_equi_join(spark):
    values = [*range(40), 1, None]
    pairs = distinct_pairs(make_df(spark, zip(values), "number int"), "a", "b")
    assert_rows_equal(pairs, list(permutations(range(40), 2)))
    assert "HashJoin" in get_physical_plan(pairs)


def test_latest_per_key_preserves_nulls(spark):
    rows = [
        ("a", 1, "old", 1.0),
        ("a", 2, None, None),
        ("a", 2, None, None),
        (None, 0, "x", 2.0),
    ]
    latest = latest_per_key(
        make_df(spark, rows, "key string, n int, x string, y float"), ["key"], "n"
    )
    assert_rows_equal(latest, rows[2:])


def test_ranks_are_consecutive_across_partitions(spark, either_way):
    rows = [
        (key, value)
        for key, size in [("hot", 500), ("one", 1), (None, 90)]
        for value in range(size)
    ]
    shuffled = make_df(
        spark, random.Random(3).sample(rows, len(rows)), "key string, value int"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        ranked = rank_per_key(shuffled, ["key"], ["value"])
    assert_rows_equal(ranked, [(key, value, value + 1) for key, value in rows])


def test_upsert_distinguishes_explicit_null_from_unset_column(spark):
    existing = make_df(
        spark,
        [(n, "x", "y", "z") for n in (1, 2, 3)],
        "id int, x string, y string, z string",
    )
    changes = make_df(
        spark,
        [(1, None, None, True), (2, "new", "ignored", False), (4, "new", "new", True)],
        "id int, x string, y string, sets_y boolean",
    )
    assert_rows_equal(
        upsert(existing, changes, ["id"], {"y": "sets_y"}),
        [
            (1, None, None, "z"),
            (2, "new", "y", "z"),
            (3, "x", "y", "z"),
            (4, "new", "new", None),
        ],
    )


@pytest.fixture
def time_lines():
    rng = random.Random(4)
    rows = []
    for key in "abc":
        time = -(2**TIME_BUCKET_BITS) - 900
        for _ in range(400):
            to_boundary = -time % 2**TIME_BUCKET_BITS
            time += rng.choice(
                [1, 299, 300, 301] * 5
                + [max(to_boundary - 150, 1), 3 * 2**TIME_BUCKET_BITS]
            )
            dense_value, sparse_value = (
                time if rng.random() < probability else None
                for probability in (0.5, 0.02)
            )
            rows.append((key, time, dense_value, sparse_value))
    return rows + [("single", 0, None, None)]


@pytest.mark.parametrize("longer_than", [0, 255, 300, 600_000])
def test_find_gaps_matches_sequential_scan(spark, time_lines, longer_than):
    df = make_df(spark, time_lines * 2, "key string, time bigint, x bigint, y bigint")
    expected = [
        (previous[0], previous[1], current[1], current[1] - previous[1])
        for previous, current in pairwise(time_lines)
        if previous[0] == current[0] and current[1] - previous[1] > longer_than
    ]
    assert expected
    assert_rows_equal(find_gaps(df, "key", "time", longer_than), expected)


def test_forward_fill_propagates_values_across_time_buckets(spark, time_lines):
    expected = []
    for key, series in groupby(time_lines, lambda row: row[0]):
        last_values = [None, None]
        for _, time, *values in series:
            last_values = [
                old if new is None else new for old, new in zip(last_values, values)
            ]
            expected.append((key, time, *last_values))
    df = make_df(spark, time_lines[::-1], "key string, time bigint, x bigint, y bigint")
    assert_rows_equal(forward_fill(df, "key", "time", ["x", "y"]), expected)


@pytest.mark.parametrize("task_bytes", ["300b", "1m"])
def test_forward_fill_handles_nulls_duplicates_and_empty_input(spark, task_bytes):
    keys = [None, "", *"abcdefgh"]
    later = 5 * 2**TIME_BUCKET_BITS
    input_rows = [
        (-(2**63), 1),
        (None, 7),
        (0, None),
        (later, 2),
        (later, 2),
        (2**63 - 1, None),
    ]
    filled_rows = [(-(2**63), 1), (0, 1), (later, 2), (later, 2), (2**63 - 1, 2)]
    schema = "key string, time bigint, x bigint"
    df = make_df(spark, [(key, *row) for key in keys for row in input_rows], schema)
    coalesce_settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": task_bytes
    }
    with scoped_settings(spark, coalesce_settings):
        expected = [(key, *row) for key in keys for row in filled_rows]
        assert_rows_equal(forward_fill(df, "key", "time", ["x"]), expected)
        assert_rows_equal(
            forward_fill(make_df(spark, [], schema), "key", "time", ["x"]), []
        )


@pytest.mark.parametrize("longest_pause", [0, 300, 1_000_000])
def test_find_state_runs_matches_sequential_scan(spark, time_lines, longest_pause):
    points = [
        (key, time, sparse_value is None, 1)
        for key, time, _, sparse_value in time_lines
    ]
    points += [
        ("steady", time, True, 1) for time in range(-300, 3 * 2**TIME_BUCKET_BITS, 300)
    ]
    points += [
        ("flicker", 2**TIME_BUCKET_BITS + step, step % 3 == 1, 1)
        for step in range(-6, 7)
    ]
    expected = []
    for key, time, state, _ in points:
        run = expected[-1] if expected else []
        if run[:2] == [key, state] and time - run[3] <= longest_pause:
            run[3:] = [time, run[4] + 1]
        else:
            expected.append([key, state, time, time, 1])
    df = make_df(
        spark, points[::-1], "key string, time bigint, state boolean, points int"
    )
    assert_rows_equal(
        find_state_runs(df, "key", "time", "state", longest_pause, ["points"]), expected
    )

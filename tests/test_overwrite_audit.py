"""Test that the audit finds every overwrite, bounds task size and shuffles most entries once."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pytest

from tests.awkward_tables import START
from tests.support import (
    assert_rows_equal,
    make_payload,
    get_physical_plan,
    write_tables,
)
from voltreel import plans
from voltreel.operators import sizing

# All entries in this module are synthetic. This log has two sensors per sample, each written once.
CONFLICT_FREE_LOG = [
    (n, START, make_payload("calm", n // 2, n % 2, float(n))) for n in range(20_000)
]


@pytest.fixture
def audit(spark, tmp_path, monkeypatch):
    """Return an audit runner configured so that ``CONFLICT_FREE_LOG`` spans many tasks."""
    monkeypatch.setattr(sizing, "TASK_ROWS", 4_000)
    return lambda log: plans.telemetry_overwrite_audit(
        spark, write_tables(tmp_path, device_log=log)
    )


def get_shuffle_stages(df) -> list:
    """Return the shuffle stages of an already collected DataFrame in execution order."""

    def iter_shuffle_stages(node) -> Iterator:
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_stages(node.plan())
        elif node.children().nonEmpty():
            yield from iter_shuffle_stages(node.children().head())
        if node.nodeName() == "ShuffleQueryStage":
            yield node

    return list(
        iter_shuffle_stages(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def test_only_overwritten_samples_are_reshuffled(audit):
    resent = [
        (30_000 + n, START, payload) for n, _, payload in CONFLICT_FREE_LOG[:1_000]
    ]
    result = audit(
        [
            *CONFLICT_FREE_LOG,
            *resent,
            (40_000, START, make_payload("calm", 0, 1, 9.0)),
            *CONFLICT_FREE_LOG[:10],
        ]
    )
    assert_rows_equal(result, [("calm", 0, 1, 3, 2, 1.0, 9.0)])
    _, *later_stages = get_shuffle_stages(result)
    assert (
        max(stage.getRuntimeStatistics().rowCount().get() for stage in later_stages)
        <= 5
    )


def test_task_count_scales_with_log_size(audit):
    def count_tasks(log: list) -> int:
        return int(
            re.findall(r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(audit(log)))[
                -1
            ]
        )

    assert (
        count_tasks(10 * CONFLICT_FREE_LOG)
        > count_tasks(CONFLICT_FREE_LOG)
        >= len(CONFLICT_FREE_LOG) / sizing.TASK_ROWS
    )


@pytest.mark.parametrize(
    "ids, values",
    [(30_000, 30_000), (30_000, 1), (1, 1)],
    ids=["stuck", "resent", "redelivered"],
)
def test_hot_key_is_counted_exactly_without_partition_skew(audit, ids, values):
    hot_rows = [
        (-1 - n % ids, START, make_payload("hot", 0, 1, float(n % values)))
        for n in range(30_000)
    ]
    result = audit(
        [*hot_rows, *CONFLICT_FREE_LOG, (50_000, START, make_payload("hot", 0, 1, 0.5))]
    )
    assert_rows_equal(result, [("hot", 0, 1, ids + 1, values + 1, values - 1.0, 0.5)])
    partition_bytes = list(
        get_shuffle_stages(result)[0].mapStats().get().bytesByPartitionId()
    )
    assert max(partition_bytes) < 0.15 * sum(partition_bytes)


def test_handles_null_ids_duplicate_ids_and_edge_case_payloads(audit):
    edge_cases = [
        (-1, None, None),
        (-2, START, ""),
        (-3, START, make_payload("", 1, 1, 1.0)),
        (None, START, make_payload("no-id", 1, 1, 1.0)),
        (-4, None, make_payload("no-id", 1, 1, 2.0)),
        *[
            (n, START, make_payload("one-id", 1, -128, x))
            for n, x in [(1, 1), (2, 2), (2, 3), (3, 1)]
        ],
        (-5, START, make_payload("nan", -1, 127, b"\xff\xff\xff\xff")),
        (-6, START, make_payload("nan", -1, 127, b"\xfe\xff\xff\xff")),
        (-7, START, make_payload("nan", -1, -128, b"\xff\xff\xff\xff")),
    ]
    expected = [
        ("no-id", 1, 1, 1, 2, 2.0, 2.0),
        ("one-id", 1, -128, 4, 3, 1.0, 1.0),
        ("nan", -1, 127, 2, 2, math.nan, math.nan),
    ]
    assert_rows_equal(audit([*edge_cases, *CONFLICT_FREE_LOG, *edge_cases]), expected)
    assert_rows_equal(audit([]), [])

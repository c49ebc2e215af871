"""The telemetry table reads, rewrites and drops only the affected day partitions."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows_equal,
    make_df,
    make_payload,
    get_physical_plan,
    write_tables,
)
from voltreel import plans
from voltreel.functions.times import DAY
from voltreel.operators import sizing
from voltreel.operators.readings import readings_table
from voltreel.plans.telemetry.upkeep import archive_expired, device_history
from voltreel.session import scoped_settings
from voltreel.sources.feeds import read_record_lines
from voltreel.storage.daily import DailyTable
from voltreel.storage.folders import Folder
from voltreel.storage.tables import ConcurrentWriteError, read_stored_table
from voltreel.streaming import telemetry
from voltreel.streaming.runner import AVAILABLE_NOW

SCHEMA = "device_id string, sample_time bigint, data_type int, data_value float, entry_id bigint"
TIMES = [-(2**63), -1, 0, DAY - 1, DAY, DAY + 50, 2 * DAY, 2**63 - 1]
INITIAL_ROWS = [(device, time, 1, 1.0, 1) for device in "ab" for time in TIMES]
UPSERT_ROW = ("a", DAY, 1, 9.0, 2)
ROWS_AFTER_UPSERT = [
    UPSERT_ROW if row[:3] == UPSERT_ROW[:3] else row for row in INITIAL_ROWS
]
TASK_ROWS = 100
SKEWED_DAY_ROWS = [("a", time, 1, 1.0, 0) for time in range(30 * TASK_ROWS)]
# Synthetic entries, each delivered twice: 1,000 updates to the skewed day and 500 inserts.
SKEWED_LOG = 2 * [
    (n, datetime(2024, 1, 1), make_payload("a", n, 1, 2.0)) for n in range(2_000, 3_500)
]


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with one uncompacted upsert on day 1."""
    table = readings_table(spark, str(tmp_path / "live"))
    table.replace(make_df(spark, INITIAL_ROWS, SCHEMA))
    table.upsert(make_df(spark, [UPSERT_ROW], SCHEMA))
    return table


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target rows per task so that ``SKEWED_DAY_ROWS`` spans many tasks."""
    monkeypatch.setattr(sizing, "TASK_ROWS", TASK_ROWS)


@pytest.fixture
def counted(spark, monkeypatch):
    """Record the result of every ``DataFrame.count()`` call."""
    df_class, counts = type(spark.range(0)), []
    original_count = df_class.count

    def record_count(df):
        counts.append(original_count(df))
        return counts[-1]

    monkeypatch.setattr(df_class, "count", record_count)
    return counts


def get_max_rows_per_file(directory: Path) -> int:
    """Return the largest row count of any Parquet file. Each task writes one file per day."""
    return max(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def get_shuffle_partition_counts(key: str, df) -> list[int]:
    """Return the partition count of each shuffle whose hash keys include ``key``."""
    partition_counts = re.findall(
        rf"hashpartitioning\([^)]*\b{key}#[^)]*, (\d+)\)", get_physical_plan(df)
    )
    return list(map(int, partition_counts))


def read_without_crc(table):
    return table.read().drop("data_crc")


def list_parquet_files(table) -> set[str]:
    return set(map(str, Path(table.path).rglob("*.parquet")))


def power_cut(*_):
    raise OSError("power cut")


def test_read_shuffles_only_modified_days_and_lookup_prunes_partitions(spark, table):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        shuffle_plan = get_physical_plan(table.read()).partition("Exchange")[2]
        lookup_plan = get_physical_plan(device_history(table, "a", 0, DAY))
    assert re.findall(r"\(1 paths\)\[\S+/day=(\d+)\]", shuffle_plan) == ["1"]
    assert shuffle_plan.count("FileScan") == 2
    assert re.search(
        r"PartitionFilters: [^]]*\(day#\w+ >= 0\), \(day#\w+ <= 0\)", lookup_plan
    )
    assert "EqualTo(device_id,a)" in lookup_plan


def test_lookup_filters_by_time_range(table):
    for time_range in [(None, None), (-1, DAY + 50), (2**40, None), (5, 5)]:
        start, end = time_range[0] or -(2**63), time_range[1] or 2**63
        expected = [
            row[:4]
            for row in ROWS_AFTER_UPSERT
            if row[0] == "a" and start <= row[1] < end
        ]
        assert_rows_equal(
            device_history(table, "a", *time_range).drop("data_crc"), expected
        )


def test_compaction_rewrites_only_modified_days_and_is_crash_safe(table, monkeypatch):
    original_files = list_parquet_files(table)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "mark", power_cut)
        table.compact()
    assert_rows_equal(read_without_crc(table), ROWS_AFTER_UPSERT)

    table.compact()
    rewritten_files = list_parquet_files(table) - original_files
    assert rewritten_files and all("/day=1/" in file for file in rewritten_files)
    assert "Exchange" not in get_physical_plan(table.read())
    table.compact()
    assert list_parquet_files(table) == original_files | rewritten_files
    table.vacuum(retention=0)
    assert len(original_files - list_parquet_files(table)) == 2
    assert_rows_equal(read_without_crc(table), ROWS_AFTER_UPSERT)


def test_archiving_is_idempotent_after_crash_and_reclaims_storage(
    spark, table, monkeypatch
):
    archive = readings_table(spark, f"{table.path}-archive")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DailyTable, "drop_before", power_cut)
        archive_expired(table, archive, as_of=3 * DAY + 10, keep_days=2)
    for _ in range(2):
        archive_expired(table, archive, as_of=3 * DAY + 10, keep_days=2)
        assert_rows_equal(
            read_without_crc(table),
            [row for row in ROWS_AFTER_UPSERT if row[1] >= DAY + 10],
        )
        assert_rows_equal(
            read_without_crc(archive),
            [row for row in ROWS_AFTER_UPSERT if row[1] < DAY + 10],
        )
        assert table.version() == 3 and not table.unused_folders()
    assert spark.read.parquet(*list_parquet_files(table)).count() == 6


def test_drop_before_rejects_stale_version_and_preserves_rows(table):
    with pytest.raises(ConcurrentWriteError):
        table.drop_before(2 * DAY, version=1)
    assert_rows_equal(read_without_crc(table), ROWS_AFTER_UPSERT)


def test_read_stored_table_rejects_daily_table(spark, table):
    table.compact()
    with pytest.raises(ValueError, match="dated by sample_time"):
        read_stored_table(spark, table.path)


def test_lookup_does_not_rewrite_existing_table(spark, table, tmp_path):
    original_files = list_parquet_files(table)
    result_df = plans.device_history_lookup(
        spark,
        write_tables(tmp_path / "data"),
        target=table.path,
        device_id="b",
        start=0,
        end=1,
    )
    assert_rows_equal(result_df, [("b", 0, 1, 1.0, None)])
    assert list_parquet_files(table) == original_files


def test_skewed_day_is_written_in_time_order_with_bounded_task_size(
    spark, tmp_path, small_tasks
):
    data_dir = write_tables(tmp_path / "data", device_readings=SKEWED_DAY_ROWS[::-1])
    target = tmp_path / "t"
    result_df = plans.device_history_lookup(
        spark, data_dir, target=str(target), device_id="a", start=0
    )
    assert_rows_equal(result_df, SKEWED_DAY_ROWS)
    assert get_max_rows_per_file(target) <= 2 * TASK_ROWS
    file_tables = [pq.read_table(file) for file in sorted(target.rglob("*.parquet"))]
    sample_times = [
        time
        for file_table in file_tables
        for time in file_table["sample_time"].to_pylist()
    ]
    assert sample_times == [row[1] for row in SKEWED_DAY_ROWS]


def test_expired_rows_are_archived_with_bounded_task_size(spark, tmp_path, small_tasks):
    data_dir = write_tables(tmp_path / "data", device_readings=SKEWED_DAY_ROWS)
    target = tmp_path / "t"
    result_df = plans.telemetry_retention(
        spark, data_dir, target=str(target), as_of=2_500, keep_days=0
    )
    assert_rows_equal(result_df, [("a", 500, 2_500, 2_500)])
    (upsert_dir,) = target.glob("archive/data/1-1-*")
    assert get_max_rows_per_file(upsert_dir) <= 2 * TASK_ROWS
    assert get_max_rows_per_file(target) <= 2 * TASK_ROWS


def test_compaction_merges_and_counts_changes_with_bounded_task_size(
    spark, tmp_path, small_tasks
):
    data_dir = write_tables(
        tmp_path / "data", device_readings=SKEWED_DAY_ROWS, device_log=SKEWED_LOG
    )
    result_df = plans.telemetry_table_compaction(
        spark, data_dir, target=str(tmp_path / "t")
    )
    assert (
        min(get_shuffle_partition_counts("entry_id", result_df))
        >= len(SKEWED_LOG) / TASK_ROWS
    )
    assert_rows_equal(result_df, [(0, 3_000, 1_500, 3_500, True)])
    assert get_max_rows_per_file(tmp_path / "t") <= 2 * TASK_ROWS


def test_backfill_is_idempotent_with_bounded_task_size(spark, tmp_path, small_tasks):
    data_dir = write_tables(
        tmp_path / "data", device_readings=SKEWED_DAY_ROWS, device_log=SKEWED_LOG
    )
    expected = [("a", time, 1, 1.0 if time < 2_000 else 2.0) for time in range(3_500)]
    for _ in range(2):
        merged_df = plans.telemetry_merge_backfill(
            spark, data_dir, target=str(tmp_path / "t")
        )
        assert_rows_equal(merged_df.drop("data_crc"), expected)
        assert get_max_rows_per_file(tmp_path / "t") <= 2 * TASK_ROWS
    assert (
        min(get_shuffle_partition_counts("sample_time", merged_df))
        >= len(expected) / TASK_ROWS
    )


def test_line_ingest_bounds_task_size_without_count_action(
    spark, tmp_path, small_tasks, counted
):
    # Synthetic input files: valid lines, an empty file, only invalid lines, and duplicated upserts.
    lines_per_file = [
        [make_payload("a", time, 1, 1.0) for time in range(2_000)],
        [],
        ["", "junk"],
        2 * [make_payload("a", time, 1, 2.0) for time in range(1_000, 3_000)]
        + ["junk"],
    ]
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "t")
    input_dir.mkdir()
    for i, lines in enumerate(lines_per_file):
        (input_dir / f"{i}.txt").write_text("\n".join(lines))
    source_df = read_record_lines(spark, str(input_dir), files_per_batch=1)
    telemetry.start_line_ingest(source_df, target, AVAILABLE_NOW).awaitTermination()

    result_df = telemetry.read_line_readings(spark, target).drop("data_crc")
    assert counted == []
    assert (
        min(get_shuffle_partition_counts("sample_time", result_df)) >= 4_000 / TASK_ROWS
    )
    assert get_max_rows_per_file(Path(target)) <= 2 * TASK_ROWS
    assert_rows_equal(
        result_df,
        [("a", time, 1, 1.0 if time < 1_000 else 2.0) for time in range(3_000)],
    )
    quarantined_df = (
        telemetry.line_quarantine(spark, target).read().select("file_name", "payload")
    )
    assert_rows_equal(
        quarantined_df, [("2.txt", ""), ("2.txt", "junk"), ("3.txt", "junk")]
    )


def test_read_counts_only_rows_missing_from_segment_metadata(
    spark, tmp_path, monkeypatch, small_tasks, counted
):
    table = readings_table(spark, str(tmp_path / "t"))
    original_write = DailyTable._write
    table.replace(make_df(spark, SKEWED_DAY_ROWS[:1_000], SCHEMA))

    def write_legacy_segment(*args, **kwargs):
        return {"touched": original_write(*args, **kwargs)["touched"]}

    with monkeypatch.context() as patch:
        patch.setattr(DailyTable, "_write", write_legacy_segment)
        table.upsert(make_df(spark, SKEWED_DAY_ROWS[1_000:1_500], SCHEMA))
    null_key_row = (None, 0, None, None, 1)
    table.upsert(
        make_df(spark, [*SKEWED_DAY_ROWS[1_500:], null_key_row, null_key_row], SCHEMA)
    )

    counted.clear()
    result_df = read_without_crc(table)
    assert counted == [1_500]
    assert (
        min(get_shuffle_partition_counts("sample_time", result_df))
        > len(SKEWED_DAY_ROWS) / TASK_ROWS
    )
    assert_rows_equal(result_df, [*SKEWED_DAY_ROWS, null_key_row])

"""Test physical data layouts by inspecting the output files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_sample_data_dir,
    write_tables,
)
from voltreel import plans
from voltreel.operators.layout import (
    file_size_stats,
    partition_sizes,
    write_balanced,
    write_sorted,
)


def read_rows_in_file_order(directory):
    """Return the rows of a directory's Parquet files in file name order."""
    tables = [
        pq.ParquetFile(file).read() for file in sorted(directory.glob("*.parquet"))
    ]
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


def test_export_is_sorted_and_balanced_despite_device_skew(spark, tmp_path):
    readings = [
        ("hot", time, data_type, 1.0, 0)
        for time in range(-100, 100)
        for data_type in range(4)
    ]
    readings += [
        (device, time, 1, None, None)
        for device in ["", "Z", "～", "😀"]
        for time in range(50)
    ]
    data_dir = write_tables(tmp_path / "data", device_readings=readings[::-1])
    result = plans.telemetry_sorted_export(
        spark, data_dir, target=str(tmp_path / "export")
    )

    partitions = [
        read_rows_in_file_order(tmp_path / "export" / f"piece={i}") for i in range(16)
    ]
    assert sum(partitions, []) == sorted(readings)
    assert max(map(len, partitions)) <= len(readings) / 10
    assert_rows_equal(
        result,
        [(*row, i) for i, partition in enumerate(partitions) for row in partition],
    )


def test_large_partitions_are_split_into_ordered_files(spark, tmp_path):
    df = spark.range(5000).selectExpr("id * 7919 % 5000 AS key")
    write_sorted(df, str(tmp_path / "out"), ["key"], pieces=3, bytes_per_file=4000)
    partition_dirs = sorted((tmp_path / "out").glob("piece=*"))
    assert [len(list(path.glob("*.parquet"))) for path in partition_dirs] == [4, 4, 4]
    assert [
        key for path in partition_dirs for (key,) in read_rows_in_file_order(path)
    ] == list(range(5000))


def test_hash_partitioning_preserves_rows_and_colocates_titles(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    result = plans.videos_hash_partition(spark, data_dir, target=str(tmp_path / "out"))
    buckets = [
        read_rows_in_file_order(tmp_path / "out" / f"bucket={i}") for i in range(9)
    ]
    assert_rows_equal(
        sum(buckets, []), connect_duckdb(data_dir).sql("FROM videos").fetchall()
    )
    assert_rows_equal(
        result, [(*row[:2], i) for i, rows in enumerate(buckets) for row in rows]
    )

    bucket_titles = [{row[1] for row in rows} for rows in buckets]
    distinct_titles = set().union(*bucket_titles)
    assert None in distinct_titles and sum(map(len, bucket_titles)) == len(
        distinct_titles
    )
    assert max(map(len, bucket_titles)) <= len(distinct_titles) / 5


def test_rebalance_preserves_rows_and_reports_accurate_stats(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    videos = connect_duckdb(data_dir).sql("FROM videos").fetchall()
    report = plans.videos_rebalance(spark, data_dir, target=str(tmp_path))
    expected = []
    for layout, num_files in [("spread", 8), ("single", 1)]:
        assert_rows_equal(read_rows_in_file_order(tmp_path / layout), videos)
        assert len(list((tmp_path / layout).glob("*.parquet"))) == num_files
        expected.append((layout, num_files, len(videos), -(-len(videos) // num_files)))
    assert_rows_equal(report, expected)


@pytest.mark.parametrize("rows", [0, 3, 8, 9, 48, 1000])
def test_write_balanced_distributes_rows_across_all_files(spark, tmp_path, rows):
    written = write_balanced(
        spark.range(rows, numPartitions=6), str(tmp_path / "out"), 8
    )
    num_files, total_rows, max_file_rows = file_size_stats(written).first()
    assert (num_files, total_rows) == (min(rows, 8), rows)
    assert max_file_rows * num_files <= 2 * total_rows


def test_write_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(AnalysisException):
        write_balanced(spark.range(1), str(tmp_path), 1)
    assert (tmp_path / "precious").read_text() == "kept"


def test_partition_report_shows_skew_and_empty_partitions(spark):
    df = spark.range(400, numPartitions=4).filter("id < 75 OR id >= 375")
    assert_rows_equal(
        partition_sizes(df),
        [
            (0, 75, 4, 75.0, 3.0),
            (1, 0, 4, 0.0, 0.0),
            (2, 0, 4, 0.0, 0.0),
            (3, 25, 4, 25.0, 1.0),
        ],
    )


def test_partition_report_counts_all_videos(spark):
    data_dir = get_sample_data_dir("sf0.01")
    report = plans.partition_size_report(spark, data_dir).collect()
    videos = connect_duckdb(data_dir).sql("FROM videos").fetchall()
    assert sum(row.row_count for row in report) == len(videos)
    assert {row.partition_count for row in report} == {len(report)}

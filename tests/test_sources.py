"""Test the source readers and the CLI commands that use them."""

from __future__ import annotations

import json
import os
from datetime import timezone
from pathlib import Path

import pytest

from tests.awkward_tables import EXPORT_LINES, START, START_SECONDS, TABLES, make_uuid
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    make_payload,
    write_tables,
)
from voltreel import plans
from voltreel.cli import main
from voltreel.session import scoped_settings
from voltreel.sources.feeds import parse_kafka_messages, read_feed_stream, stream_table
from voltreel.sources.tables import project_to_schema, read_table, read_text
from voltreel.streaming import clicks, lines, telemetry


@pytest.mark.parametrize("name", ["csv_field_count", "csv_catalog_load"])
def test_csv_jobs_read_export_from_text_file(spark, tmp_path, name):
    export_lines = [
        line for line in EXPORT_LINES if line is not None and "\n" not in line
    ]
    (tmp_path / "export.csv").write_text("\n".join(export_lines) + "\n")
    line_rows = [
        (line_id, "videos.csv", line) for line_id, line in enumerate(export_lines)
    ]
    videos_only_dir = write_tables(tmp_path / "a", videos=TABLES["videos"])
    result = getattr(plans, name)(
        spark, videos_only_dir, text_path=str(tmp_path / "export.csv")
    )
    assert_matches_sql(
        result,
        name,
        write_tables(tmp_path / "b", videos=TABLES["videos"], file_lines=line_rows),
    )


def test_line_ids_preserve_order_across_file_splits(spark, tmp_path):
    line_counts = {"long.txt": 3000, "short.txt": 700}
    for name, count in line_counts.items():
        (tmp_path / name).write_text("\n".join(map(str, range(count))))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        rows = sorted(read_text(spark, str(tmp_path)).collect())
    for name, count in line_counts.items():
        assert [int(row.line) for row in rows if row.file_name == name] == list(
            range(count)
        )


def test_project_to_schema_maps_snake_case_columns_to_camel_case(spark):
    df = make_df(
        spark, [("2020-01-01", 1999, "x")], "added_date string, year int, other string"
    )
    projected = project_to_schema(df, "addedDate string, year bigint")
    assert projected.dtypes == [("addedDate", "string"), ("year", "bigint")]
    assert_rows_equal(projected, [("2020-01-01", 1999)])
    with pytest.raises(ValueError, match="title"):
        project_to_schema(df, "title string")


def test_reads_table_from_multi_file_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path / "single", **TABLES)
    feed = read_table(spark, data_dir, "text_feed")
    feed.repartition(3).write.parquet(f"{tmp_path}/text_feed.parquet")
    assert_matches_sql(
        plans.word_count_stream(spark, str(tmp_path)), "word_count_stream", data_dir
    )


def test_jobs_read_bucketed_and_partitioned_catalog_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    spark.sql(f"CREATE DATABASE service LOCATION '{tmp_path}/service'")
    for name in ["videos", "ratings_by_video"]:
        read_table(spark, data_dir, name).write.bucketBy(4, "video_id").saveAsTable(
            f"service.{name}"
        )
    feed = read_table(spark, data_dir, "click_feed")
    feed.write.partitionBy("feed").saveAsTable("service.click_feed")

    for name in ["orphan_ratings", "running_click_count_stream"]:
        assert_matches_sql(
            getattr(plans, name)(spark, "catalog://service"), name, data_dir
        )


def test_socket_source_matches_feed_schema_and_rejects_device_log(spark, tmp_path):
    # The streams are never started, so no connection is opened.
    table_stream = stream_table(spark, write_tables(tmp_path), "click_feed")
    assert (
        read_feed_stream(spark, "socket://feed.invalid:9", "click_feed").dtypes
        == table_stream.dtypes
    )
    with pytest.raises(ValueError, match="entry_id"):
        read_feed_stream(spark, "socket://feed.invalid:9", "device_log")


def test_kafka_entry_ids_are_unique_and_ordered_by_offset_then_partition(spark):
    sent_at = START.replace(tzinfo=timezone.utc)
    messages = [
        (partition, offset, sent_at, f"{partition}:{offset}".encode())
        for partition in (0, 7)
        for offset in (1, 2)
    ]
    df = parse_kafka_messages(
        make_df(
            spark,
            messages,
            "partition int, offset bigint, timestamp timestamp, value binary",
        )
    )
    assert [row[1:] for row in sorted(df.collect())] == [
        (START, line) for line in ["0:1", "7:1", "0:2", "7:2"]
    ]
    assert df.select("entry_id").distinct().count() == 4


def test_list_describes_every_job(capsys):
    main(["list"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == plans.__all__


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in plans.__all__ if f"| `{name}`" not in readme] == []


def test_run_passes_typed_arguments_and_writes_the_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    output_dir = str(tmp_path / "out")
    options = ["--set", "actor=Solo", "--set", "places=1"]
    main(
        [
            "run",
            "actor_latest_five",
            "--data",
            data_dir,
            "--output",
            output_dir,
            *options,
        ],
        spark,
    )
    assert_rows_equal(spark.read.parquet(output_dir), [(1, "Solo", "2020-01-01")])
    with pytest.raises(SystemExit, match="colour"):
        main(
            ["run", "actor_latest_five", "--data", data_dir, "--set", "colour=red"],
            spark,
        )


def test_stream_ingests_json_directory(spark, tmp_path):
    entry = {
        "entry_id": 1,
        "received_at": START.isoformat(),
        "payload": make_payload("unit", 5, 2, 12.5),
    }
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.json").write_text(json.dumps(entry))
    target = str(tmp_path / "table")
    path_args = ["--source", str(tmp_path / "inbox"), "--target", target]
    main(
        [
            "stream",
            "telemetry",
            *path_args,
            "--format=json",
            "--drain",
            "--set=intact_ids=true",
        ],
        spark,
    )
    assert_rows_equal(
        telemetry.read_readings(spark, target).drop("data_crc"), [("unit", 5, 2, 12.5)]
    )


def test_text_streams_use_file_modification_time_as_arrival_time(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    (source_dir / "1.txt").write_text(f"{make_uuid(1)}\n{make_uuid(1)}\n")
    os.utime(source_dir / "1.txt", (START_SECONDS + 1, START_SECONDS + 1))
    videos_path = write_tables(tmp_path / "data", **TABLES) + "/videos.parquet"
    source_args = ["--source", str(source_dir), "--format=text", "--drain"]

    main(
        [
            "stream",
            "click-counts",
            *source_args,
            "--videos",
            videos_path,
            "--target",
            f"{tmp_path}/a",
        ],
        spark,
    )
    counts = clicks.read_titled_counts(spark, f"{tmp_path}/a")
    assert_rows_equal(counts, [(START, make_uuid(1), "Ombrelth River", 2010, 2)])
    two_source_args = [*source_args, "--second-source", str(source_dir)]
    main(
        ["stream", "feed-matches", *two_source_args, "--target", f"{tmp_path}/b"], spark
    )
    assert_rows_equal(
        lines.read_feed_matches(spark, f"{tmp_path}/b"), [(START, make_uuid(1), 4)]
    )
    with pytest.raises(SystemExit, match="videos"):
        main(["stream", "trending", *source_args, "--target", f"{tmp_path}/c"], spark)


def test_stream_table_can_be_read_and_compacted_by_name(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    for i in range(2):
        (tmp_path / "inbox" / f"{i}.txt").write_text("a\nb\na\n")
    table_args = ["running-totals", "--target", str(tmp_path / "table")]
    source_args = [
        "--source",
        str(tmp_path / "inbox"),
        "--format=text",
        "--files-per-batch=1",
    ]
    main(["stream", *table_args, *source_args, "--drain"], spark)

    main(["compact", *table_args], spark)
    assert len(capsys.readouterr().out.splitlines()) == 3
    main(
        [
            "read",
            *table_args,
            "--where",
            "line = 'a'",
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [("a", 4)])
    with pytest.raises(SystemExit, match="no table of word-counts"):
        main(["compact", "word-counts", *table_args[1:]], spark)

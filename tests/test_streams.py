"""Multi-batch streaming tests: intermediate results, restarts and batch replays."""

from __future__ import annotations

import random
import time
import uuid
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_tables
from tests.awkward_tables import START, TABLES, VIDEOS, timestamp_at
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    make_payload,
    get_physical_plan,
    write_rows,
    write_tables,
)
from voltreel.cli import main
from voltreel.operators.readings import readings_table
from voltreel.operators.records import REJECTS_SCHEMA
from voltreel.session import scoped_settings
from voltreel.sources.feeds import read_feed_stream
from voltreel.sources.tables import read_table
from voltreel.storage.tables import KeyedTable, VersionedTable
from voltreel.streaming import clicks, lines, telemetry
from voltreel.streaming.catalogue import snapshot_catalogue
from voltreel.streaming.runner import AVAILABLE_NOW, tend


class StreamSpec(NamedTuple):
    table: str
    start: Callable
    read: Callable
    feeds: tuple[str, ...] = ("true",)
    needs_videos: bool = False


STREAMS = {
    "telemetry_ingest_stream": StreamSpec(
        "device_log", telemetry.start_ingest, telemetry.read_readings
    ),
    "telemetry_wide_stream": StreamSpec(
        "device_log", telemetry.start_wide_ingest, telemetry.read_wide
    ),
    "telemetry_window_stats_stream": StreamSpec(
        "device_log", telemetry.start_hourly_stats, telemetry.read_hourly_stats
    ),
    "fleet_state_stream": StreamSpec(
        "device_log", telemetry.start_fleet_state, telemetry.read_fleet_state
    ),
    "ingest_health_stream": StreamSpec(
        "device_log", telemetry.start_health_monitor, telemetry.read_health
    ),
    "overheat_alarm_stream": StreamSpec(
        "device_log", telemetry.start_overheat_alarms, telemetry.read_overheat_alarms
    ),
    "word_count_stream": StreamSpec(
        "text_feed", lines.start_word_counts, lines.read_word_counts
    ),
    "running_click_count_stream": StreamSpec(
        "click_feed",
        lines.start_running_totals,
        lines.read_running_totals,
        ("feed = 1",),
    ),
    "two_feed_count_join_stream": StreamSpec(
        "click_feed",
        lines.start_feed_matches,
        lines.read_feed_matches,
        ("feed = 2", "feed = 1"),
    ),
    "click_count_titles_stream": StreamSpec(
        "click_feed",
        clicks.start_titled_counts,
        clicks.read_titled_counts,
        ("feed = 1",),
        True,
    ),
    "trending_videos_stream": StreamSpec(
        "click_feed", clicks.start_trending, clicks.read_trending, needs_videos=True
    ),
    "unknown_video_clicks_stream": StreamSpec(
        "click_feed",
        clicks.start_unknown_clicks,
        clicks.read_unknown_clicks,
        needs_videos=True,
    ),
}
CLICK_INGEST = StreamSpec("click_feed", clicks.start_click_ingest, clicks.read_clicks)


class StreamHarness:
    """Runs a stream from a source directory, with one file per delivery and one batch per file."""

    def __init__(self, spark, base_dir, stream):
        self.spark = spark
        self.folder = base_dir
        self.stream = stream
        self.target = str(base_dir / "target")
        self.catalogue = write_tables(base_dir / "catalogue", videos=VIDEOS)
        self.delivered = []

    def deliver(self, rows):
        filename = f"{len(self.delivered)}-{len(rows)}.parquet"
        write_rows(self.folder / "inbox" / f".{filename}", self.stream.table, rows)
        (self.folder / "inbox" / f".{filename}").rename(
            self.folder / "inbox" / filename
        )
        self.delivered += rows

    def start(self, **options):
        source_dir = str(self.folder / "inbox")
        inputs = [
            read_feed_stream(
                self.spark, source_dir, self.stream.table, files_per_batch=1
            ).filter(feed_filter)
            for feed_filter in self.stream.feeds
        ]
        if self.stream.needs_videos:
            inputs.append(read_table(self.spark, self.catalogue, "videos"))
        return self.stream.start(*inputs, self.target, **options)

    def drain(self, **options):
        self.start(interval=AVAILABLE_NOW, **options).awaitTermination()

    def crash_after_next_write(self, monkeypatch):
        """Simulate a crash after a batch is written to the table but before it is checkpointed."""
        original_append = VersionedTable.append

        def append_and_fail(table, *args):
            original_append(table, *args)
            if table.path == self.target:
                raise OSError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "append", append_and_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                self.drain()

    def result(self):
        return self.stream.read(self.spark, self.target)

    def delivered_tables(self):
        data_dir = self.folder / f"after-{len(self.delivered)}"
        return write_tables(
            data_dir, videos=VIDEOS, **{self.stream.table: self.delivered}
        )


@pytest.fixture
def deploy(spark, tmp_path):
    return lambda stream: StreamHarness(spark, tmp_path, stream)


@pytest.mark.parametrize("name", STREAMS)
def test_result_matches_sql_between_batches_and_after_crash(deploy, monkeypatch, name):
    job = deploy(STREAMS[name])
    rows = TABLES[job.stream.table]
    rows = random.Random(5).sample(rows, len(rows))

    job.deliver(rows[0::3])
    job.drain()
    assert_matches_sql(job.result(), name, job.delivered_tables())

    job.deliver(rows[1::3])
    job.crash_after_next_write(monkeypatch)
    job.deliver([])
    job.deliver(rows[2::3])
    job.drain()
    assert_matches_sql(job.result(), name, job.delivered_tables())


def test_clicks_are_ingested_exactly_once_with_unique_time_uuids(
    spark, deploy, monkeypatch
):
    job = deploy(CLICK_INGEST)
    start_time = uuid.uuid1().time
    job.deliver(TABLES["click_feed"])
    job.crash_after_next_write(monkeypatch)
    job.deliver(TABLES["click_feed"])
    job.drain()

    input_rows = (
        connect_duckdb(job.delivered_tables())
        .sql("SELECT received_at, line FROM click_feed")
        .fetchall()
    )
    valid_rows = [
        (line.lower(), received_at)
        for received_at, line in input_rows
        if len(line or "") == 36
    ]
    assert_rows_equal(job.result().drop("click_id"), valid_rows)
    quarantine = VersionedTable(spark, f"{job.target}/quarantine/lines", "line string")
    assert_rows_equal(
        quarantine.read(), [row for row in input_rows if len(row[1] or "") != 36]
    )
    click_ids = {uuid.UUID(row.click_id) for row in job.result().collect()}
    assert len(click_ids) == len(valid_rows)
    assert all(
        click_id.version == 1 and start_time < click_id.time < uuid.uuid1().time
        for click_id in click_ids
    )


@pytest.mark.parametrize("name", ["telemetry_ingest_stream", "telemetry_wide_stream"])
def test_invalid_records_are_quarantined_once(spark, deploy, name):
    job = deploy(STREAMS[name])
    job.deliver(TABLES["device_log"])
    job.deliver(TABLES["device_log"])
    job.drain()
    quarantine = KeyedTable(
        spark, f"{job.target}/quarantine/entries", REJECTS_SCHEMA, ["entry_id"]
    )
    assert_matches_sql(quarantine.read(), "telemetry_rejects", job.delivered_tables())


@pytest.mark.parametrize(
    "stream, good, bad",
    [
        (
            STREAMS["telemetry_ingest_stream"],
            (1, START, make_payload("a", 1, 1, 1.0)),
            (2, START, ""),
        ),
        (CLICK_INGEST, (START, 1, awkward_tables.make_uuid(1)), (START, 1, None)),
    ],
)
def test_ingest_reports_received_and_rejected_counts_per_batch(
    deploy, stream, good, bad
):
    job = deploy(stream)
    job.deliver([good, good, bad])
    query = job.start(interval=AVAILABLE_NOW)
    query.awaitTermination()
    assert query.lastProgress.observedMetrics["intake"].asDict() == {
        "received": 3,
        "rejected": 1,
    }


@pytest.mark.parametrize("reset, devices", [(True, ["new"]), (False, ["new", "old"])])
def test_reset_clears_telemetry_table_only_with_new_checkpoint(
    spark, tmp_path, reset, devices
):
    first_job, second_job = (
        StreamHarness(spark, tmp_path / name, STREAMS["telemetry_ingest_stream"])
        for name in "ab"
    )
    second_job.target = first_job.target
    first_job.deliver([(0, START, "junk"), (1, START, make_payload("old", 1, 1, 1.0))])
    first_job.drain()
    second_job.deliver([(2, START, make_payload("new", 1, 1, 1.0))])
    for _ in range(2):
        second_job.drain(checkpoint=str(tmp_path / "fresh"), reset=reset)
    assert sorted(row.device_id for row in second_job.result().collect()) == devices
    assert (
        telemetry.entry_quarantine(spark, second_job.target).read().isEmpty() == reset
    )


def test_late_entries_extend_and_merge_alarms(deploy):
    job = deploy(STREAMS["overheat_alarm_stream"])
    boundary = 2**18
    initial_readings = [
        (boundary - 300, 46.0),
        (boundary + 300, 50.0),
        (boundary + 601, 47.0),
        (boundary, 45.0),
    ]
    job.deliver(
        [
            (n, START, make_payload("a", time, 4, value))
            for n, (time, value) in enumerate(initial_readings)
        ]
    )
    job.drain()
    assert_rows_equal(
        job.result(), [("a", time, time, value) for time, value in initial_readings[:3]]
    )
    job.deliver(
        [
            (9, START, make_payload("a", boundary, 4, 45.5)),
            (10, START, make_payload("a", -1, 4, 99.0)),
        ]
    )
    job.drain()
    merged_alarm = ("a", boundary - 300, boundary + 300, 50.0)
    assert_rows_equal(
        job.result(),
        [
            ("a", -1, -1, 99.0),
            merged_alarm,
            ("a", boundary + 601, boundary + 601, 47.0),
        ],
    )


def test_line_ingest_keeps_latest_record_across_splits_files_and_restarts(
    spark, tmp_path
):
    source_dir = tmp_path / "inbox"
    target = str(tmp_path / "target")
    path_args = [f"--source={source_dir}", f"--target={target}"]
    source_dir.mkdir()

    def write_and_ingest(filename, records):
        (source_dir / filename).write_text("\n".join(records))
        with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
            main(["stream", "telemetry-lines", *path_args, "--drain"], spark)
        return telemetry.read_line_readings(spark, target).select(
            "device_id", "data_value"
        )

    descending_records = [
        make_payload("a", 1, 1, float(value)) for value in range(300, 0, -1)
    ]
    assert_rows_equal(
        write_and_ingest("02.txt", [*descending_records, "junk"]), [("a", 1.0)]
    )
    late_records = [make_payload("a", 1, 1, 7.0), make_payload("b", 1, 1, 7.0)]
    assert_rows_equal(
        write_and_ingest("01.txt", late_records), [("a", 1.0), ("b", 7.0)]
    )
    assert_rows_equal(
        write_and_ingest("03.txt", [make_payload("a", 1, 1, 0.5)]),
        [("a", 0.5), ("b", 7.0)],
    )
    rejected_df = telemetry.line_quarantine(spark, target).read().drop("position")
    assert_rows_equal(rejected_df, [("02.txt", "junk", "field_count")])


def test_compaction_runs_concurrently_with_stream(spark, deploy):
    job = deploy(STREAMS["telemetry_ingest_stream"])
    job.deliver([(0, START, make_payload("cell", 0, 1, 0.0))])
    query = job.start(interval=0.1)
    table = readings_table(spark, job.target)
    with ThreadPoolExecutor() as pool:
        compaction_future = pool.submit(tend, query, [table], 0.1)
        try:
            for entry_id in range(1, 5):
                job.deliver(
                    [
                        (
                            entry_id,
                            START,
                            make_payload(
                                "cell", entry_id % 2 * 86_400, 1, float(entry_id)
                            ),
                        )
                    ]
                )
                query.processAllAvailable()
        finally:
            query.stop()
        compaction_future.result()
    table.vacuum(retention=0)
    assert any("/day=" in file for file in job.result().inputFiles())
    assert_rows_equal(
        job.result().select("sample_time", "data_value"), [(0, 4.0), (86_400, 3.0)]
    )


def test_ingest_keeps_running_with_processing_time_trigger(deploy):
    job = deploy(STREAMS["telemetry_ingest_stream"])
    job.deliver([(2, START, make_payload("cell", 1, 1, 2.0))])
    query = job.start(interval=0.2)
    try:
        query.processAllAvailable()
        job.deliver(
            [
                (1, START, make_payload("cell", 1, 1, 1.0)),
                (3, START, make_payload("cell", 2, 1, 3.0)),
            ]
        )
        query.processAllAvailable()
        assert_rows_equal(
            job.result().select("sample_time", "data_value"), [(1, 2.0), (2, 3.0)]
        )
        assert query.isActive
    finally:
        query.stop()


def test_restart_reuses_catalogue_snapshot(deploy, tmp_path):
    job = deploy(STREAMS["click_count_titles_stream"])
    click = (START, 1, awkward_tables.make_uuid(1))
    job.deliver([click])
    job.drain()
    job.catalogue = write_tables(
        tmp_path / "changed", videos=[{"video_id": click[2], "title": "New"}]
    )
    job.deliver([click])
    job.drain()
    assert_rows_equal(
        job.result().select("title", "click_count"), [("Ombrelth River", 2)]
    )


def test_new_checkpoint_refreshes_catalogue_snapshot(deploy, tmp_path):
    job = deploy(STREAMS["click_count_titles_stream"])
    job.deliver([(START, 1, awkward_tables.make_uuid(1))])
    job.drain()
    renamed_video = {"video_id": awkward_tables.make_uuid(1), "title": "New"}
    job.catalogue = write_tables(tmp_path / "changed", videos=[renamed_video])
    job.drain(checkpoint=str(tmp_path / "fresh"))
    assert_rows_equal(job.result().select("title", "click_count"), [("New", 1)])


def test_join_with_large_catalogue_shuffles_only_the_batch(spark, tmp_path, at_scale):
    ids_df = spark.range(1000).selectExpr("string(id) AS video_id")
    catalogue_df = snapshot_catalogue(
        ids_df, VersionedTable(spark, tmp_path, "video_id string"), None
    )
    try:
        plan = get_physical_plan(ids_df.join(catalogue_df, "video_id"))
    finally:
        catalogue_df.unpersist()
    assert plan.partition("InMemoryRelation")[0].count("Exchange") == 1


def test_cleared_cache_is_rebuilt_from_catalogue_snapshot(
    spark, deploy, at_scale, tmp_path
):
    job = deploy(STREAMS["click_count_titles_stream"])
    click = (START, 1, awkward_tables.make_uuid(1))
    job.deliver([click])
    query = job.start(interval=0.2)
    try:
        query.processAllAvailable()
        write_tables(
            tmp_path / "catalogue", videos=[{"video_id": click[2], "title": "New"}]
        )
        spark.catalog.clearCache()
        job.deliver([click])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.result().select("title", "click_count"), [("Ombrelth River", 2)]
    )


def test_large_catalogue_is_unpersisted_when_stream_terminates(
    deploy, at_scale, monkeypatch
):
    cached_dfs = []
    original_holding = clicks.holding
    monkeypatch.setattr(
        clicks,
        "holding",
        lambda df, query: cached_dfs.append(df) or original_holding(df, query),
    )
    job = deploy(STREAMS["unknown_video_clicks_stream"])
    job.deliver(TABLES["click_feed"])
    job.drain()
    deadline = time.monotonic() + 30
    while cached_dfs[0].storageLevel.useMemory and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not cached_dfs[0].storageLevel.useMemory


@pytest.mark.parametrize("window, slide", [(7, 3), (50, 2), (4, 4)])
def test_sliding_window_counts_match_brute_force(deploy, window, slide):
    rng = random.Random(8)
    seconds = [rng.randrange(-400, 400) / 4 for _ in range(300)]
    job = deploy(STREAMS["trending_videos_stream"])
    job.deliver(
        [(timestamp_at(second), 1, awkward_tables.make_uuid(1)) for second in seconds]
    )
    job.drain(window=window, slide=slide)
    window_starts = range(-300, 300, slide)
    expected_counts = Counter(
        timestamp_at(start)
        for start in window_starts
        for second in seconds
        if 0 <= second - start < window
    )
    assert_rows_equal(
        job.result().select("window_start", "click_count"),
        list(expected_counts.items()),
    )


def test_duplicate_entries_are_aggregated_before_state_store_lookup(deploy):
    job = deploy(STREAMS["ingest_health_stream"])
    job.deliver([(1, START, None)] * 5000)
    query = job.start(interval=AVAILABLE_NOW)
    query.awaitTermination()
    assert (
        0 < query.lastProgress.stateOperators[0].customMetrics["rocksdbGetCount"] < 10
    )
    assert_rows_equal(job.result(), [(START, 5000, 1, 1, 0)])


def test_deduplication_with_ttl_drops_duplicates_and_keeps_late_entries(deploy):
    job = deploy(STREAMS["telemetry_window_stats_stream"])
    entry = (1, START, make_payload("cell", 1, 1, 1.0))
    job.deliver([entry])
    job.drain(forget_after="1 hour")
    job.deliver([entry, (2, timestamp_at(-(10**8)), make_payload("cell", 1, 1, 3.0))])
    job.drain(forget_after="1 hour")
    assert_rows_equal(job.result(), [(0, 1, 2, 1.0, 3.0, 2.0)])


@pytest.fixture
def counted_state(spark):
    with scoped_settings(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": True}
    ):
        yield


def test_entry_ids_are_evicted_from_state_after_ttl(deploy, counted_state):
    job = deploy(STREAMS["ingest_health_stream"])
    for entry_id in range(3):
        job.deliver([(entry_id, START, None)])
        query = job.start(interval=AVAILABLE_NOW, forget_after="10 milliseconds")
        query.awaitTermination()
        time.sleep(0.05)
    assert 0 < query.lastProgress.stateOperators[0].numRowsTotal < 3
    assert_rows_equal(job.result(), [(START, 3, 3, 3, 0)])


def test_feeds_are_matched_across_batches_without_state(deploy):
    job = deploy(STREAMS["two_feed_count_join_stream"])
    job.deliver(
        [
            (timestamp_at(0), 1, "value"),
            (timestamp_at(3600), 1, "value"),
            (timestamp_at(3600), 2, "value"),
        ]
    )
    job.deliver([(timestamp_at(3), 2, "value")])
    query = job.start(interval=AVAILABLE_NOW)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert_rows_equal(
        job.result(), [(timestamp_at(0), "value", 2), (timestamp_at(3600), "value", 2)]
    )


def test_trending_keeps_no_state_for_unknown_videos(deploy, counted_state):
    job = deploy(STREAMS["trending_videos_stream"])
    job.deliver(
        [
            (timestamp_at(300), 1, line)
            for line in [awkward_tables.make_uuid(1), *map(str, range(5000))]
        ]
    )
    query = job.start(interval=AVAILABLE_NOW)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_deduplication_state_stores_only_entry_ids_and_timestamps(spark, deploy):
    job = deploy(STREAMS["telemetry_window_stats_stream"])
    job.deliver([(1, START, make_payload("cell", 1, 1, 1.0))])
    job.drain()
    state_schema = (
        spark.read.format("statestore").load(f"{job.target}/checkpoint").schema
    )
    assert state_schema["key"].dataType.names == ["entry_id"]
    assert {field.dataType.typeName() for field in state_schema["value"].dataType} == {
        "timestamp"
    }


def test_trending_watermark_evicts_old_windows_and_keeps_their_rankings(
    deploy, counted_state
):
    job = deploy(STREAMS["trending_videos_stream"])
    for second in (300, 7500):
        job.deliver([(timestamp_at(second), 1, awkward_tables.make_uuid(1))])
        query = job.start(interval=AVAILABLE_NOW, close_after="1 minute")
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert_matches_sql(job.result(), "trending_videos_stream", job.delivered_tables())

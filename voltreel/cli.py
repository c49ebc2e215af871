"""The command line: run a job, start a live stream, and read or compact a stream's table."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voltreel import plans
from voltreel.operators.readings import (
    line_readings_table,
    live_wide_table,
    readings_table,
)
from voltreel.session import build_session
from voltreel.sources.feeds import FILES_PER_BATCH, read_feed_stream, read_record_lines
from voltreel.sources.schemas import SCHEMAS
from voltreel.storage.tables import VersionedTable
from voltreel.streaming import clicks, lines, telemetry
from voltreel.streaming.runner import (
    TRIGGER_INTERVAL_SECONDS,
    COMPACTION_SECONDS,
    AVAILABLE_NOW,
    tend,
)


class StreamSpec(NamedTuple):
    """A streaming job definition. ``source_table`` names the input schema (None for raw lines)."""

    source_table: str | None
    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    table: Callable[[SparkSession, str], VersionedTable]
    quarantine: Callable[[SparkSession, str], VersionedTable] | None = None


STREAMS = {
    "telemetry": StreamSpec(
        "device_log",
        telemetry.start_ingest,
        telemetry.read_readings,
        readings_table,
        telemetry.entry_quarantine,
    ),
    "telemetry-lines": StreamSpec(
        None,
        telemetry.start_line_ingest,
        telemetry.read_line_readings,
        line_readings_table,
        telemetry.line_quarantine,
    ),
    "wide-telemetry": StreamSpec(
        "device_log",
        telemetry.start_wide_ingest,
        telemetry.read_wide,
        live_wide_table,
        telemetry.entry_quarantine,
    ),
    "overheat-alarms": StreamSpec(
        "device_log",
        telemetry.start_overheat_alarms,
        telemetry.read_overheat_alarms,
        telemetry.hot_slots_table,
    ),
    "fleet-state": StreamSpec(
        "device_log",
        telemetry.start_fleet_state,
        telemetry.read_fleet_state,
        telemetry.fleet_state_table,
    ),
    "hourly-stats": StreamSpec(
        "device_log",
        telemetry.start_hourly_stats,
        telemetry.read_hourly_stats,
        telemetry.hourly_stats_table,
    ),
    "ingest-health": StreamSpec(
        "device_log",
        telemetry.start_health_monitor,
        telemetry.read_health,
        telemetry.health_table,
    ),
    "clicks": StreamSpec(
        "click_feed",
        clicks.start_click_ingest,
        clicks.read_clicks,
        clicks.clicks_table,
        clicks.click_quarantine,
    ),
    "click-counts": StreamSpec(
        "click_feed",
        clicks.start_titled_counts,
        clicks.read_titled_counts,
        clicks.titled_counts_table,
    ),
    "unknown-clicks": StreamSpec(
        "click_feed",
        clicks.start_unknown_clicks,
        clicks.read_unknown_clicks,
        clicks.unknown_clicks_table,
    ),
    "trending": StreamSpec(
        "click_feed", clicks.start_trending, clicks.read_trending, clicks.chart_table
    ),
    "running-totals": StreamSpec(
        "click_feed",
        lines.start_running_totals,
        lines.read_running_totals,
        lines.running_totals_table,
    ),
    "feed-matches": StreamSpec(
        "click_feed",
        lines.start_feed_matches,
        lines.read_feed_matches,
        lines.feed_matches_table,
    ),
    "word-counts": StreamSpec(
        "text_feed",
        lines.start_word_counts,
        lines.read_word_counts,
        lines.word_counts_table,
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if ``spark`` is not provided."""
    command = _build_parser().parse_args(argv)
    if command.action == "list":
        for name in plans.__all__:
            print(f"{name:32}{inspect.getdoc(getattr(plans, name)).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("voltreel").setLevel(logging.INFO)
    handlers = {"run": _run, "stream": _stream, "read": _read, "compact": _compact}
    handlers[command.action](
        spark or build_session(f"voltreel {command.name}"), command
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltreel", description=__doc__)
    subparsers = parser.add_subparsers(dest="action", required=True)
    subparsers.add_parser("list", help="name and describe every job")
    run = subparsers.add_parser("run", help="run a job over a data folder")
    stream = subparsers.add_parser("stream", help="start a stream, or resume it")
    read = subparsers.add_parser("read", help="read a stream's results so far")
    compact = subparsers.add_parser(
        "compact", help="merge a stream's table; list unused folders"
    )

    run.add_argument("name", choices=plans.__all__, metavar="job")
    run.add_argument(
        "--data", required=True, help="folder with the tables as <name>.parquet"
    )

    for subparser in (stream, read, compact):
        subparser.add_argument("name", choices=STREAMS)
        subparser.add_argument(
            "--target", required=True, help="folder of the stream's table"
        )
    stream.add_argument(
        "--source", required=True, help="folder, kafka:// or socket:// address"
    )
    stream.add_argument("--second-source", help="the other feed, for feed-matches")
    stream.add_argument(
        "--format", default="parquet", choices=["parquet", "json", "text"]
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--videos", help="the catalogue as Parquet, for streams that need it"
    )
    stream.add_argument(
        "--interval",
        type=float,
        default=TRIGGER_INTERVAL_SECONDS,
        help="seconds per batch",
    )
    stream.add_argument(
        "--compact-every", type=int, default=COMPACTION_SECONDS, help="seconds"
    )
    stream.add_argument(
        "--drain", action="store_true", help="stop when the source is worked off"
    )

    for subparser in (run, read):
        subparser.add_argument(
            "--where", help="a SQL condition on the rows of the result"
        )
        subparser.add_argument(
            "--output", help="new folder for the result, in place of showing it"
        )
    for subparser in (run, stream):
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a keyword argument of the job; numbers, booleans and lists are JSON",
        )
    return parser


def _run(spark: SparkSession, command: argparse.Namespace) -> None:
    job = getattr(plans, command.name)
    _write_or_show(
        _call_job(job, command.set, spark=spark, data_dir=command.data), command
    )


def _stream(spark: SparkSession, command: argparse.Namespace) -> None:
    stream = STREAMS[command.name]
    options = {
        "file_format": command.format,
        "files_per_batch": command.files_per_batch,
    }
    sources = {"source": command.source, "second_source": command.second_source}
    inputs = {
        name: (
            read_feed_stream(spark, address, stream.source_table, **options)
            if stream.source_table
            else read_record_lines(spark, address, command.files_per_batch)
        )
        for name, address in sources.items()
        if address
    }
    if command.videos:
        inputs["videos"] = spark.read.schema(SCHEMAS["videos"]).parquet(command.videos)
    interval = AVAILABLE_NOW if command.drain else command.interval
    query = _call_job(
        stream.start, command.set, target=command.target, interval=interval, **inputs
    )
    tend(query, _get_target_tables(spark, command), command.compact_every)


def _read(spark: SparkSession, command: argparse.Namespace) -> None:
    _get_existing_table(spark, command)
    _write_or_show(STREAMS[command.name].read(spark, command.target), command)


def _compact(spark: SparkSession, command: argparse.Namespace) -> None:
    for table in _get_target_tables(spark, command):
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _get_target_tables(
    spark: SparkSession, command: argparse.Namespace
) -> list[VersionedTable]:
    table = _get_existing_table(spark, command)
    quarantine = STREAMS[command.name].quarantine
    return [table, quarantine(spark, command.target)] if quarantine else [table]


def _get_existing_table(
    spark: SparkSession, command: argparse.Namespace
) -> VersionedTable:
    error_message = f"voltreel: {command.target} holds no table of {command.name}"
    try:
        table = STREAMS[command.name].table(spark, command.target)
    except ValueError as error:
        raise SystemExit(f"{error_message}: {error}") from error
    if not table.version():
        raise SystemExit(error_message)
    return table


def _write_or_show(df: DataFrame, command: argparse.Namespace) -> None:
    if command.where:
        df = df.filter(command.where)
    if command.output:
        df.write.parquet(command.output)
    else:
        df.show(truncate=60)


def _call_job(job: Callable[..., Any], overrides: Sequence[str], **kwargs: Any) -> Any:
    """Call a job with ``NAME=VALUE`` overrides; exit if the arguments fail to parse or bind."""
    signature = inspect.signature(job)
    try:
        for name, _, raw_value in (override.partition("=") for override in overrides):
            parameter = signature.parameters.get(name)
            is_string = parameter is None or parameter.annotation.startswith("str")
            kwargs[name] = raw_value if is_string else json.loads(raw_value)
        signature.bind(**kwargs)
    except (TypeError, ValueError) as error:
        raise SystemExit(f"voltreel: {job.__name__}: {error}") from error
    return job(**kwargs)

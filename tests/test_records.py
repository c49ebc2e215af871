"""Test raw device record parsing against a plain Python reference parser."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import coalesce, concat_ws

from tests.awkward_tables import PAYLOADS, START, TABLES
from tests.support import (
    assert_rows_equal,
    make_df,
    make_payload,
    get_physical_plan,
    write_tables,
)
from voltreel import plans
from voltreel.operators.records import parse_log, valid_entries
from voltreel.plans.telemetry.log import compact_log
from voltreel.sources.schemas import SCHEMAS
from voltreel.sources.tables import read_table


def make_log_df(spark, payloads):
    return make_df(
        spark,
        [(n, START, text) for n, text in enumerate(payloads)],
        SCHEMAS["device_log"],
    )


def parse(text):
    if text is None:
        return "missing"
    fields = re.sub(r"[\[\]'u]", "", text).split(",")
    while fields and not fields[-1]:
        fields.pop()
    if len(fields) != 3:
        return "field_count"
    device, time, packet = (field.strip(bytes(range(33)).decode()) for field in fields)
    if not device:
        return "device_id"
    if not re.fullmatch(r"[+-]?[0-9]+", time) or not -(2**31) <= int(time) < 2**31:
        return "sample_time"
    if not re.fullmatch(r"[0-9a-fA-F]{20,}", packet):
        return "packet"
    return f"{device},{int(time)},{packet}"


def test_parser_matches_reference_on_corrupt_records(spark):
    # Generate synthetic corruption by inserting and replacing characters at random.
    rng = random.Random(2)
    payloads = list(PAYLOADS)
    for _ in range(4000):
        characters = list(make_payload(rng.choice(["u", "pump"]), 170_000_000, 1, 2.5))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(characters) + 1)
            random_char = rng.choice(",, \n\0u'[+-9Fgé😀")
            characters[position : position + rng.randrange(2)] = random_char
        payloads.append("".join(characters))

    outcome = coalesce("reason", concat_ws(",", "device_id", "sample_time", "packet"))
    expected = list(enumerate(map(parse, payloads)))
    assert_rows_equal(
        parse_log(make_log_df(spark, payloads)).select("entry_id", outcome), expected
    )
    outcomes = {outcome for _, outcome in expected}
    assert outcomes >= {"missing", "field_count", "device_id", "sample_time", "packet"}


def test_strips_u_from_device_ids_unless_intact_ids_is_set(spark):
    log = make_log_df(
        spark, [make_payload(device, 1, 1, 1.0) for device in ["unit1", "psu", "a-u"]]
    )
    assert_rows_equal(
        valid_entries(parse_log(log)).select("device_id"), [("nit1",), ("ps",), ("a-",)]
    )
    intact = valid_entries(parse_log(log, intact_ids=True))
    assert_rows_equal(intact.select("device_id"), [("unit1",), ("psu",), ("a-u",)])


def test_payload_is_split_once_despite_downstream_filters(spark, tmp_path):
    log = read_table(spark, write_tables(tmp_path), "device_log")
    entries = valid_entries(parse_log(log)).filter("data_type = 1 AND sample_time > 0")
    assert get_physical_plan(entries).count("split(") == 1


def test_archive_preserves_negative_zero(spark, tmp_path):
    log = [(1, START, make_payload("a", 1, 1, -0.0))] * 2
    (row,) = plans.telemetry_decode_archive(
        spark, write_tables(tmp_path, device_log=log)
    ).collect()
    assert repr(row.data_value) == "-0.0"


def test_log_compaction_preserves_replay_result_and_is_idempotent(spark, tmp_path):
    original_dir = write_tables(tmp_path / "original", device_log=TABLES["device_log"])
    compacted = plans.telemetry_log_compaction(spark, original_dir).drop(
        "superseded_count"
    )
    replay_dir = write_tables(tmp_path / "replay", device_log=compacted.collect())

    expected = plans.telemetry_ingest_stream(spark, original_dir).collect()
    assert_rows_equal(plans.telemetry_ingest_stream(spark, replay_dir), expected)
    assert_rows_equal(
        compact_log(compacted), [(*row, 0) for row in compacted.collect()]
    )

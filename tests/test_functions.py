"""Test column expressions against plain Python reference results."""

from __future__ import annotations

import math
import random
import struct
import uuid
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import crc8, make_df
from voltreel.functions import numbers, packets, text, times, uuids


@pytest.fixture
def evaluate(spark):
    def run(expression, data_type, values):
        df = make_df(spark, list(enumerate(values)), f"position int, value {data_type}")
        results = df.select("position", expression(col("value"))).collect()
        return [result for _, result in sorted(results)]

    return run


def test_split_drops_only_trailing_empty_fields(evaluate):
    cases = {
        "a,b,,": ["a", "b"],
        ",a,,b": ["", "a", "", "b"],
        ",,": [],
        "": [""],
        None: None,
    }
    assert evaluate(lambda c: text.split_fields(c, ","), "string", cases) == list(
        cases.values()
    )


def test_split_treats_separator_as_literal(evaluate):
    assert evaluate(lambda c: text.split_fields(c, "."), "string", ["a.b\n."]) == [
        ["a", "b\n"]
    ]
    with pytest.raises(ValueError):
        text.split_fields(col("value"), "d")


def test_integers_are_parsed_strictly(evaluate):
    valid = {"+007": 7, "-2147483648": -(2**31), "0" * 40 + "1": 1}
    invalid = ["2147483648", "1.0", " 1", "1\n", "", "+", "٣", "1e3", None]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert evaluate(text.parse_int, "string", [*valid, *invalid]) == expected


def test_trim_strips_only_code_points_up_to_space(evaluate):
    padded = ["\0\t a b\r\n", "\x7fa\u00a0"]
    assert evaluate(text.trim_blanks, "string", padded) == ["a b", "\x7fa\u00a0"]


def test_sets_are_sorted_by_code_point(evaluate):
    arrays = [["😀", None, "～", "a", "B", "a"], [None], None]
    assert evaluate(text.as_set, "array<string>", arrays) == [
        ["B", "a", "～", "😀"],
        [],
        None,
    ]


@pytest.mark.parametrize(
    "kind, largest", [("float", 3.4028234e38), ("double", 1.7e308)]
)
def test_is_finite_rejects_infinity_and_nan(evaluate, kind, largest):
    values = [-0.0, largest, -largest, math.inf, -math.inf, math.nan, None]
    assert evaluate(numbers.is_finite, kind, values) == [True] * 3 + [False] * 3 + [
        None
    ]


def test_floor_to_multiple_rounds_negative_numbers_down(evaluate):
    values = [-3601, -3600, -1, 0, 3599, 2**62]
    expected = [value // 3600 * 3600 for value in values]
    assert (
        evaluate(lambda c: numbers.floor_to_multiple(c, 3600), "bigint", values)
        == expected
    )


def test_format_mean_rounds_half_away_from_zero(evaluate):
    def reference_mean(total, count):
        tenths = math.floor(Fraction(abs(total), count) * 10 + Fraction(1, 2))
        return f"{'-' * (total < 0)}{tenths // 10}.{tenths % 10}"

    cases = [
        (total, count) for total in range(-120, 121) for count in (1, 3, 20, 40, 1000)
    ]
    cases.append((87 * 10**14 - 1, 20 * 10**14))
    means = evaluate(
        lambda c: numbers.format_mean(c[0], c[1]), "array<bigint>", [*cases, (0, 0)]
    )
    assert means == [reference_mean(*case) for case in cases] + [None]


def test_packet_fields_match_struct_unpack(evaluate):
    rng = random.Random(1)
    edge_cases = [
        0,
        1,
        0x7FFFFF,
        0x800000,
        0x7F7FFFFF,
        0x7F800000,
        0x7F800001,
        0x7FC00000,
    ]
    words = [sign | bits for bits in edge_cases for sign in (0, 2**31)]
    words += [rng.getrandbits(32) for _ in range(5000)]
    raw_packets = [
        rng.randbytes(5) + struct.pack("<I", w) + rng.randbytes(2) for w in words
    ]

    def decode_fields(packet):
        value = packets.float_from_bits(packets.packet_value_bits(packet))
        checksums = packets.packet_crc(packet), packets.expected_crc(packet)
        return F.struct(packets.packet_type(packet), value, *checksums)

    hex_packets = [
        data.hex().upper() if data[0] % 2 else data.hex() for data in raw_packets
    ]
    decoded = evaluate(decode_fields, "string", hex_packets)
    expected = [
        (*struct.unpack("<4xbfBx", data), crc8(data[:9])) for data in raw_packets
    ]
    # Unlike ==, comparing reprs distinguishes -0.0 from 0.0 and treats NaNs as equal.
    assert [repr(tuple(row)) for row in decoded] == [repr(row) for row in expected]


def test_crc_matches_standard_check_value(evaluate):
    assert evaluate(packets.expected_crc, "string", [b"123456789\0".hex()]) == [0xF4]


def test_is_uuid_requires_full_match(evaluate):
    valid = "0123abcd-ABCD-4000-8000-00000000beef"
    invalid = [
        f"{valid}\n",
        f" {valid}",
        valid[:-1],
        valid.replace("-", ""),
        "1-1-1-1-1",
        "",
        None,
    ]
    assert evaluate(uuids.is_uuid, "string", [valid, *invalid]) == [True] + [
        False
    ] * len(invalid)


def test_time_uuid_encodes_timestamp_and_writer_id(evaluate):
    cases = [(0, 0), (17_000_000_001_234_567, 5), (17_000_000_001_234_567, 2**54 - 1)]
    uuid_strings = evaluate(
        lambda c: uuids.time_uuid(c[0], c[1]), "array<bigint>", cases
    )
    for (ticks, writer_id), uuid_string in zip(cases, uuid_strings):
        parsed = uuid.UUID(uuid_string)
        assert (str(parsed), parsed.version, parsed.variant) == (
            uuid_string,
            1,
            uuid.RFC_4122,
        )
        seconds_before_epoch = (
            datetime(1970, 1, 1) - datetime(1582, 10, 15)
        ).days * 86_400
        assert parsed.time == ticks + seconds_before_epoch * 10**7
        assert (parsed.clock_seq << 40) + parsed.node % 2**40 == writer_id


def test_timestamp_conversions_ignore_session_time_zone(evaluate):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 58, 500_000),
    ]
    seconds = [Decimal("1710037800.000001"), Decimal("-1.5")]
    assert evaluate(times.epoch_seconds, "timestamp_ntz", timestamps) == seconds
    result = evaluate(
        lambda c: times.to_utc_time(times.to_instant(c)), "timestamp_ntz", timestamps
    )
    assert result == timestamps

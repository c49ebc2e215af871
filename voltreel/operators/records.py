"""Parse raw device records such as ``[u'cell-15', u'1706469526', u'a51cb6a8017b149c41e2']``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    least,
    lit,
    regexp_replace,
    rtrim,
    size,
    split,
    substring,
    substring_index,
    trim,
    when,
)

from voltreel.functions import packets
from voltreel.functions.evaluation import with_pushdown_barrier
from voltreel.functions.text import delete_characters, parse_int, trim_blanks
from voltreel.functions.times import epoch_seconds

# Characters surrounding the fields in the repr of a list of Python 2 strings.
LIST_DELIMITERS = "[]'"
UNICODE_PREFIX = "u"

# Maximum difference between sample time and arrival time for an entry to count as on time.
CLOCK_TOLERANCE_SECONDS = 60

REJECTS_SCHEMA = (
    "entry_id bigint, received_at timestamp_ntz, payload string, reason string"
)

_FIELDS = ["device_id", "time_text", "packet"]


def parse_log(log_df: DataFrame, *, intact_ids: bool = False) -> DataFrame:
    """Split and decode the ``payload`` of each log entry. Supports streaming DataFrames.

    ``reason`` is null for a valid payload and otherwise names the first failed check. Valid
    entries get the reading columns, the ``packet`` and the raw ``value_bits``.

    By default, cleanup removes every lower-case ``u``, so ``unit1`` is stored as ``nit1``. This
    matches the ids in existing tables. With ``intact_ids``, a ``u`` is removed only when it
    prefixes a quoted field.
    """
    reason = (
        when(col("payload").isNull(), "missing")
        .when(col("field_count") != len(_FIELDS), "field_count")
        .when(col("device_id") == "", "device_id")
        .when(col("sample_time").isNull(), "sample_time")
        .when(~packets.is_packet(col("packet")), "packet")
    )
    validated_fields = with_pushdown_barrier(
        "device_id", "sample_time", "packet", reason.alias("reason")
    )
    valid_packet = when(col("reason").isNull(), col("packet"))
    return (
        _split_payload_fields(log_df, intact_ids)
        .withColumn("sample_time", parse_int(col("time_text")).cast("bigint"))
        .select(*log_df.columns, validated_fields)
        .withColumns(
            {
                "data_type": packets.packet_type(valid_packet),
                "value_bits": packets.packet_value_bits(valid_packet),
                "data_crc": packets.packet_crc(valid_packet),
            }
        )
        .withColumn("data_value", packets.float_from_bits(col("value_bits")))
    )


def valid_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the valid entries of a parsed log, including redeliveries."""
    return parsed_df.filter(col("reason").isNull())


def rejected_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid entries of a parsed log with their reasons, including redeliveries."""
    return parsed_df.filter(col("reason").isNotNull())


def clear_valid_payloads(parsed_df: DataFrame) -> DataFrame:
    """Shrink a parsed log for caching by keeping raw payloads only for invalid entries."""
    rejected_payload = when(col("reason").isNotNull(), col("payload"))
    return parsed_df.withColumn("payload", rejected_payload).drop(
        "packet", "value_bits"
    )


def delivery_delay() -> Column:
    """Return a valid entry's delay from sample time to arrival, in fractional seconds."""
    return epoch_seconds(col("received_at")) - col("sample_time")


def extract_raw_device_id(payload: Column) -> Column:
    """Extract the device id as sent, preserving every ``u`` except the unicode literal prefix."""
    id_field = regexp_replace(substring_index(payload, ",", 1), r"\A([^']*)u'", "$1")
    return trim_blanks(delete_characters(id_field, LIST_DELIMITERS))


def _split_payload_fields(log_df: DataFrame, intact_ids: bool) -> DataFrame:
    """Add the cleaned fields and ``field_count``, capped at the expected count plus one."""
    if intact_ids:
        unprefixed = regexp_replace("payload", r"((?:\A|,)[\[\x00- ]*+)u'", "$1")
    else:
        unprefixed = delete_characters(col("payload"), UNICODE_PREFIX)
    text = rtrim(delete_characters(unprefixed, LIST_DELIMITERS), lit(","))
    fields = {name: trim(get("pieces", index)) for index, name in enumerate(_FIELDS)}
    return (
        log_df.withColumn("pieces", split(text, ",", len(_FIELDS) + 1))
        .withColumns({"field_count": size("pieces"), **fields})
        .withColumns({name: _trim_if_needed(col(name)) for name in _FIELDS})
    )


def _trim_if_needed(text: Column) -> Column:
    """Apply ``trim_blanks`` conditionally; it is slow and rarely needed after trimming spaces."""
    needs_trim = least(text, substring(text, -1, 1)) < "!"
    return when(needs_trim, trim_blanks(text)).otherwise(text)

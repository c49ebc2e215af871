"""Jobs that process a CSV catalogue export and a list of ``Title, YYYY`` lines.

Each job reads from the ``file_lines`` table, or from a plain text file if ``text_path`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    split,
    try_element_at,
    when,
    zeroifnull,
)

from voltreel.functions.evaluation import with_pushdown_barrier
from voltreel.functions.numbers import integer_divide
from voltreel.functions.text import parse_int, split_fields, trim_blanks
from voltreel.functions.uuids import is_uuid
from voltreel.operators.keyed import latest_per_key, upsert
from voltreel.sources.tables import read_lines, read_table
from voltreel.storage.scratch import cached, materialize, output_path
from voltreel.storage.tables import quarantine, writable_copy

EXPORT_FILE = "videos.csv"
EXPORT_FIELDS = ["video_id", "title", "release_year", "video_type", "mpaa_rating"]
TITLES_FILE = "titles.txt"
YEAR_SUFFIX_LENGTH = len(", YYYY")


def listed_titles_of_year(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2010,
    genres: Sequence[str] = ("Animation", "Family"),
    text_path: str | None = None,
) -> DataFrame:
    """Filter the title list by year and tag each entry with a fixed set of genres."""
    last_field = try_element_at(split_fields(col("line"), ","), lit(-1))
    return (
        read_lines(spark, data_dir, TITLES_FILE, text_path)
        .filter(parse_int(trim_blanks(last_field)) == year)
        .select("line_id", "line", lit(sorted(set(genres))).alias("genres"))
    )


def listed_title_length_stats(
    spark: SparkSession, data_dir: str, *, text_path: str | None = None
) -> DataFrame:
    """Compute the total and mean length of the titles in the title list."""
    lengths = (
        read_lines(spark, data_dir, TITLES_FILE, text_path)
        .select((length("line") - YEAR_SUFFIX_LENGTH).alias("length"))
        .filter(col("length") >= 0)
    )
    return lengths.agg(
        count("*").alias("title_count"),
        zeroifnull(F.sum("length")).alias("total_length"),
        integer_divide(F.sum("length"), count("*")).alias("whole_mean_length"),
        avg("length").alias("mean_length"),
    )


def csv_field_count(
    spark: SparkSession, data_dir: str, *, text_path: str | None = None
) -> DataFrame:
    """Count how often each field value occurs in the export, skipping each line's first field."""
    return (
        read_lines(spark, data_dir, EXPORT_FILE, text_path)
        .select(posexplode(split_fields(col("line"), ",")).alias("position", "word"))
        .filter(col("position") > 0)
        .groupBy("word")
        .agg(count("*").alias("word_count"))
    )


def csv_catalog_load(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    text_path: str | None = None,
) -> DataFrame:
    """Validate the export and upsert each video's last valid line into a copy of the video table.

    Invalid lines are quarantined. The ``outcome`` column records whether this run inserted,
    updated or kept each video.
    """
    source = read_table(spark, data_dir, "videos")
    table = writable_copy(source, output_path(spark, target, "videos"))
    with cached(
        parse_export(read_lines(spark, data_dir, EXPORT_FILE, text_path))
    ) as lines:
        quarantine(table, "lines", lines.dropna(subset="reason").drop(*EXPORT_FIELDS))
        valid_records = lines.filter(col("reason").isNull()).select(
            "line_id", *EXPORT_FIELDS
        )
        latest_records = materialize(
            latest_per_key(valid_records, ["video_id"], "line_id")
        )
    existing = table.read()
    table.replace(upsert(existing, latest_records, ["video_id"]))

    outcomes = (
        latest_records.select("video_id")
        .join(
            existing.select("video_id", lit("updated").alias("outcome")),
            "video_id",
            "left",
        )
        .fillna({"outcome": "inserted"})
    )
    loaded = table.read().select(EXPORT_FIELDS)
    return loaded.join(outcomes, "video_id", "left").fillna({"outcome": "kept"})


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse each line into five columns (null if empty) and add a ``reason`` for invalid lines.

    The export has no quoting, so quotes are literal characters and every comma is a delimiter.
    """
    fields = {
        name: nullif(get("fields", i), lit("")) for i, name in enumerate(EXPORT_FIELDS)
    }
    reject_reason = (
        when(col("line").isNull(), "missing")
        .when(col("line") == ",".join(EXPORT_FIELDS), "header")
        .when(size("fields") != len(EXPORT_FIELDS), "field_count")
        .when(~is_uuid(fields["video_id"]), "video_id")
        .when(~fields["release_year"].rlike(r"\A[0-9]{4}\z"), "release_year")
    )
    parsed = fields | {
        "video_id": lower(fields["video_id"]),
        "release_year": parse_int(fields["release_year"]),
        "reason": reject_reason,
    }
    return lines.withColumn(
        "fields", split("line", ",", len(EXPORT_FIELDS) + 1)
    ).select(
        *lines.columns,
        with_pushdown_barrier(*(value.alias(name) for name, value in parsed.items())),
    )

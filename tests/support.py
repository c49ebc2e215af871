"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import os
import struct
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltreel.plans.definitions import load_sql_definition
from voltreel.sources.schemas import SCHEMAS


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_df(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(path: Path, table_name: str, rows: Iterable) -> None:
    """Write rows to a Parquet file using the given table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all source tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def crc8(data: bytes) -> int:
    """Compute the CRC-8 checksum of ``data`` using the polynomial x^8 + x^2 + x + 1."""
    remainder = int.from_bytes(data + b"\0", "big")
    while remainder > 0xFF:
        remainder ^= 0x107 << (remainder.bit_length() - 9)
    return remainder


def make_packet(data_type: int, value: float | bytes, crc: int | None = None) -> str:
    """Build a hex-encoded sensor packet with a valid checksum, unless ``crc`` overrides it."""
    value = value if isinstance(value, bytes) else struct.pack("<f", value)
    body = b"\xa5\x1c\x00\x01" + struct.pack("b", data_type) + value
    return (body + bytes([crc8(body) if crc is None else crc])).hex()


def make_payload(
    device_id: str, sample_time: int | str, data_type: int, value: float | bytes
) -> str:
    """Build a raw device record."""
    return f"[u'{device_id}', u'{sample_time}', u'{make_packet(data_type, value)}']"


def assert_rows_equal(
    actual: DataFrame | list, expected: list, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. NaNs are equal; floats use a relative tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(_normalise_value, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that the result's columns, types and rows match the job's SQL definition."""
    expected = connect_duckdb(data_dir).sql(load_sql_definition(job_name))
    actual = result_df.toArrow()
    assert actual.column_names == expected.columns
    assert duckdb.from_arrow(actual).types == expected.types
    assert_rows_equal(actual.to_pylist(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(rows: Iterable, ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def _normalise_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance)
    return left == right

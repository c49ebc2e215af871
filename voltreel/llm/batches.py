"""Helpers for processing Arrow text batches in bounded-size slices within Spark tasks.

Token ids are packed into ``binary`` values as little-endian uint32. Spark can slice, concatenate
and hash these natively, and ``numpy.frombuffer(ids, TOKEN_ID_DTYPE)`` reads them without a copy.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from voltreel.session import get_unset_defaults
from voltreel.storage.shipping import ship_package

TOKEN_ID_DTYPE = np.dtype("<u4")
# Task memory scales with this size or the longest text, regardless of partition size.
SLICE_BYTES = 2 * 2**20
# Spark's default allows document batches of tens of megabytes, in both the JVM and Python.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}


class Broadcastable:
    """Base class for models whose cached properties are rebuilt per worker instead of pickled."""

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not isinstance(getattr(type(self), name, None), cached_property)
        }


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    for key, value in get_unset_defaults(spark, _ARROW_BATCH_CONF).items():
        spark.conf.set(key, value)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of non-null string or binary values.

    ``func`` is broadcast, so any state it builds or caches is reused across a worker's tasks.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slice_by_bytes(values):
                yield broadcast_func.value(values[row_slice])
            _release_unused_memory()

    return arrow_udf(apply, return_type)


def slice_by_bytes(values: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of roughly equal byte size, averaging at most ``target_bytes``."""
    lengths = pc.binary_length(values).to_numpy() + 1
    end_offsets = np.cumsum(lengths)
    total_bytes = int(lengths.sum())
    target_offsets = np.linspace(0, total_bytes, -(-total_bytes // target_bytes) + 1)
    split_points = np.unique(np.searchsorted(end_offsets, target_offsets, side="right"))
    return [slice(start, stop) for start, stop in pairwise(split_points.tolist())]


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the ``len(values) + 1`` offsets that delimit the values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, given in elements, not bytes."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def ids_to_bytes(ids: list[int]) -> bytes:
    """Serialise token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


def add_prefix_and_suffix(
    values: pa.Array, before: bytes = b"", after: bytes = b""
) -> pa.Array:
    """Cast each value to binary, prepend ``before`` and append ``after``."""
    return pc.binary_join_element_wise(before, values.cast(pa.binary()), after, b"")


def _release_unused_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

"""Storage for a corpus as a single entropy-coded stream of token ids, ordered by ``doc_id``.

    <store>/blocks/   one Parquet row per block of whole documents; files and rows are sorted
    <store>/index/    the token offset of each part; written last, so it marks the store complete

A *part* is the range partition of documents written by one task. Consecutive blocks in a part share
a frequency table built from all their token ids, which avoids a second pass over the corpus and
adapts to changes in language. Each block stores that table, its ``rans`` stream and its
checkpoints, so any task can independently decode any block or any segment within it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from voltreel.llm.batches import (
    TOKEN_ID_DTYPE,
    pack_binary_array,
    prepare_workers,
    slice_by_bytes,
    unpack_binary_array,
)
from voltreel.llm.corpus import select_id_and_text
from voltreel.llm.rans import Checkpoint, FrequencyTable
from voltreel.operators.joins import lookup_join

BLOCK_TOKENS = 2**20
BLOCKS_PER_TABLE = 16

_CHECKPOINT_TYPE = pa.struct(
    {
        name: pa.binary() if name == "states" else pa.int64()
        for name in Checkpoint._fields
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "frequencies": pa.binary(),
        "checkpoints": pa.list_(_CHECKPOINT_TYPE),
        "stream": pa.binary(),
    }
)
# Rows are large, so the writer must check its buffer size after every row.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

_Batches = Iterator[pa.RecordBatch]
_Tokenizer = Callable[[pa.Array], pa.Array]


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer: _Tokenizer,
    *,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize rows of ``doc_id`` and ``text`` into a new store. Fail if the store already exists.

    Null text is treated as empty, and a text longer than a block gets its own block. Rows with a
    null id sort first, and rows with duplicate ids are all stored, ordered by text. Empty input
    produces an empty store.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    blocks = (
        select_id_and_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            lambda batches: _encode_partition(
                _tokenize_into_blocks(batches, tokenizer_bc.value, block_tokens)
            ),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
    )
    blocks.write.options(**_WRITE_OPTIONS).parquet(f"{path}/blocks")

    # The unpartitioned window is safe: it sees only one row per task of the write above.
    parts = (
        _read_blocks(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    parts.select("part", part_start.alias("part_start")).write.parquet(f"{path}/index")


def read_tokens(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start`` and binary token ``ids``.

    ``between`` is an inclusive ``doc_id`` range; blocks outside it are not decoded. A corrupt
    block fails the job with ``CorruptBlockError``.
    """
    prepare_workers(spark)
    blocks = _read_blocks(spark, path)
    doc_filter = lit(True)
    if between:
        min_id, max_id = between
        starts_by_max_id = col("first_doc_id").isNull() | (
            col("first_doc_id") <= max_id
        )
        blocks = blocks.where(starts_by_max_id & (col("last_doc_id") >= min_id))
        doc_filter = col("doc_id").between(min_id, max_id)
    index = spark.read.schema("part int, part_start long").parquet(f"{path}/index")
    joined = lookup_join(blocks, index, ["part"])
    return joined.mapInArrow(
        _decode_blocks, "doc_id long, start long, ids binary"
    ).where(doc_filter)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(f"{path}/blocks")


def _tokenize_into_blocks(
    batches: _Batches, tokenizer: _Tokenizer, block_tokens: int
) -> Iterator[tuple]:
    """Yield the document ids, document lengths and token ids of each block."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            doc_ids = batch["doc_id"][row_slice]
            encoded = tokenizer(batch["text"][row_slice])
            for block_slice in slice_by_bytes(
                encoded, block_tokens * TOKEN_ID_DTYPE.itemsize
            ):
                data, offsets = unpack_binary_array(encoded[block_slice])
                yield doc_ids[block_slice].to_pylist(), np.diff(
                    offsets
                ) // TOKEN_ID_DTYPE.itemsize, data.view(TOKEN_ID_DTYPE)


def _encode_partition(blocks: Iterator[tuple]) -> _Batches:
    token_offset = 0
    while block_group := list(islice(blocks, BLOCKS_PER_TABLE)):
        vocab_size = 1 + max(int(ids.max()) for *_, ids in block_group)
        table = FrequencyTable.from_counts(
            sum(np.bincount(ids, minlength=vocab_size) for *_, ids in block_group)
        )
        frequencies = table.to_bytes()
        for doc_ids, lengths, ids in block_group:
            stream, checkpoints = table.encode(ids)
            block = {
                "part": TaskContext.get().partitionId(),
                "start_in_part": token_offset,
                "n_tokens": len(ids),
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "doc_ids": doc_ids,
                "lengths": lengths,
                "frequencies": frequencies,
                "checkpoints": checkpoints,
                "stream": stream,
            }
            yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)
            token_offset += len(ids)


def _decode_blocks(batches: _Batches) -> _Batches:
    load_table = lru_cache(1)(FrequencyTable.from_bytes)
    for batch in batches:
        for row in batch.to_struct_array():
            block = row.as_py()
            table = load_table(block["frequencies"])
            ids = [
                table.decode(block["stream"], Checkpoint(**fields))
                for fields in block["checkpoints"]
            ]
            offsets = np.cumsum([0, *block["lengths"]])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["part_start"]
                    + block["start_in_part"]
                    + offsets[:-1],
                    "ids": pack_binary_array(np.concatenate(ids), offsets).cast(
                        pa.binary()
                    ),
                }
            )

"""Pack tokenized documents into training sequences with as little padding as possible.

    pieces = split_into_pieces(tokenize(documents, tokenizer))
    sequences = assemble_sequences(pack_pieces(pieces))

Only documents longer than a sequence are split. Every row is packed, including those with a null
or duplicate ``doc_id``. Empty input produces no sequences.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from voltreel.llm.batches import TOKEN_ID_DTYPE
from voltreel.storage.scratch import materialize
from voltreel.storage.shipping import ship_package

SEQUENCE_TOKENS = 2048
# Approximate number of pieces packed per task. Each task leaves one sequence partially filled.
PIECES_PER_POOL = 250_000


def split_into_pieces(tokens: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Split each ``doc_id``'s binary ``ids`` into ``piece``, ``start``, ``length`` and ``ids``.

    Every piece after the first has exactly ``capacity`` tokens. Null or empty ids produce no rows.
    """
    num_tokens = (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    last_piece = floor((num_tokens - 1) / capacity).cast("int")
    end = num_tokens - (last_piece - col("piece")).cast("long") * capacity
    start = greatest(end - capacity, lit(0))
    ids = substring(
        "ids",
        start * TOKEN_ID_DTYPE.itemsize + 1,
        (end - start) * TOKEN_ID_DTYPE.itemsize,
    )
    piece_index = explode(when(num_tokens > 0, sequence(lit(0), last_piece)))
    return tokens.select("doc_id", "ids", piece_index.alias("piece")).select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    *,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Rows are hash-partitioned into pools, so each pool reflects the corpus's length distribution.
    Each pool is packed with ``best_two_fit``. Only keys and lengths are sent to the pools; other
    columns are joined back afterwards. Equal lengths are ordered by ``doc_id`` and ``piece``.
    """
    ship_package(pieces.sparkSession)
    content = struct("*").alias("content")
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("row"), content
        )
    )
    num_pools = max(1, -(-indexed.count() // pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("doc_id", "ascending"), ("piece", "ascending"), ("row", "ascending")]
        )
        bins, offsets = best_two_fit(pool["length"].to_pylist(), capacity)
        sequence_ids = bins * num_pools + pool["pool"].to_numpy()
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pool_id = pmod(xxhash64("row"), lit(num_pools)).alias("pool")
    assignments = (
        indexed.select(
            pool_id, "row", "content.doc_id", "content.piece", "content.length"
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, "row long, sequence_id long, offset long")
    )
    return indexed.join(assignments.hint("merge"), "row").select(
        "content.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``lengths``."""
    piece = struct("offset", "doc_id", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("all")
    )
    return sequences.select(
        "sequence_id",
        aggregate("all.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        col("all.doc_id").alias("doc_ids"),
        col("all.length").alias("lengths"),
    )


def best_two_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset using Best-Two-Fit packing (Friesen and Langston, 1991).

    Each bin is filled greedily with the longest items that fit. If it has more than one item, the
    smallest is replaced by the best-fitting pair of unpacked items when that reduces free space.
    """
    if not all(length is not None and 0 <= length <= capacity for length in lengths):
        raise ValueError(f"every length must lie between 0 and {capacity}")
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    unpacked = _UnpackedItems(lengths)
    bin_id = 0
    while unpacked.lengths:
        items, free_space = [], capacity
        while num_fitting := bisect_right(unpacked.lengths, free_space):
            items.append(unpacked.take(unpacked.lengths[num_fitting - 1]))
            free_space -= lengths[items[-1]]
        min_length = lengths[items[-1]]
        if (
            free_space
            and len(items) > 1
            and (pair := unpacked.best_pair(min_length, min_length + free_space))
        ):
            unpacked.put_back(items.pop(), min_length)
            items += map(unpacked.take, pair)
        offset = 0
        for item in items:
            bins[item], offsets[item] = bin_id, offset
            offset += lengths[item]
        bin_id += 1
    return bins, offsets


class _UnpackedItems:
    """Unpacked items indexed by length. ``lengths`` lists distinct lengths in ascending order."""

    def __init__(self, lengths: Sequence[int]):
        self._items = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self._items[lengths[item]].append(item)
        self.lengths = sorted(self._items)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def put_back(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def best_pair(self, lower_bound: int, capacity: int) -> tuple[int, int] | None:
        """Return the two item lengths with the largest sum in (lower_bound, capacity], or None."""
        best = None
        low = 0
        high = bisect_right(self.lengths, capacity) - 1
        while low <= high and lower_bound < capacity:
            shorter = self.lengths[low]
            longer = self.lengths[high]
            if shorter + longer > capacity:
                high -= 1
                continue
            if shorter + longer > lower_bound and (
                low < high or len(self._items[shorter]) > 1
            ):
                best = (longer, shorter)
                lower_bound = shorter + longer
            low += 1
        return best

"""A within-word character 4-gram language model, fitted on a whole corpus.

Characters map to 32 symbols: the word boundary, a to z with accents stripped, and five buckets
for all other letters. The model is therefore a fixed 4 MB table, regardless of corpus size.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltreel.llm.batches import prepare_workers, slice_by_bytes
from voltreel.llm.corpus import sanitise_text
from voltreel.llm.letters import SPACE, code_points, letter_table

NGRAM_ORDER = 4
NUM_SYMBOLS = 32
BOUNDARY_SYMBOL = 0
# A context encodes the preceding symbols in base NUM_SYMBOLS. It is 0 at the start of a word.
NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)

_LATIN_LETTERS = 26
# These code point ranges cover all commonly used variants of a to z.
_LATIN_BLOCKS = (range(0x250), range(0x1E00, 0x1F00), range(0xFF21, 0xFF5B))


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit on ``text`` and return negative log probabilities (nats) by context and symbol."""
    prepare_workers(documents.sparkSession)
    totals = (
        documents.select(sanitise_text())
        .mapInArrow(_count_partition_ngrams, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(NUM_SYMBOLS**NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return compute_smoothed_costs(counts)


def count_ngrams(text: str) -> np.ndarray:
    """Count the occurrences of each symbol 4-gram in the text."""
    symbols = symbol_table().take(code_points(f"{' ' * (NGRAM_ORDER - 1)}{text} "))
    ngrams = np.zeros(len(symbols) - NGRAM_ORDER + 1, np.intp)
    for offset in range(NGRAM_ORDER):
        ngrams *= NUM_SYMBOLS
        ngrams += symbols[offset : offset + len(ngrams)]
    return np.bincount(ngrams, minlength=NUM_SYMBOLS**NGRAM_ORDER)


def compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Convert ``count_ngrams`` output to costs using interpolated Witten-Bell smoothing."""
    ngrams = np.arange(NUM_SYMBOLS**NGRAM_ORDER)
    # Discard context before a word boundary and collapse consecutive boundaries.
    for offset in range(1, NGRAM_ORDER):
        ngrams = np.where(
            ngrams // NUM_SYMBOLS**offset % NUM_SYMBOLS,
            ngrams,
            ngrams % NUM_SYMBOLS**offset,
        )
    within_word_counts = np.bincount(ngrams, counts, len(ngrams))
    within_word_counts[0] = 0

    probs = np.full((1, NUM_SYMBOLS), 1 / NUM_SYMBOLS)
    for context_len in range(NGRAM_ORDER):
        order_counts = within_word_counts.reshape(
            -1, NUM_SYMBOLS**context_len, NUM_SYMBOLS
        ).sum(axis=0)
        num_types = np.maximum(1, np.count_nonzero(order_counts, axis=1, keepdims=True))
        backoff_probs = np.resize(probs, order_counts.shape)
        probs = (order_counts + num_types * backoff_probs) / (
            order_counts.sum(axis=1, keepdims=True) + num_types
        )
    costs = -np.log(probs).astype(np.float32)
    costs[0, BOUNDARY_SYMBOL] = 0
    return costs


@cache
def symbol_table() -> np.ndarray:
    """Return the lookup table from code point to symbol."""
    letters = letter_table()
    fallback_symbols = 1 + _LATIN_LETTERS + letters % (NUM_SYMBOLS - 1 - _LATIN_LETTERS)
    table = np.where(letters == SPACE, BOUNDARY_SYMBOL, fallback_symbols).astype(
        np.uint8
    )
    for code_point in (code_point for block in _LATIN_BLOCKS for code_point in block):
        base = unicodedata.normalize("NFKD", chr(letters[code_point]))[0]
        if "a" <= base <= "z":
            table[code_point] = 1 + ord(base) - ord("a")
    return table


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_SYMBOLS**NGRAM_ORDER, np.int64)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            counts += count_ngrams(" ".join(batch["text"][row_slice].to_pylist()))
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})

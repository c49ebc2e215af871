"""Word-by-word text rewriting, with the expensive conversion cached per distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltreel.llm.batches import pack_binary_array, unpack_binary_array

# Frequent words tend to appear early, so a full cache stops inserting instead of evicting.
MEMO_BYTES = 24 * 2**20
# A word is cached only if its hash slot is free.
SLOTS = 2**21

# Cache misses are converted in chunks of this many words.
_WORDS_PER_CHUNK = 4_096
# Tabulation hashing: a word's hash is the sum of one random number per (position, byte) pair.
_HASH_POSITIONS = 32
_TABULATION_TABLE = np.random.default_rng(0).integers(
    2**32, size=_HASH_POSITIONS * 256, dtype=np.uint32
)


class WordCache:
    """Caches the byte strings that ``convert`` returns for arrays of words.

    Words and results are stored in Arrow arrays, which use a third of the memory of a dict, and
    cached words are never converted to Python objects. Hits are verified against the full word.
    """

    def __init__(self, convert: Callable[[pa.Array], pa.Array]):
        self._convert = convert
        # Free slots point to entry 0, an empty sentinel that matches no word.
        self._entries = np.zeros(SLOTS, np.int32)
        self._words = self._results = pa.array([b""], pa.large_binary())

    def rewrite(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.Array:
        """Convert the words of each unpacked text and concatenate the results.

        ``is_word_start`` is a mask of the bytes at which a new word begins.
        """
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary_array(data, boundaries).dictionary_encode()
        rewritten, word_offsets = unpack_binary_array(
            self._look_up(words.dictionary).take(words.indices)
        )
        return pack_binary_array(
            rewritten, word_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        slots = _hash_words(words) % len(self._entries)
        entries = self._entries[slots]
        results = self._results.take(entries)
        is_miss = pc.not_equal(self._words.take(entries), words)
        if not is_miss.true_count:
            return results
        misses = words.filter(is_miss)
        chunks = (
            misses[i : i + _WORDS_PER_CHUNK]
            for i in range(0, len(misses), _WORDS_PER_CHUNK)
        )
        converted = pa.concat_arrays(
            [
                self._convert(chunk.cast(pa.string())).cast(results.type)
                for chunk in chunks
            ]
        )
        if self._words.nbytes + self._results.nbytes < MEMO_BYTES:
            self._remember(slots[np.asarray(is_miss)], misses, converted)
        return pc.replace_with_mask(results, is_miss, converted)

    def _remember(self, slots: np.ndarray, words: pa.Array, results: pa.Array) -> None:
        insert_indices = np.flatnonzero(self._entries[slots] == 0)
        self._entries[slots[insert_indices]] = len(self._words) + np.arange(
            len(insert_indices)
        )
        self._words = pa.concat_arrays([self._words, words.take(insert_indices)])
        self._results = pa.concat_arrays([self._results, results.take(insert_indices)])


def vectorize_word_function(
    convert: Callable[[str], str | bytes],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap a single-word function so that it applies to an Arrow array of words."""
    return lambda words: pa.array(map(convert, words.to_pylist()), pa.large_binary())


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = unpack_binary_array(words)
    positions = np.arange(len(data), dtype=np.uint32)
    positions -= np.repeat(offsets[:-1].astype(np.uint32), np.diff(offsets))
    byte_hashes = _TABULATION_TABLE.take(
        (positions & (_HASH_POSITIONS - 1)) << 8 | data
    )
    return np.add.reduceat(byte_hashes, offsets[:-1], dtype=np.uint32)

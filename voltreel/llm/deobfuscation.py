"""Restore words obfuscated with leetspeak, spacing or repeated letters.

The observed text is modelled as the output of a noisy channel. Each character has a few candidate
decodings, each with a channel cost, which together form a lattice. The Viterbi algorithm finds
the path with the lowest combined channel and ``character_model`` cost, so ``1d10t``,
``i d i o t`` and ``idiooot`` all become ``idiot`` while ``2024`` is unchanged.
"""

from __future__ import annotations

import re
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from voltreel.llm.batches import (
    Broadcastable,
    add_prefix_and_suffix,
    make_text_udf,
    unpack_binary_array,
)
from voltreel.llm.character_model import (
    BOUNDARY_SYMBOL,
    NUM_CONTEXTS,
    NGRAM_ORDER,
    NUM_SYMBOLS,
    symbol_table,
)
from voltreel.llm.corpus import select_id_and_text
from voltreel.llm.word_memo import WordCache, vectorize_word_function

# Maps each leetspeak character to its candidate letters.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
SEPARATORS = " .-_*"
# Soft hyphen, zero-width space, word joiner and byte order mark.
INVISIBLE_CHARS = "\u00ad\u200b\u2060\ufeff"

# Channel model costs, as negative log probabilities.
LEET_COST = 1.5
SEPARATOR_COST = 1.5
REPEAT_COST = 6.5
# Separators between spaced-out letters are rarely real word boundaries.
INTENDED_GAP_COST = 2.0
# The language model only covers letters, so literal digits and punctuation need their own costs.
DIGIT_COST = 5.0
SIGN_COST = 1.0

_CONTEXT_LENGTH = NGRAM_ORDER - 1
_SPAN_CACHE_SIZE = 2**17
_OTHER, _SPACE, _LEET_SIGN, _ALPHANUMERIC = range(4)
_LETTER = re.compile(r"[^\W\d_]")
_REPEATED_LETTER_PATTERN = re.compile(r"([^\W\d_])\1\1\1+")
# Cap run length: a long line of asterisks would otherwise keep hundreds of paths active.
_REPEATED_CHAR_PATTERN = re.compile(r"((.)\2{11})\2+")
_STRIP_INVISIBLE_TABLE = str.maketrans("", "", INVISIBLE_CHARS)


def _ambiguous_char_pattern(group_name: str) -> str:
    """Build a regex that matches a character with multiple candidate decodings."""
    leet = re.escape("".join(LEET))
    separators = re.escape(SEPARATORS)
    return rf"[{leet}]|(?<=\S)[{separators}](?=\S)|(?<=(?P<{group_name}>\w))(?P={group_name})"


# Paths converge after ``_CONTEXT_LENGTH`` unambiguous characters, so spans decode independently.
_AMBIGUOUS_SPAN_PATTERN = re.compile(
    rf"(?:(?:{_ambiguous_char_pattern('a')})(?:.{{,{_CONTEXT_LENGTH - 1}}}?(?={_ambiguous_char_pattern('b')}))?)+"
)


class Deobfuscator(Broadcastable):
    """Decodes each text to its most likely unobfuscated form, in lowercase."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs.ravel()

    def __call__(self, texts: pa.Array) -> pa.Array:
        # Append a newline so that context does not leak from one text into the next.
        data, offsets = unpack_binary_array(
            add_prefix_and_suffix(pc.utf8_lower(texts), after=b"\n")
        )
        restored = self._memo.rewrite(data, offsets, _mark_segment_starts(data))
        return pc.binary_slice(restored, 0, -1).cast(pa.string())

    def restore_segment(self, segment: str) -> str:
        """Deobfuscate a lowercase, possibly spaced-out word. Skips decoding if it has no letters.

        Before decoding, runs are capped at three for letters and twelve for other characters.
        """
        if not segment.isascii():
            segment = segment.translate(_STRIP_INVISIBLE_TABLE)
        if not (_AMBIGUOUS_SPAN_PATTERN.search(segment) and _LETTER.search(segment)):
            return segment
        segment = _REPEATED_CHAR_PATTERN.sub(
            r"\1", _REPEATED_LETTER_PATTERN.sub(r"\1\1\1", segment)
        )

        def decode_span(match: re.Match) -> str:
            start, end = match.span()
            left_context = segment[max(0, start - _CONTEXT_LENGTH) : start]
            return self._remembered_path(
                left_context, match[0], segment[end : end + _CONTEXT_LENGTH]
            )

        return _AMBIGUOUS_SPAN_PATTERN.sub(decode_span, segment)

    def best_path(self, left_context: str, span: str, right_context: str) -> str:
        """Return the lowest-cost Viterbi decoding of ``span`` given fixed surrounding context."""
        observed = left_context + span
        lattice = [
            *([(char, 0.0)] for char in left_context),
            *(
                get_char_candidates(observed, i)
                for i in range(len(left_context), len(observed))
            ),
            *([(char, 0.0)] for char in f"{right_context} "[:_CONTEXT_LENGTH]),
        ]
        symbols = symbol_table().data
        costs = self._costs.data
        # Best path per context, stored as (cost, output as a chain of backpointers).
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for candidates in lattice:
            next_paths: dict[int, tuple[float, tuple]] = {}
            for context, (path_cost, backpointer) in paths.items():
                for candidate, channel_cost in candidates:
                    state, cost = context, path_cost + channel_cost
                    if candidate:
                        symbol = symbols[ord(candidate)]
                        ngram = context * NUM_SYMBOLS + symbol
                        state = 0 if symbol == BOUNDARY_SYMBOL else ngram % NUM_CONTEXTS
                        cost += costs[ngram]
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (backpointer, candidate)
            paths = next_paths

        _, backpointer = min(paths.values(), key=lambda path: path[0])
        reversed_chars = []
        while backpointer:
            backpointer, candidate = backpointer
            reversed_chars.append(candidate)
        return "".join(reversed_chars[::-1][len(left_context) : len(observed)])

    @cached_property
    def _remembered_path(self):
        return lru_cache(_SPAN_CACHE_SIZE)(self.best_path)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(vectorize_word_function(self.restore_segment))


def get_char_candidates(observed: str, index: int) -> list[tuple[str, float]]:
    """Return ``(candidate, cost)`` pairs for a character. An empty candidate deletes it."""
    char = observed[index]
    previous = observed[max(0, index - 1) : index]
    is_third_in_run = index > 1 and char == previous == observed[index - 2]
    # A run of three is assumed to be elongated, equally likely from a single or double letter.
    is_elongated = (
        is_third_in_run or char == previous == observed[index + 1 : index + 2]
    )
    is_spaced_out = (
        char in SEPARATORS
        and char != previous
        and (
            observed[index + 2 : index + 3] == char
            or index > 2
            and observed[index - 2] == char
        )
    )
    candidates = [(letter, LEET_COST) for letter in LEET.get(char, "")]
    if char.isalpha():
        candidates.append((char, REPEAT_COST if is_third_in_run else 0.0))
    elif char.isdigit():
        candidates.append((char, DIGIT_COST))
    elif is_spaced_out:
        candidates.append((char, INTENDED_GAP_COST))
    else:
        candidates.append((char, 0.0 if char in (" ", previous) else SIGN_COST))
    if char in SEPARATORS:
        candidates.append(("", 0.0 if is_spaced_out else SEPARATOR_COST))
    elif char == previous:
        candidates.append(("", 0.0 if is_elongated else REPEAT_COST))
    return candidates


def deobfuscate_documents(
    documents: DataFrame, deobfuscator: Deobfuscator
) -> DataFrame:
    """Return ``doc_id`` and deobfuscated ``text`` for each row. Null text is treated as empty."""
    deobfuscate_udf = make_text_udf(documents.sparkSession, deobfuscator, "string")
    return select_id_and_text(documents).select(
        "doc_id", deobfuscate_udf("text").alias("text")
    )


def _mark_segment_starts(data: np.ndarray) -> np.ndarray:
    """Mark whitespace and any preceding period or comma, except within spaced-out words."""
    is_start = data <= ord(" ")
    is_start[:-1] |= is_start[1:] & ((data[:-1] == ord(".")) | (data[:-1] == ord(",")))

    is_first_byte = data & 0xC0 != 0x80
    char_classes = _build_byte_class_table().take(data[is_first_byte])
    is_alnum = np.pad(char_classes == _ALPHANUMERIC, 1)
    is_isolated = np.pad(
        (char_classes >= _LEET_SIGN) & ~is_alnum[:-2] & ~is_alnum[2:], 1
    )
    is_start[is_first_byte] &= ~(
        (char_classes == _SPACE) & is_isolated[:-2] & is_isolated[2:]
    )
    return is_start


@cache
def _build_byte_class_table() -> np.ndarray:
    table = np.full(256, _OTHER, np.uint8)
    table[ord(" ")] = _SPACE
    table[[ord(char) for char in LEET if char.isascii()]] = _LEET_SIGN
    table[[byte for byte in range(256) if byte > 0x7F or chr(byte).isalnum()]] = (
        _ALPHANUMERIC
    )
    return table

"""Exact BPE segmentation by backtracking, without applying merges to the whole text.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE
encoding of its own concatenation. Pieces can therefore be chosen left to right, longest match
first, checking only the previous piece. Any valid sequence is the unique encoding of that prefix,
so a failed position never needs to be retried and the algorithm runs in linear time.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

PAIR_CACHE_SIZE = 2**18


class BacktrackingEncoder:
    """BPE encoder equivalent to repeatedly merging the top-scoring pair (leftmost on ties)."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._matcher = ahocorasick.Automaton()
        self._shorter = {}
        for piece in (piece for piece in scores if len(piece) > 1):
            self._matcher.add_word(piece, piece)
            prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
            self._shorter[piece] = next(filter(scores.__contains__, prefixes), piece[0])
        self._matcher.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._survives_merging)

    def segment(self, text: str) -> list[str]:
        """Split text into BPE pieces. Each out-of-vocabulary character becomes its own piece."""
        longest_matches = [*text, ""]
        for last_index, piece in self._matcher.iter(text):
            longest_matches[last_index + 1 - len(piece)] = piece
        failed_bitset = bytearray(len(text) // 8 + 1)

        pieces = [""]
        position = 0
        piece = longest_matches[0]
        while piece:
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and self._compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                position, piece = end, longest_matches[end]
            elif len(piece) > 1:
                piece = self._shorter[piece]
            else:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
        return pieces[1:]

    def _survives_merging(self, left: str, right: str) -> bool:
        """Check that BPE-encoding ``left + right`` yields those pieces. ``left`` may be empty."""
        parts = list(left + right)
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            best_score = max(scores)
            if best_score == -math.inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])

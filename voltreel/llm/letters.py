"""Letter-only text normalisation using arrays of Unicode code points."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np

SPACE = ord(" ")


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def normalised_letter_codes(text: str) -> np.ndarray:
    """Return code points of the lowercased letter runs, separated and padded by single spaces."""
    codes = letter_table().take(code_points(f" {text} "))
    is_letter = codes != SPACE
    return codes[np.append(True, is_letter[1:] | is_letter[:-1])]


def plain_words(text: str) -> str:
    """Return the result of ``normalised_letter_codes`` as a string."""
    return normalised_letter_codes(text).tobytes().decode("utf-32-le")


@cache
def letter_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lowercase and non-letters to a space."""
    table = np.full(sys.maxunicode + 1, SPACE, "<u4")
    letters = np.flatnonzero(
        np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table

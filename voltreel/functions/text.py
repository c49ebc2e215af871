"""Splitting, trimming and strict parsing of string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    lit,
    replace,
    rtrim,
    sort_array,
    split,
    when,
)

# ASCII control characters 0x00-0x1F and space.
BLANK_CHARS = "".join(map(chr, range(0x21)))

# Patterns end in \z because $ also matches before a trailing newline.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]++(\.[0-9]++)?\z"


def trim_blanks(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return btrim(text, lit(BLANK_CHARS))


def delete_characters(text: Column, characters: str) -> Column:
    """Remove every occurrence of the given characters.

    ``replace`` operates on UTF-8 bytes, so for a few characters it is faster than ``translate``
    and ``regexp_replace``, which decode the string first.
    """
    for character in characters:
        text = replace(text, lit(character))
    return text


def split_fields(text: Column, separator: str) -> Column:
    """Split on a separator character, keeping empty fields unless they are trailing.

    Returns ``[""]`` for an empty string, ``[]`` for a string of only separators and null for null.
    """
    if len(separator) != 1 or separator.isalnum():
        raise ValueError(
            f"separator must be one punctuation or space character: {separator!r}"
        )
    trimmed = rtrim(text, lit(separator))
    only_separators = text.startswith(separator) & (trimmed == "")
    return when(only_separators, array()).otherwise(split(trimmed, "\\" + separator))


def parse_int(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer, or return null if invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def is_non_empty(text: Column) -> Column:
    """Check that the string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def as_set(values: Column) -> Column:
    """Return the distinct non-null elements of an array in ascending order."""
    return sort_array(array_except(values, array(lit(None))))

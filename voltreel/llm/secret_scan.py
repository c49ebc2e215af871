"""Detect and redact credentials using only built-in Spark functions, without a shuffle.

Three patterns match well-known formats. In addition, every long run from one character class is a
*candidate*. It is reported if any window of it has higher Shannon entropy than ordinary words,
unless it matches the allow list. The allow list never suppresses a pattern match.

A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points; spans of different
kinds may overlap. Null or empty text has no spans. Rows are scanned independently, so duplicate
rows and null ids pass through. Runtime is nearly linear in text length, regardless of span count.
"""

from __future__ import annotations

import codecs
import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    col,
    concat,
    decode,
    encode,
    floor,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from voltreel.llm.corpus import select_id_and_text, sanitise_text


class SecretPattern(NamedTuple):
    """A regex rule that flags capture ``group`` if it has at least ``shortest`` characters.

    The group must be at the end of the match.
    """

    kind: str
    regex: str
    group: int = 0
    shortest: int = 0


class CharacterClass(NamedTuple):
    """An entropy rule that flags a run of ``alphabet`` if any ``window`` of it reaches ``bits``."""

    kind: str
    alphabet: str
    window: int
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
# The mean entropy of 20 random characters is 3.4 bits per character for hex and 4.0 for base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", f"{string.ascii_letters}{string.digits}+/_-", 20, 3.8
    ),
)
# Candidates containing a match for any of these patterns are ignored as false positives.
ALLOW_LIST = (
    r"^[0-9]++$",
    # Words, alone or joined into identifiers, slugs and paths, with numbers between separators.
    r"^(?:[A-Z]?[a-z]{2,}+|(?<![A-Za-z0-9])(?:[A-Z]++|[a-z]?[0-9]*+)(?![A-Za-z0-9])(?<=[^\W_])"
    r"|[/_+-])++$",
    # UUIDs.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Placeholders and sequential characters.
    r"(?i)example|sample|dummy|placeholder|abcdefgh|12345678",
)
REDACTED = "[REDACTED]"

# Entropy is summed in fixed point, in this fraction of a bit, so rounding errors do not accumulate.
_FIXED_POINT_UNIT = 2**-20


def find_secret_spans(
    text: Column,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    *,
    whole_matches: bool = False,
) -> Column:
    """Return the secret spans in non-null text, sorted by ``start``, then pattern and class order.

    An assignment's span covers its value. With ``whole_matches`` it starts at the keyword instead.
    """
    kinds = [rule.kind for rule in (*SECRET_PATTERNS, *char_classes)]
    matches_by_rule = [
        *(
            _find_pattern_matches(text, pattern, whole_matches)
            for pattern in SECRET_PATTERNS
        ),
        *(
            _find_high_entropy_runs(text, char_class, allow_list)
            for char_class in char_classes
        ),
    ]
    sorted_spans = sort_array(
        concat(*map(_to_ranked_spans, matches_by_rule, range(len(kinds))))
    )
    return transform(
        sorted_spans,
        lambda span: struct(
            lit(kinds)[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def scan_documents(
    documents: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` array from ``find_secret_spans`` for every row."""
    spans = find_secret_spans(
        col("text"), allow_list=allow_list, whole_matches=whole_matches
    )
    return select_id_and_text(documents).select("doc_id", spans.alias("spans"))


def redact(documents: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Replace each contiguous range of ``text`` covered by secret spans with ``REDACTED``.

    All rows and columns are preserved. Text without secrets, including null, is unchanged.
    """

    def apply_redaction(spans: Column) -> Column:
        return when(F.size(spans) > 0, _redact_spans(spans)).otherwise(col("text"))

    spans = find_secret_spans(sanitise_text(), allow_list=allow_list)
    return documents.withColumn("text", _let(spans, apply_redaction))


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy, in bits per character, of a ``char_class`` candidate.

    A window of ``w`` characters with counts ``c`` has entropy ``log w - sum(c log c) / w``. Each
    slide increments one count and decrements another, so only those two terms are updated.
    """
    width = char_class.window
    terms = [
        round(count * math.log2(count or 1) / _FIXED_POINT_UNIT)
        for count in range(width + 1)
    ]
    deltas = lit([higher - lower for lower, higher in zip(terms, terms[1:])]).cast(
        "array<long>"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        decrement = when(leaving >= 0, deltas[counts[leaving] - 1]).otherwise(0)
        change = when(entering == leaving, 0).otherwise(
            deltas[counts[entering]] - decrement
        )
        total = acc["total"] + change
        new_counts = transform(
            counts,
            lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"),
        )
        return make_state(
            new_counts, total, least(acc["least"], when(step["is_full"], total))
        )

    def build_steps(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, i: struct(
                code.alias("entering"),
                when(i >= width, codes[i - width]).otherwise(-1).alias("leaving"),
                (i >= width - 1).alias("is_full"),
            ),
        )

    alphabet = lit(char_class.alphabet)
    codes = transform(split(candidate, ""), lambda char: instr(alphabet, char) - 1)
    zero_counts = array_repeat(lit(0), len(char_class.alphabet))
    initial_state = make_state(zero_counts, lit(0).cast("long"), lit(None).cast("long"))
    min_total = aggregate(_let(codes, build_steps), initial_state, slide_window)[
        "least"
    ]
    return math.log2(width) - min_total * _FIXED_POINT_UNIT / width


def _find_pattern_matches(
    text: Column, pattern: SecretPattern, whole_matches: bool
) -> Column:
    def is_secret(value: Column) -> Column:
        return length(value) >= pattern.shortest

    def contains_secret(match: Column) -> Column:
        return is_secret(regexp_extract(match, pattern.regex, pattern.group))

    if whole_matches and pattern.group:
        return _locate_matches(text, pattern._replace(group=0), contains_secret)
    return _locate_matches(text, pattern, is_secret)


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_regex = "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"
    run_pattern = SecretPattern(
        char_class.kind, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    return _locate_matches(
        text,
        run_pattern,
        lambda run: ~run.rlike(allow_regex)
        & (peak_entropy(run, char_class) >= char_class.bits),
    )


def _locate_matches(
    text: Column, pattern: SecretPattern, is_secret: Callable[[Column], Column]
) -> Column:
    """Return the ``value`` and ``end`` of each leftmost, non-overlapping match that is a secret.

    Spark does not expose match offsets, so they come from a prefix sum of gap and match lengths.
    """
    regex = lit(pattern.regex)

    def locate_secrets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, F.size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        matches_with_offsets = zip_with(
            (
                regexp_extract_all(text, regex, pattern.group)
                if pattern.group
                else matches
            ),
            _prefix_scan(lengths, F.size(matches), operator.add),
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        secrets = F.filter(
            matches_with_offsets, lambda match: is_secret(match["value"])
        )
        return when(F.size(matches) > 0, secrets).otherwise(array())

    return _let(regexp_extract_all(text, regex, 0), locate_secrets)


def _to_ranked_spans(matches: Column, rank: int) -> Column:
    return transform(
        matches,
        lambda match: struct(
            (match["end"] - length(match["value"])).alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
        ),
    )


def _redact_spans(spans: Column) -> Column:
    """Join the text segments outside the spans with ``REDACTED``.

    The text is sliced as fixed-width UTF-32 to avoid scanning from the start for each offset.
    """
    running_max_ends = _prefix_scan(spans["end"], F.size(spans), greatest)
    gaps = zip_with(
        array_prepend(running_max_ends, 0),
        array_append(spans["start"], length(sanitise_text())),
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )
    segments = F.filter(
        gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == F.size(spans))
    )

    def slice_text(utf32: Column, gap: Column) -> Column:
        gap_bytes = substring(utf32, 4 * gap["start"] + 1, 4 * gap["length"])
        return decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

    return _let(
        encode(sanitise_text(), "UTF-32"),
        lambda utf32: array_join(
            transform(segments, lambda gap: slice_text(utf32, gap)), REDACTED
        ),
    )


def _prefix_scan(
    values: Column, size: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan over ``size`` values, doubling the stride on each pass."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    exponents = sequence(lit(0), floor(log2(size)).cast("int"))
    return aggregate(
        transform(exponents, lambda n: F.pow(lit(2), n).cast("int")),
        values,
        apply_stride,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even when used inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]

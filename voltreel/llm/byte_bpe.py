"""Byte-level BPE tokenization backed by the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from codecs import charmap_decode
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from voltreel.llm.batches import (
    TOKEN_ID_DTYPE,
    Broadcastable,
    add_prefix_and_suffix,
    ids_to_bytes,
    pack_binary_array,
    make_text_udf,
    unpack_binary_array,
)
from voltreel.llm.corpus import select_id_and_text
from voltreel.llm.word_memo import WordCache, vectorize_word_function

# Latin, Greek or Cyrillic letters with an optional leading space.
_SINGLE_PRETOKEN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
_PUNCTUATION = "!#$%&)*,.:;?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
# Byte-level vocabularies map printable bytes to their Latin-1 characters and non-printable bytes
# to consecutive code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)
# This byte never occurs in UTF-8, so no merge can span it.
_SEPARATOR_BYTE = 0xFF
_WORDS_PER_CALL = 32


class ByteBpe(Broadcastable):
    """Encodes text to the same ids as ``tokenizers`` (no special tokens), then appends ``end_id``.

    The library pre-tokenizes with a regex and never merges across pre-tokens. Splitting text at
    guaranteed pre-token boundaries therefore lets each distinct word be encoded once and cached.
    """

    def __init__(self, vocab_path: str | Path, end_id: int = 0):
        self._definition = Path(vocab_path).read_text(encoding="utf-8")
        self._end = ids_to_bytes([end_id])
        config = json.loads(self._definition)
        if not (
            _supports_word_splitting(config)
            and _separator_prevents_merges(config["model"])
        ):
            raise ValueError(f"{vocab_path} is not a plain byte-level BPE vocabulary")

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = unpack_binary_array(texts)
        ids = self._memo.rewrite(data, offsets, _mark_word_starts(data))
        return add_prefix_and_suffix(ids, after=self._end)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _merger(self) -> Tokenizer:
        return Tokenizer(self._tokenizer.model)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        may_split = pc.invert(pc.match_substring_regex(words, _SINGLE_PRETOKEN_PATTERN))
        fallback_ids = vectorize_word_function(self._split_and_merge)(
            words.filter(may_split)
        )
        return pc.replace_with_mask(
            self._merge(pc.if_else(may_split, "", words)), may_split, fallback_ids
        )

    def _split_and_merge(self, word: str) -> bytes:
        return ids_to_bytes(
            self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Batch-encode words that are each a single pre-token, bypassing the pre-tokenizer."""
        data, offsets = unpack_binary_array(
            add_prefix_and_suffix(words, after=bytes([_SEPARATOR_BYTE]))
        )
        mapped_text, _ = charmap_decode(data, None, _BYTE_TO_UNICODE)
        merged_ids = []
        for start, end in pairwise(
            [*offsets[:-1:_WORDS_PER_CALL].tolist(), len(mapped_text)]
        ):
            merged_ids += self._merger.encode_batch_fast([mapped_text[start:end]])[
                0
            ].ids
        ids = np.array(merged_ids, TOKEN_ID_DTYPE)
        sep_indices = np.flatnonzero(
            ids == self._merger.token_to_id(_BYTE_TO_UNICODE[_SEPARATOR_BYTE])
        )
        return pack_binary_array(
            np.delete(ids, sep_indices),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )


def tokenize(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id`` and binary ``ids`` per row. Null or empty text yields only the end id."""
    encode_udf = make_text_udf(documents.sparkSession, tokenizer, "binary")
    return select_id_and_text(documents).select(
        "doc_id", encode_udf("text").alias("ids")
    )


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark word starts: spaces after visible characters and punctuation after Latin-1 letters."""
    previous, current = data[:-1], data[1:]
    is_visible = (previous > 0x20) & (previous < 0x7F)
    # Two-byte characters at or above U+00C0 are never whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_letter[1:] |= (data[:-2] == 0xC3) & (previous[1:] | 0x20 != "÷".encode()[1])
    is_start = np.zeros(len(data), bool)
    is_start[1:] = is_visible & (current == ord(" "))
    is_start[1:] |= is_letter & _IS_PUNCTUATION[current]
    # A single newline between visible characters is a separate word.
    is_start[2:] |= (
        is_visible[:-1]
        & (current[:-1] == ord("\n"))
        & (current[1:] > 0x20)
        & (current[1:] < 0x7F)
    )
    return is_start


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            re.search(rf"[\s{_PUNCTUATION}]|^\w+$", token["content"])
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config.get("added_tokens", [])
        )
    )


def _separator_prevents_merges(model: dict) -> bool:
    """Check that words joined by the separator encode the same as they do individually."""
    per_word_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
        "dropout",
    )
    separator = _BYTE_TO_UNICODE[_SEPARATOR_BYTE]
    return (
        "merges" in model
        and not any(map(model.get, per_word_options))
        and [token for token in model["vocab"] if separator in token] == [separator]
    )

"""SentencePiece encoding and decoding that matches the ``sentencepiece`` library's output.

The library is only used to read the model file; ``backtracking`` does the segmentation. All
functions work row by row without a shuffle, so duplicate rows and null ids pass through unchanged,
and empty input gives empty output. Null text is treated as empty and encodes to just BOS and EOS.
"""

from __future__ import annotations

import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from voltreel.llm.backtracking import BacktrackingEncoder
from voltreel.llm.batches import (
    TOKEN_ID_DTYPE,
    Broadcastable,
    add_prefix_and_suffix,
    ids_to_bytes,
    make_text_udf,
    unpack_binary_array,
)
from voltreel.llm.corpus import select_id_and_text
from voltreel.llm.word_memo import WordCache, vectorize_word_function

SPACE_MARK = "▁"

# Sentinel for control pieces during decoding. This byte never occurs in valid UTF-8.
_CONTROL_BYTE = b"\xff"
_INVALID_UTF8_BYTE = re.compile("[\udc80-\udcfe]")


class PieceModel(Broadcastable):
    """A BPE model with byte fallback whose only normalization is prepending a space."""

    def __init__(self, model_file: str | Path):
        model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
        token_ids = list(range(model.vocab_size()))
        self._pieces = [
            piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(token_ids)
        ]
        self._scores = model.get_score(token_ids)
        self._byte_ids = [token_id for token_id in token_ids if model.is_byte(token_id)]
        self._control_ids = {
            token_id for token_id in token_ids if model.is_control(token_id)
        }
        self._unknown = model.unk_id(), model.decode([model.unk_id()])
        special_ids = {model.unk_id(), *self._byte_ids, *self._control_ids}
        self._ids = {self._pieces[i]: i for i in token_ids if i not in special_ids}
        if not self._behaves_like(model):
            raise ValueError(
                f"{model_file} is not a plain BPE model with byte fallback"
            )
        self._begin = ids_to_bytes([model.bos_id()])
        self._end = ids_to_bytes([model.eos_id()])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, wrapped in BOS and EOS."""
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        data, offsets = unpack_binary_array(
            pc.if_else(
                pc.equal(texts, ""), b"", add_prefix_and_suffix(normalized, b" ")
            )
        )
        is_word_start = np.zeros(len(data), bool)
        is_word_start[1:] = self._never_joined[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return add_prefix_and_suffix(
            self._memo.rewrite(data, offsets, is_word_start), self._begin, self._end
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode packed token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        data, offsets = unpack_binary_array(encoded)
        ids = data.view(TOKEN_ID_DTYPE)
        surfaces, starts = unpack_binary_array(self._surfaces.take(ids))
        texts = [
            self._text(
                surfaces[starts[first] : starts[stop]].tobytes(), ids[first:stop]
            )
            for first, stop in pairwise((offsets // TOKEN_ID_DTYPE.itemsize).tolist())
        ]
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each text, returning a struct of ``ids`` and ``decoded``."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _text(self, surface: bytes, ids: np.ndarray) -> str:
        try:
            text = surface.strip(_CONTROL_BYTE).decode()
        except UnicodeDecodeError:
            text = _INVALID_UTF8_BYTE.sub(
                "\ufffd", surface.decode(errors="surrogateescape")
            )
            text = text.replace(_CONTROL_BYTE.decode(errors="surrogateescape"), "")
        first_id = next(
            (token_id for token_id in ids if token_id not in self._control_ids), None
        )
        keep_leading_space = first_id in (self._byte_ids[ord(" ")], self._unknown[0])
        return text if keep_leading_space else text.removeprefix(" ")

    def _behaves_like(self, model: SentencePieceProcessor) -> bool:
        """Check that ``model`` is a plain BPE model with byte fallback.

        Unigram models are detected by their fractional scores, and user-defined pieces by not
        being a merge of two other pieces.
        """
        unranked = (
            piece for piece, i in self._ids.items() if piece[1:] and not self._scores[i]
        )
        return (
            len(self._byte_ids) == 256
            and min(model.bos_id(), model.eos_id()) >= 0
            and model.normalize(" Ａ  b\t").replace(SPACE_MARK, " ") == "  Ａ  b\t"
            and all(score.is_integer() for score in self._scores)
            and all(
                any(
                    {piece[:pos], piece[pos:]} <= self._ids.keys()
                    for pos in range(1, len(piece))
                )
                for piece in unranked
            )
        )

    def _encode_word(self, word: str) -> bytes:
        return ids_to_bytes(self._ids_of(self._encoder.segment(word)))

    def _ids_of(self, pieces: list[str]) -> list[int]:
        ids = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += (self._byte_ids[byte] for byte in piece.encode())
        return ids

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(
            {piece: self._scores[i] for piece, i in self._ids.items()}
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(vectorize_word_function(self._encode_word))

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Byte-pair lookup table marking the character boundaries that no piece spans."""
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = False
        vocab_pairs = {pair for piece in self._ids for pair in pairwise(piece.encode())}
        table[tuple(zip(*vocab_pairs))] = False
        return table.ravel()

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = [piece.encode() for piece in self._pieces]
        for byte, token_id in enumerate(self._byte_ids):
            surfaces[token_id] = bytes([byte]).replace(_CONTROL_BYTE, "\ufffd".encode())
        for token_id in self._control_ids:
            surfaces[token_id] = _CONTROL_BYTE
        surfaces[self._unknown[0]] = self._unknown[1].encode()
        return pa.array(surfaces, pa.large_binary())


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row's ``text``, returning ``doc_id`` and binary ``ids``."""
    encode_udf = make_text_udf(documents.sparkSession, model.encode, "binary")
    return select_id_and_text(documents).select(
        "doc_id", encode_udf("text").alias("ids")
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row, returning ``doc_id`` and ``text``. Null ``ids`` are treated as empty."""
    decode_udf = make_text_udf(encoded.sparkSession, model.decode, "string")
    return encoded.select("doc_id", decode_udf(coalesce("ids", lit(b""))).alias("text"))


def round_trip(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id``, ``ids`` and ``decoded``."""
    round_trip_udf = make_text_udf(
        documents.sparkSession, model.round_trip, "ids binary, decoded string"
    )
    results = select_id_and_text(documents).select(
        "doc_id", round_trip_udf("text").alias("trip")
    )
    return results.select("doc_id", "trip.*")

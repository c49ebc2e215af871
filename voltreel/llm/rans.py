"""A static range asymmetric numeral system (Duda 2013) with interleaved lanes (Giesen 2014).

Token ``i`` of a block is coded by lane ``i mod num_lanes``. Each lane has a 64-bit state. All lanes
advance in one vectorized step and share a single stream of 32-bit words.
"""

from __future__ import annotations

import zlib
from functools import cached_property
from typing import NamedTuple

import numpy as np

from voltreel.llm.batches import TOKEN_ID_DTYPE

PRECISION_BITS = 20
MAX_LANES = 1024
# A checkpoint costs 8 bytes per lane, which at this interval is about 1% of the stream.
STEPS_PER_CHECKPOINT = 512

_STATE, _WORD = np.dtype("<u8"), np.dtype("<u4")
_NUM_SLOTS = 1 << PRECISION_BITS
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block cannot be decoded to its original token ids."""


class Checkpoint(NamedTuple):
    """The state needed to decode and verify ``length`` token ids starting at offset ``first``."""

    first: int
    length: int
    cursor: int
    states: bytes
    crc32: int


class FrequencyTable:
    """Token id frequencies, quantized to a total of ``2 ** PRECISION_BITS`` slots."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(_STATE)
        self._starts = np.cumsum(self._frequencies) - self._frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Allocate one slot to each observed id and the rest in proportion to ``counts``."""
        remaining_slots = _NUM_SLOTS - np.count_nonzero(counts)
        if remaining_slots < 0:
            raise ValueError(f"a table holds at most {_NUM_SLOTS} different ids")
        frequencies = (counts > 0) + counts * remaining_slots // counts.sum()
        frequencies[counts.argmax()] += _NUM_SLOTS - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        """Deserialize a table written by ``to_bytes``."""
        try:
            return cls(np.frombuffer(zlib.decompress(data), _WORD))
        except zlib.error as error:
            raise CorruptBlockError("the frequency table is damaged") from error

    def to_bytes(self) -> bytes:
        """Serialize the frequencies with compression and a checksum."""
        return zlib.compress(self._frequencies.astype(_WORD).tobytes())

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode a block, returning its word stream and checkpoints covering all its ids."""
        num_lanes = min(MAX_LANES, 1 + len(ids) // STEPS_PER_CHECKPOINT)
        checkpoint_interval = num_lanes * STEPS_PER_CHECKPOINT
        states = np.full(num_lanes, _STATE_LOWER_BOUND, _STATE)
        # rANS decodes in reverse order, so both lists are built from the end of the block.
        words, checkpoints, num_words = [], [], 0
        for start in reversed(range(0, len(ids), num_lanes)):
            step_ids = ids[start : start + num_lanes]
            state = states[: len(step_ids)]
            frequency = self._frequencies.take(step_ids)
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - PRECISION_BITS))
            words.append(state[renorm_lanes].astype(_WORD).tobytes())
            num_words += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            state += state // frequency * (_NUM_SLOTS - frequency) + self._starts.take(
                step_ids
            )
            if start % checkpoint_interval == 0:
                segment = ids[start : start + checkpoint_interval]
                checksum = zlib.crc32(segment.astype(TOKEN_ID_DTYPE))
                checkpoints.append(
                    (start, len(segment), num_words, states.tobytes(), checksum)
                )
        return b"".join(reversed(words)), [
            Checkpoint(
                start, length, num_words - remaining_words, saved_states, checksum
            )
            for start, length, remaining_words, saved_states, checksum in reversed(
                checkpoints
            )
        ]

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode the ids covered by one checkpoint without reading the rest of the block."""
        words = np.frombuffer(stream, _WORD, len(stream) // 4)
        cursor = checkpoint.cursor
        states = np.frombuffer(checkpoint.states, _STATE).copy()
        ids = np.empty(checkpoint.length, TOKEN_ID_DTYPE)
        for start in range(0, len(ids), len(states)):
            state = states[: len(ids) - start]
            slot = state & (_NUM_SLOTS - 1)
            ids[start : start + len(state)] = step_ids = self._slot_ids.take(
                slot.view(np.int64)
            )
            state >>= PRECISION_BITS
            state *= self._frequencies.take(step_ids)
            state += slot - self._starts.take(step_ids)
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if cursor + len(renorm_lanes) > len(words):
                raise CorruptBlockError("the stream ends early")
            state[renorm_lanes] = (
                state[renorm_lanes] << 32 | words[cursor : cursor + len(renorm_lanes)]
            )
            cursor += len(renorm_lanes)
        if zlib.crc32(ids) != checkpoint.crc32:
            raise CorruptBlockError(
                f"the ids from {checkpoint.first} on fail their checksum"
            )
        return ids

    @cached_property
    def _slot_ids(self) -> np.ndarray:
        ids = np.arange(
            len(self._frequencies), dtype=np.min_scalar_type(len(self._frequencies))
        )
        return np.repeat(ids, self._frequencies.view(np.int64))

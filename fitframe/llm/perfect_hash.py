"""A minimal perfect hash function that maps ``n`` known keys one-to-one onto ``0 .. n - 1`` in about 3.3 bits per key.

Keys are hashed into a bit array. Keys that do not collide set their bit, and the rest are rehashed into a smaller array
at the next level (Limasset et al., 2017). A key's slot is its rank: the number of set bits before its own. A lookup
probes 1.6 levels on average, regardless of ``n``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

import numpy as np

from fitframe.llm.hashing import hash64
from fitframe.llm.ragged import sizes_to_offsets

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """The per-level bit arrays concatenated as 64-bit ``words``, with each level's word count in ``level_words``."""

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function from distinct 64-bit integer keys."""
        if (np.diff(np.sort(keys)) == 0).any():
            raise ValueError("keys must be distinct")
        levels = []
        while len(keys) or not levels:
            num_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _bit_positions(keys, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.array([len(level) for level in levels], "<i8"), np.concatenate(levels)
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> PerfectHash:
        """Deserialize the output of ``to_bytes``, leaving the stream positioned right after it."""
        level_words = np.frombuffer(
            stream.read(8 * int.from_bytes(stream.read(8), "little")), "<i8"
        )
        return cls(
            level_words, np.frombuffer(stream.read(8 * int(level_words.sum())), "<u8")
        )

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and words as little-endian 64-bit integers."""
        return (
            len(self.level_words).to_bytes(8, "little")
            + self.level_words.tobytes()
            + self.words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (offset, num_words) in enumerate(
            zip(sizes_to_offsets(self.level_words), self.level_words.tolist())
        ):
            if not len(pending):
                break
            positions = _bit_positions(keys[pending], level, 64 * num_words)
            idx = offset + (positions >> 6)
            mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            found = self.words[idx] & mask != 0
            slots[pending[found]] = (
                self._set_before[idx] + np.bitwise_count(self.words[idx] & mask - 1)
            )[found]
            pending = pending[~found]
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (hash64(keys, level) % num_bits).astype(np.int64)

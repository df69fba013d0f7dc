"""Vectorized, seeded hashing of 64-bit integers."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return well-mixed unsigned 64-bit hashes. For a given seed, distinct values never collide."""
    mixed = values.astype(np.uint64) + np.uint64((seed + 1) * _INCREMENT % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(_FIRST)
    mixed = (mixed ^ mixed >> 27) * np.uint64(_SECOND)
    return mixed ^ mixed >> 31

"""Compute a feature's bin edges from its value counts over all rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_CELLS = 1 << 13
_BIN_ALLOCATION_ROUNDS = 64


@dataclass(frozen=True)
class ValueCounts:
    """A histogram of finite values in ascending order, with a minimum, maximum and row count per cell.

    Each distinct value has its own cell, up to ``MAX_CELLS``. Beyond that, values are grouped by ignoring their lowest
    ``dropped`` bits, dropping as few as needed to meet the limit. The cells are therefore independent of partitioning.
    """

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray
    dropped: int = 0

    @classmethod
    def of(cls, values: np.ndarray) -> ValueCounts:
        """Count the occurrences of each finite value in one block."""
        distinct, counts = np.unique(
            values[np.isfinite(values)].astype(float) + 0.0, return_counts=True
        )
        return cls(distinct, distinct, counts)

    @classmethod
    def merge(cls, parts: list[ValueCounts]) -> ValueCounts:
        """Merge partial counts into at most ``MAX_CELLS`` cells."""
        lows, highs, counts = map(
            np.concatenate,
            zip(*((part.lows, part.highs, part.counts) for part in parts)),
        )
        if not len(lows):
            return parts[0]
        order = np.argsort(lows, kind="stable")
        bits = lows[order].view(np.uint64)
        dropped_bits = max(part.dropped for part in parts)
        bit_diffs = bits[1:] ^ bits[:-1]
        while np.count_nonzero(bit_diffs >> dropped_bits) >= MAX_CELLS:
            dropped_bits += 1
        starts = np.append(0, np.flatnonzero(bit_diffs >> dropped_bits) + 1)
        merged = np.maximum.reduceat(highs[order], starts), np.add.reduceat(
            counts[order], starts
        )
        return cls(lows[order[starts]], *merged, dropped_bits)

    def edges(self, max_bins: int) -> np.ndarray:
        """Return the edges of at most ``max_bins`` approximately equal-frequency bins.

        Each value's weight is capped at two bins, so a dominant value gets its own bin without using up the others.
        """
        bins = np.arange(len(self.counts))
        if len(bins) > max_bins:
            weights = self.counts
            for _ in range(_BIN_ALLOCATION_ROUNDS):
                weights = np.minimum(weights, 2 * weights.sum() / max_bins)
            bins = np.floor((weights.cumsum() - weights / 2) * max_bins / weights.sum())
        boundaries = np.flatnonzero(np.diff(bins))
        return self.highs[boundaries] / 2 + self.lows[boundaries + 1] / 2

"""Sparse histograms. Most bins of deep nodes are empty, so only non-empty cells are shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_DENSE_SPAN_RATIO = 32
_PROBE_SIZE = 64


class SparseHistogram(NamedTuple):
    """Sorted unique cell IDs and one row of per-cell sums per statistic. Losslessly downcast when pickled."""

    cells: np.ndarray
    sums: np.ndarray

    def __reduce_ex__(self, _) -> tuple:
        if self.cells.dtype.kind != "i":
            return SparseHistogram, tuple(self)
        return _restore_histogram, (
            narrowed(np.diff(self.cells, prepend=0)),
            *map(narrowed, self.sums),
        )


def _restore_histogram(gaps: np.ndarray, *sums: np.ndarray) -> SparseHistogram:
    return SparseHistogram(gaps.cumsum(dtype=int), np.array(sums, float))


def sum_by_cell(
    cells: np.ndarray, weights: Sequence[np.ndarray | None]
) -> SparseHistogram:
    """Build a sparse histogram by summing each weight array per cell. A ``None`` entry produces counts."""
    span = int(cells.max(initial=0)) + 1 if cells.dtype.kind == "i" else np.inf
    if span <= len(cells):
        counts = np.bincount(cells)
        unique_cells = np.flatnonzero(counts > 0)
        sums = [
            (counts if values is None else np.bincount(cells, values))[unique_cells]
            for values in weights
        ]
    else:
        unique_cells, inverse = _unique_with_inverse(cells, span)
        sums = [np.bincount(inverse, values, len(unique_cells)) for values in weights]
    return SparseHistogram(unique_cells, np.array(sums, float))


def _unique_with_inverse(
    cells: np.ndarray, span: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique cell IDs and their inverse indices, avoiding a sort unless the IDs are very sparse."""
    if span > _MAX_DENSE_SPAN_RATIO * len(cells):
        return np.unique(cells, return_inverse=True)
    cells = cells.astype(np.intp, copy=False)
    is_present = np.zeros(span, bool)
    lookup = np.empty(span, np.int32)
    is_present[cells] = True
    unique_cells = np.flatnonzero(is_present)
    lookup[unique_cells] = np.arange(len(unique_cells), dtype=np.int32)
    return unique_cells, lookup.take(cells).astype(np.intp)


def merge_tallies(parts: list[SparseHistogram]) -> SparseHistogram:
    """Merge sparse histograms by summing matching cells."""
    if len(parts) == 1:
        return parts[0]
    return sum_by_cell(
        np.concatenate([cells for cells, _ in parts]),
        np.concatenate([sums for _, sums in parts], axis=1),
    )


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast values to the smallest dtype that represents all of them exactly."""
    with np.errstate(invalid="ignore", over="ignore"):
        for dtype in (np.uint8, np.uint16, np.uint32, np.float32):
            if all(
                (part.astype(dtype) == part).all()
                for part in (values[:_PROBE_SIZE], values)
            ):
                return values.astype(dtype)
    return np.ascontiguousarray(values)

"""Array-backed binary trees and the fitted tree ensemble model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from fitframe.models.numerics import logistic

_PATHS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class TreeTable:
    """Multiple trees stored in a single node table.

    A row is routed to ``left[node] + 1`` if its ``feature[node]`` exceeds ``threshold[node]``, and to ``left[node]``
    otherwise (including NaN). Leaves point to themselves and have an infinite threshold, so traversal can be
    vectorized as ``depth`` steps for all rows.
    """

    roots: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def leaves(cls, values: np.ndarray, first: int = 0) -> TreeTable:
        """Create one single-leaf tree per value, with node IDs starting at ``first``."""
        nodes = np.arange(first, first + len(values), dtype=np.int32)
        return cls(
            nodes,
            nodes.copy(),
            np.zeros(len(values), np.uint8),
            np.full(len(values), np.inf),
            values,
            0,
        )

    @classmethod
    def concatenate(cls, tables: Sequence[TreeTable]) -> TreeTable:
        """Concatenate node tables, offsetting their node IDs."""
        tables = [cls.leaves(np.zeros(0)), *tables]
        offsets = np.cumsum([0] + [len(table.left) for table in tables], dtype=np.int32)
        return cls(
            np.concatenate(
                [table.roots + offset for table, offset in zip(tables, offsets)]
            ),
            np.concatenate(
                [table.left + offset for table, offset in zip(tables, offsets)]
            ),
            np.concatenate([table.feature for table in tables]),
            np.concatenate([table.threshold for table in tables]),
            np.concatenate([table.value for table in tables]),
            max(table.depth for table in tables),
        )

    def split(
        self, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> TreeTable:
        """Add a level by splitting the given leaves. Their children are appended in pairs and initialized to 0."""
        children = TreeTable.leaves(np.zeros(2 * len(nodes)), first=len(self.left))
        left, feature, threshold, value = (
            np.concatenate([getattr(self, name), getattr(children, name)])
            for name in ("left", "feature", "threshold", "value")
        )
        feature = feature.astype(
            np.promote_types(feature.dtype, np.min_scalar_type(features.max())),
            copy=False,
        )
        left[nodes], feature[nodes], threshold[nodes] = (
            children.roots[::2],
            features,
            thresholds,
        )
        return TreeTable(self.roots, left, feature, threshold, value, self.depth + 1)

    @property
    def n_leaves(self) -> int:
        """The total number of leaves across all trees."""
        return (len(self.left) + len(self.roots)) // 2

    def scaled(self, factor: float) -> TreeTable:
        """Return the trees with every node value multiplied by ``factor``."""
        return replace(self, value=self.value * factor)

    def descend(self, x: np.ndarray, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each of the ``rows`` of ``x``, starting from the corresponding entry in ``nodes``."""
        flat_x, row_offsets = x.ravel(), rows * x.shape[1]
        for _ in range(self.depth):
            nodes = nodes.astype(np.intp)
            nodes = self.left[nodes] + (
                flat_x[row_offsets + self.feature[nodes]] > self.threshold[nodes]
            )
        return nodes.astype(int)

    def total(self, x: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across all trees, always accumulating in tree order."""
        sums, rows = np.zeros(len(x)), np.arange(len(x))
        batch_size = max(_PATHS_PER_STEP // max(len(x), 1), 1)
        for batch_start in range(0, len(self.roots), batch_size):
            for values in self.value[
                self.descend(
                    x, rows, self.roots[batch_start : batch_start + batch_size, None]
                )
            ]:
                sums += values
        return sums


@dataclass(frozen=True)
class TreeEnsemble:
    """Predicts ``base`` plus the sum of the tree outputs, converted to a class 1 probability if ``log_odds`` is set."""

    trees: TreeTable
    base: float
    log_odds: bool = False
    low: float = -np.inf
    high: float = np.inf

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of a block of raw features."""
        margins = np.clip(self.base + self.trees.total(x), self.low, self.high)
        return logistic(margins) if self.log_odds else margins

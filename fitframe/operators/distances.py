"""Distance metrics that handle missing coordinates, and a k-d tree for computing distance bounds.

These run on blocks of points inside tasks; ``neighbors`` partitions the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from fitframe.models.trees.nodes import TreeTable

_SPLIT_SAMPLE = 512


@dataclass(frozen=True)
class DistanceMetric:
    """A distance averaged over the coordinates present in both points; infinite if there are none.

    Attributes:
        euclidean_dimensions: if ``None``, use the mean of the absolute differences, each capped at 1. This is Gower's
            distance for numeric features scaled to [0, 1] and integer-encoded categories. Otherwise, use
            ``sqrt(euclidean_dimensions * mean squared difference)``: the Euclidean distance, scaled up to account
            for missing coordinates.
        decimals: distances are rounded to this precision so that floating-point noise does not break ties.
    """

    euclidean_dimensions: int | None = None
    decimals: int = 12

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the pairwise distances between the rows of ``a`` and the rows of ``b``."""
        is_constant = (b == b[0]).all(axis=0)
        sums = np.nansum(
            self.terms(a[:, is_constant] - b[0, is_constant]), axis=1, keepdims=True
        ).repeat(len(b), axis=1)
        diffs = np.empty_like(sums)
        has_missing = np.isnan(a.sum(axis=0) + b.sum(axis=0))
        for axis in np.flatnonzero(~is_constant):
            self.terms(np.subtract(a[:, axis, None], b[:, axis].copy(), out=diffs))
            sums += np.fmax(diffs, 0.0, out=diffs) if has_missing[axis] else diffs
        n_shared = np.isfinite(a).astype(float) @ np.isfinite(b).astype(float).T
        return self._finish(sums, n_shared)

    def to_box(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the distance from each point to any point in the bounding box."""
        diffs = np.fmax(np.maximum(low - points, points - high), 0.0)
        return (
            self._finish(self.terms(diffs).sum(axis=1), np.isfinite(points).sum(axis=1))
            - 10.0**-self.decimals
        )

    def terms(self, diffs: np.ndarray) -> np.ndarray:
        """Convert coordinate differences in place to squared (Euclidean) or capped absolute (Gower) differences."""
        if self.euclidean_dimensions:
            return np.square(diffs, out=diffs)
        return np.minimum(np.abs(diffs, out=diffs), 1.0, out=diffs)

    def _finish(self, sums: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        means = np.where(n_shared > 0, sums / np.maximum(n_shared, 1), np.inf)
        return (
            np.sqrt(self.euclidean_dimensions * means)
            if self.euclidean_dimensions
            else means
        ).round(self.decimals)


def build_kd_tree(
    points: np.ndarray, metric: DistanceMetric, leaf_size: int
) -> TreeTable:
    """Build a k-d tree with median splits until each leaf has at most ``leaf_size`` points or cannot be split.

    Points with a missing coordinate are split off first, because a single such point would leave its cell
    unbounded along that axis.
    """
    tree, points_by_node = TreeTable.leaves(np.zeros(1)), {0: points}
    while True:
        splits = {
            node: _find_widest_split(subset, metric)
            for node, subset in points_by_node.items()
            if len(subset) > leaf_size
        }
        splits = {node: split for node, split in splits.items() if split}
        if not splits:
            # Node IDs are used as cell IDs, which have type long.
            return replace(
                tree, roots=tree.roots.astype(int), left=tree.left.astype(int)
            )
        tree = tree.split(np.array(list(splits)), *map(np.array, zip(*splits.values())))
        parent_points, points_by_node = points_by_node, {}
        for node, (feature, threshold) in splits.items():
            goes_right = parent_points[node][:, feature] > threshold
            points_by_node[tree.left[node]], points_by_node[tree.left[node] + 1] = (
                parent_points[node][~goes_right],
                parent_points[node][goes_right],
            )


def cell_of(tree: TreeTable, points: np.ndarray) -> np.ndarray:
    """Return the ID of the leaf containing each point."""
    return tree.descend(
        np.ascontiguousarray(points), np.arange(len(points)), np.zeros(len(points), int)
    )


@dataclass(frozen=True)
class BoundingBoxTree:
    """A tree with a bounding box per node. A box is unbounded along any axis where its points have missing values."""

    tree: TreeTable
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of_leaves(cls, tree: TreeTable, points: np.ndarray) -> BoundingBoxTree:
        """Compute the leaf bounding boxes for one block of points. ``merge`` fills in the internal nodes."""
        lows, highs = (
            np.full((len(tree.left), points.shape[1]), bound)
            for bound in (np.inf, -np.inf)
        )
        cells = cell_of(tree, points)
        np.minimum.at(lows, cells, np.fmax(points, -np.inf))
        np.maximum.at(highs, cells, np.fmin(points, np.inf))
        return cls(tree, lows, highs)

    @classmethod
    def merge(cls, parts: list[BoundingBoxTree]) -> BoundingBoxTree:
        """Merge partial bounding boxes and propagate the bounds to internal nodes."""
        tree = parts[0].tree
        lows = np.min([part.lows for part in parts], axis=0)
        highs = np.max([part.highs for part in parts], axis=0)
        internal_nodes = np.flatnonzero(tree.left != np.arange(len(tree.left)))
        for _ in range(tree.depth):
            lows[internal_nodes] = np.minimum(
                lows[tree.left[internal_nodes]], lows[tree.left[internal_nodes] + 1]
            )
            highs[internal_nodes] = np.maximum(
                highs[tree.left[internal_nodes]], highs[tree.left[internal_nodes] + 1]
            )
        return cls(tree, lows, highs)

    def inside(self, node: int, tree: TreeTable) -> BoundingBoxTree:
        """Subdivide a node's bounding box using the splits of another tree.

        Missing values are routed left, so a left child's box is only tightened on axes that cannot have any.
        """
        lows, highs = (
            np.tile(bounds[node], (len(tree.left), 1))
            for bounds in (self.lows, self.highs)
        )
        for parent in np.flatnonzero(tree.left != np.arange(len(tree.left))):
            left = tree.left[parent]
            axis = tree.feature[parent]
            threshold = tree.threshold[parent]
            lows[left : left + 2], highs[left : left + 2] = lows[parent], highs[parent]
            lows[left + 1, axis] = np.nextafter(threshold, np.inf)
            if np.isfinite(lows[parent, axis]):
                highs[left, axis] = threshold
        return BoundingBoxTree(tree, lows, highs)

    def other_cells_within(
        self, points: np.ndarray, radii: np.ndarray, metric: DistanceMetric
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of points from other leaves whose search radius overlaps its bounding box.

        The caller may reduce ``radii`` in place during iteration to prune the remaining traversal.
        """
        point_cells = cell_of(self.tree, points)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            indices = indices[
                metric.to_box(points[indices], self.lows[node], self.highs[node])
                <= radii[indices]
            ]
            left = self.tree.left[node]
            if left == node:
                indices = indices[point_cells[indices] != node]
                if indices.size:
                    yield node, indices
            elif indices.size:
                stack += [(left + 1, indices), (left, indices)]


def _find_widest_split(
    points: np.ndarray, metric: DistanceMetric
) -> tuple[int, float] | None:
    """Return the axis and threshold that best split the points, or ``None`` if all points are identical."""
    n_missing = np.isnan(points).sum(axis=0)
    minority_counts = np.minimum(n_missing, len(points) - n_missing)
    if minority_counts.any():
        return int(minority_counts.argmax()), -np.inf
    has_variance = points.min(axis=0) < points.max(axis=0)
    if not has_variance.any():
        return None
    sample = points[:: max(len(points) // _SPLIT_SAMPLE, 1)]
    medians = np.partition(sample, len(sample) // 2, axis=0)[len(sample) // 2]
    feature = int(
        np.where(
            has_variance, (metric.terms(sample - medians) ** 2).mean(axis=0), -1.0
        ).argmax()
    )
    values = points[:, feature]
    return feature, float(min(medians[feature], values[values < values.max()].max()))

"""Histogram-based, level-wise tree growth with one scan per level.

Tasks aggregate gradients, Hessians and row counts by (node, feature, bin). The histograms are shuffled in shards,
each shard's best splits are selected where it is merged, and only those splits are collected to the driver.

All models use the same split criterion: a node with sums G and H scores ``G^2 / (H + l2)`` and predicts
``-G / (H + l2)`` (Chen and Guestrin 2016). With the negated label as gradient and the row weight as Hessian, the
gain of a split is its decrease in squared error, which for a 0/1 label is half its decrease in Gini impurity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from numpy.lib.recfunctions import unstructured_to_structured

from fitframe.models.trees.binned import BinnedSet
from fitframe.models.trees.nodes import TreeTable
from fitframe.models.trees.tally import (
    SparseHistogram,
    merge_tallies,
    narrowed,
    sum_by_cell,
)
from fitframe.runtime.partials import Block, AggregationRequest
from fitframe.runtime.training import Learner

# Returns a block's gradients, Hessians (None if all are 1) and per-tree sample counts of shape (n_trees, n_rows).
# Gradients and Hessians have shape (n_rows,) or (n_trees, n_rows).
RowTerms = Callable[[Block], tuple[np.ndarray, np.ndarray | None, np.ndarray]]
Columns = list[np.ndarray]

GRADIENT, HESSIAN, COUNT = range(3)
MAX_MODEL_LEAVES = 1 << 22
_CELLS_PER_SHARD = 1 << 17
_BYTES_PER_CELL = 20
_PATHS_PER_STEP = 1 << 14
_STEPS_PER_CHECK = 4
_VALUES_PER_AGGREGATION = 1 << 19
_ROUNDING_TOLERANCE = 1e-12
_SPLIT_DTYPE = np.dtype(
    [
        ("node", "i4"),
        ("slot", "i4"),
        ("bin", "u1"),
        ("gain", float),
        ("left", float, 3),
        ("total", float, 3),
    ]
)


@dataclass(frozen=True)
class TreeParams:
    """Size limits and regularization parameters for one tree.

    Attributes:
        min_split: minimum number of rows required to split a node.
        min_leaf: minimum number of rows in a child.
        min_child_weight: minimum Hessian sum in a child.
        min_gain: a split's gain (the children's total score minus the parent's) must exceed this value.
        l1: L1 regularization, applied as a soft threshold on a node's gradient sum.
        l2: L2 regularization, added to a node's Hessian sum.
        max_leaves: optional leaf limit, independent of the row count. At the limit, higher-gain splits take priority.
        symmetric: all nodes in a level share one split, chosen by total gain. Minimum node sizes do not apply.
        thresholds: number of candidate bin edges per feature for symmetric trees; ``None`` for all.
    """

    depth: int = 6
    min_split: int = 2
    min_leaf: int = 1
    min_child_weight: float = 0.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    max_leaves: int | None = None
    symmetric: bool = False
    thresholds: int | None = None

    def most_leaves(self, n_rows: int) -> int:
        """Return the maximum number of leaves in a tree trained on ``n_rows`` rows."""
        if self.symmetric:
            return 2**self.depth
        return max(
            min(self.max_leaves or n_rows, 2**self.depth, n_rows // self.min_leaf), 1
        )

    def value(self, sums: np.ndarray) -> np.ndarray:
        """Return the optimal leaf value for each node's sums, or 0 for an empty node."""
        return -self._shrunk(sums[GRADIENT]) / self._weight(sums[HESSIAN])

    def score(self, sums: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction from predicting ``value``."""
        return self._shrunk(sums[GRADIENT]) ** 2 / self._weight(sums[HESSIAN])

    def _shrunk(self, gradient: np.ndarray) -> np.ndarray:
        return gradient - np.clip(gradient, -self.l1, self.l1) if self.l1 else gradient

    def _weight(self, hessian: np.ndarray) -> np.ndarray:
        return hessian + self.l2 if self.l2 else np.where(hessian > 0, hessian, np.inf)


def grow(
    data: BinnedSet,
    shape: TreeParams,
    n_trees: int,
    row_terms: Callable[[np.ndarray], RowTerms],
    sample_features: Callable[[int], np.ndarray],
) -> Learner[tuple[TreeTable, np.ndarray]]:
    """Grow trees using shared scans. Return the trees, with bin indices as thresholds, and their per-node sums.

    Args:
        row_terms: called before each scan with the indices of the active trees; returns the function run in tasks.
        sample_features: returns candidate features for a given number of nodes: one row per node, or one shared row.
    """
    trees = TreeTable.leaves(np.zeros(n_trees))
    sums = np.zeros((n_trees, 3))
    node_to_tree = np.arange(n_trees, dtype=np.min_scalar_type(n_trees))
    open_nodes = trees.roots
    parents_by_level = []
    while trees.depth < shape.depth and open_nodes.size:
        features = sample_features(len(open_nodes))
        if trees.depth and shape.max_leaves and not shape.symmetric:
            below_leaf_limit = (_leaf_counts(node_to_tree) < shape.max_leaves)[
                node_to_tree[open_nodes]
            ]
            if not below_leaf_limit.any():
                break
            # With per-node feature sampling, keep all nodes: dropping any would shift the other trees' samples.
            open_nodes = open_nodes[below_leaf_limit | (len(features) > 1)]
        active_trees = np.flatnonzero(np.bincount(node_to_tree[open_nodes]))
        rows_per_node = int(sums[open_nodes, COUNT].mean()) or data.n_rows
        layout = _HistogramLayout(
            shape,
            len(open_nodes),
            features.shape[1],
            data.bin_counts[features].max(axis=0),
            rows_per_node,
        )
        routes = _RoutingTable.of(trees, active_trees, open_nodes, parents_by_level)
        histogram_fn = partial(
            _build_histograms, layout, routes, features, row_terms(active_trees)
        )
        # Per slot, a partition's non-empty cells are bounded by both the total cell count and its row count.
        cells_per_slot = min(
            layout.n_nodes * data.bin_counts[features].mean(),
            n_trees * data.n_rows / data.partitions,
        )
        find_splits = (
            layout.best_shared_split if shape.symmetric else layout.best_splits
        )
        by_shard = yield AggregationRequest(
            histogram_fn,
            int(_BYTES_PER_CELL * cells_per_slot * layout.n_slots),
            merge_tallies,
            find_splits,
        )
        splits = layout.combine([by_shard.pop(shard) for shard in sorted(by_shard)])
        sums[open_nodes[splits["node"]]] = splits["total"]
        # With per-node feature sampling, retry nodes that had no valid split using a new sample.
        retry_nodes = splits["node"][np.isinf(splits["gain"]) & (len(features) > 1)]
        splits = _apply_leaf_limit(
            shape, splits[splits["gain"] > shape.min_gain], open_nodes, node_to_tree
        )
        if not splits.size:
            break

        parents_by_level.append(parents := open_nodes[splits["node"]].astype(np.int32))
        child_sums = np.stack(
            [splits["left"], splits["total"] - splits["left"]], axis=1
        ).reshape(-1, 3)
        children = len(sums) + np.arange(len(child_sums))
        trees = trees.split(
            parents,
            features[splits["node"] % len(features), splits["slot"]],
            splits["bin"],
        )
        sums = np.concatenate([sums, child_sums])
        check_model_size((len(sums) + n_trees) // 2)
        node_to_tree = np.append(node_to_tree, node_to_tree[parents].repeat(2))
        can_split = shape.symmetric | (
            child_sums[:, COUNT] >= max(shape.min_split, 2 * shape.min_leaf)
        )
        open_nodes = np.concatenate([open_nodes[retry_nodes], children[can_split]])
    return replace(trees, value=shape.value(sums.T)), sums


def check_model_size(n_leaves: int) -> None:
    """Raise if the actual or projected leaf count is too large to send to tasks. Models are never truncated."""
    if n_leaves > MAX_MODEL_LEAVES:
        raise ValueError(
            f"the model would have over {MAX_MODEL_LEAVES} leaves; limit its trees, depth or max_leaves"
        )


def _apply_leaf_limit(
    shape: TreeParams,
    splits: np.ndarray,
    open_nodes: np.ndarray,
    node_to_tree: np.ndarray,
) -> np.ndarray:
    """Keep each tree's highest-gain splits without exceeding ``max_leaves``. Each split adds one leaf."""
    if shape.symmetric or shape.max_leaves is None:
        return splits
    tree_ids = node_to_tree[open_nodes[splits["node"]]]
    order = np.lexsort([-splits["gain"], tree_ids])
    rank = np.arange(len(order)) - np.searchsorted(tree_ids[order], tree_ids[order])
    return splits[
        np.sort(
            order[rank < shape.max_leaves - _leaf_counts(node_to_tree)[tree_ids[order]]]
        )
    ]


def _leaf_counts(node_to_tree: np.ndarray) -> np.ndarray:
    return (np.bincount(node_to_tree) + 1) // 2


@dataclass(frozen=True)
class _HistogramLayout:
    """Indexing, sharding and split search for one level's histogram.

    A *slot* is an index into a node's candidate features. Within a shard, cells are indexed by (node, slot, bin).
    Histograms are sharded by node or, for symmetric trees, by slot. Nodes with few rows have few non-empty cells,
    so more of them fit in a shard.
    """

    shape: TreeParams
    n_nodes: int
    n_slots: int
    slot_bins: np.ndarray
    node_rows: int

    @cached_property
    def n_bins(self) -> int:
        return int(self.slot_bins.max())

    @cached_property
    def slot_starts(self) -> np.ndarray:
        """Each slot's cell offset within a node, followed by the end offset. Only symmetric trees pad their slots."""
        return np.append(
            0,
            np.cumsum(
                np.full(self.n_slots, self.n_bins)
                if self.shape.symmetric
                else self.slot_bins
            ),
        )

    @cached_property
    def shard_nodes(self) -> int:
        cells_per_node = int(np.minimum(self.slot_bins, self.node_rows).sum())
        return (
            self.n_nodes
            if self.shape.symmetric
            else max(_CELLS_PER_SHARD // cells_per_node, 1)
        )

    @property
    def shard_slots(self) -> int:
        max_slots = max(_CELLS_PER_SHARD // (self.n_nodes * self.n_bins), 1)
        return min(max_slots, self.n_slots) if self.shape.symmetric else self.n_slots

    def best_splits(self, shard: int, histogram: SparseHistogram) -> Columns:
        """Return the best split for each node in a shard, breaking ties by lowest slot, then lowest bin.

        The gain is ``-inf`` if a node has no valid split. The threshold is the midpoint of the adjacent non-empty bins.
        """
        params = self.shape
        cells = histogram[0]
        sums = _expand_sums(histogram[1])
        nodes = cells // self.slot_starts[-1]
        offsets = cells - nodes * self.slot_starts[-1]
        slots = np.arange(self.n_slots).repeat(self.slot_bins).take(offsets)
        segments = nodes * self.n_slots + slots
        bins = offsets - self.slot_starts.take(slots)
        ends = np.flatnonzero(np.diff(segments, append=-1))
        lengths = np.diff(ends, prepend=-1)
        totals = np.add.reduceat(sums, ends - lengths + 1, axis=1)
        # Subtract each segment's total from the next segment's first cell to reset the cumulative sum per segment.
        sums[:, ends[:-1] + 1] -= totals[:, :-1]
        left = sums.cumsum(axis=1)
        total = totals.repeat(lengths, axis=1)
        right = total - left
        is_valid = (np.minimum(left[COUNT], right[COUNT]) >= params.min_leaf) & (
            total[COUNT] >= params.min_split
        )
        is_valid &= np.minimum(left[HESSIAN], right[HESSIAN]) >= params.min_child_weight
        parent_scores = (1 + _ROUNDING_TOLERANCE) * params.score(totals).repeat(lengths)
        gains = np.where(
            is_valid, params.score(left) + params.score(right) - parent_scores, -np.inf
        )

        best = _argmax_per_group(gains, nodes)
        midpoints = (bins[best] + bins[np.minimum(best + 1, len(bins) - 1)] - 1) // 2
        node = shard * self.shard_nodes + nodes[best]
        slot = slots[best]
        return _as_columns(
            node, slot, midpoints.clip(0), gains[best], *left[:, best], *total[:, best]
        )

    def best_shared_split(self, shard: int, histogram: SparseHistogram) -> Columns:
        """Find the split in a shard with the highest total gain across nodes, and return it for every node."""
        slots = np.arange(self.n_slots)[shard * self.shard_slots :][: self.shard_slots]
        dense = np.zeros((3, self.n_nodes * len(slots) * self.n_bins))
        dense[:, histogram[0]] = _expand_sums(histogram[1])
        left = dense.reshape(3, self.n_nodes, len(slots), self.n_bins).cumsum(axis=3)
        counts = self.slot_bins[slots, None]
        bins = np.arange(self.n_bins)
        n_groups = (self.shape.thresholds or self.n_bins) + 1
        slot, split_bin = np.nonzero(
            (bins < counts)
            & (bins * n_groups // counts < (bins + 1) * n_groups // counts)
        )
        left, total, score = (
            left[:, :, slot, split_bin],
            left[:, :, :1, -1],
            self.shape.score,
        )
        gains = (
            score(left) + score(total - left) - (1 + _ROUNDING_TOLERANCE) * score(total)
        ).sum(axis=0)
        best = gains.argmax()
        split = slots[slot[best]], split_bin[best], gains[best]
        return _as_columns(
            np.arange(self.n_nodes), *split, *left[:, :, best], *total[:, :, 0]
        )

    def combine(self, shard_results: list[Columns]) -> np.ndarray:
        """Combine the per-shard results into the splits for this level."""
        by_shard = list(map(_as_splits, shard_results))
        if self.shape.symmetric and by_shard:
            return max(by_shard, key=lambda splits: splits["gain"][0])
        return np.concatenate([np.zeros(0, _SPLIT_DTYPE), *by_shard])


@dataclass(frozen=True)
class _RoutingTable:
    """The splits leading to open nodes, stored in compact dtypes because they are sent to tasks on every scan.

    Open nodes are indexed first, followed by one sentinel node for all finished branches, then the internal nodes.
    Every node has two ``children``; for a terminal node, both point to the node itself.
    """

    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    n_open: int
    depth: int

    @classmethod
    def of(
        cls,
        trees: TreeTable,
        roots: np.ndarray,
        open_nodes: np.ndarray,
        parents_by_level: list[np.ndarray],
    ) -> _RoutingTable:
        reaches_open = np.zeros(len(trees.left), bool)
        n_open = len(open_nodes)
        reaches_open[open_nodes] = True
        for parents in reversed(parents_by_level):
            reaches_open[parents] = (
                reaches_open[trees.left[parents]]
                | reaches_open[trees.left[parents] + 1]
            )
        reaches_open[open_nodes] = False
        internal_nodes = np.flatnonzero(reaches_open)
        new_ids = np.full(len(reaches_open), n_open, np.int32)
        new_ids[open_nodes], new_ids[internal_nodes] = np.arange(
            n_open
        ), n_open + 1 + np.arange(len(internal_nodes))
        terminal_ids = np.arange(n_open + 1, dtype=np.int32)
        children = np.append(
            terminal_ids.repeat(2), new_ids[trees.left[internal_nodes, None] + [0, 1]]
        )
        feature, threshold = (
            np.pad(values[internal_nodes], (len(terminal_ids), 0))
            for values in (trees.feature, trees.threshold)
        )
        return cls(
            new_ids[roots],
            children,
            feature,
            threshold.astype(np.uint8),
            n_open,
            trees.depth,
        )

    def arrivals(
        self, bins: np.ndarray, sample_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (tree, row, node) index arrays for sampled rows that reach an open node, in cache-sized batches."""
        flat_bins = bins.ravel()
        batch_size = max(_PATHS_PER_STEP // len(bins), 1)
        for batch_start in range(0, len(sample_mask), batch_size):
            paths = np.flatnonzero(
                sample_mask[batch_start : batch_start + batch_size]
            ) + batch_start * len(bins)
            tree_ids = paths // len(bins)
            rows = paths - tree_ids * len(bins)
            nodes = self.roots.take(tree_ids)
            remaining_steps = self.depth
            while len(nodes):
                row_offsets = rows * bins.shape[1]
                for _ in range(min(remaining_steps, _STEPS_PER_CHECK)):
                    nodes = nodes.astype(np.intp)
                    goes_right = flat_bins.take(
                        row_offsets + self.feature.take(nodes)
                    ) > self.cut.take(nodes)
                    nodes = self.children.take(nodes + nodes + goes_right)
                remaining_steps -= _STEPS_PER_CHECK
                if nodes.max() < self.n_open:
                    break
                if nodes.min() <= self.n_open:
                    routed = np.flatnonzero(nodes < self.n_open)
                    pending = np.flatnonzero(nodes > self.n_open)
                    yield tree_ids.take(routed), rows.take(routed), nodes.take(routed)
                    tree_ids = tree_ids.take(pending)
                    rows = rows.take(pending)
                    nodes = nodes.take(pending)
            yield tree_ids, rows, nodes


def _build_histograms(
    layout: _HistogramLayout,
    routes: _RoutingTable,
    features: np.ndarray,
    row_terms: RowTerms,
    block: Block,
) -> Iterator[tuple[int, SparseHistogram]]:
    """Route a block's rows to the open nodes of every tree and yield one histogram per shard."""
    bins = block["bins"]
    gradients, hessians, sample_counts = row_terms(block)
    tree_ids, rows, nodes = map(
        np.concatenate, zip(*routes.arrivals(bins, sample_counts > 0))
    )
    paths = tree_ids * len(bins) + rows
    terms = [
        term.take(rows if term.ndim == 1 else paths)
        for term in (gradients, hessians)
        if term is not None
    ]
    if sample_counts.dtype != bool:
        # A row sampled multiple times is weighted but counted once, since no split can separate its duplicates.
        weights = sample_counts.take(paths)
        terms = [values * weights for values in [*terms, 1.0][:2]]

    # A level is sharded either by node or by slot, so one of the two shard indices is always 0.
    groups = list(_group_indices(nodes // layout.shard_nodes))
    for slot_shard, first_slot in enumerate(
        range(0, layout.n_slots, layout.shard_slots)
    ):
        shard_features = features[:, first_slot : first_slot + layout.shard_slots]
        n_slots = shard_features.shape[1]
        starts = layout.slot_starts[:n_slots]
        cells_per_node = layout.slot_starts[n_slots]
        starts = starts.astype(np.min_scalar_type(cells_per_node))
        shared_offsets = (
            bins.take(shard_features[0], axis=1) + starts
            if len(shard_features) == 1
            else None
        )
        for node_shard, group in groups:
            parts = []
            for batch in np.array_split(
                group, max(len(group) * n_slots // _VALUES_PER_AGGREGATION, 1)
            ):
                batch_rows = rows.take(batch)
                batch_nodes = nodes.take(batch)
                if shared_offsets is None:
                    offsets = (
                        bins.take(
                            shard_features.take(batch_nodes, axis=0)
                            + (batch_rows * bins.shape[1])[:, None]
                        )
                        + starts
                    )
                else:
                    offsets = shared_offsets.take(batch_rows, axis=0)
                cells = (
                    (batch_nodes - node_shard * layout.shard_nodes) * cells_per_node
                ).repeat(n_slots)
                cells += offsets.ravel()
                parts.append(
                    sum_by_cell(
                        cells,
                        [
                            *(values.take(batch).repeat(n_slots) for values in terms),
                            None,
                        ],
                    )
                )
            yield node_shard + slot_shard, merge_tallies(parts)


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs. Keys must be non-negative."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    bounds = np.searchsorted(keys[order], np.arange(keys.max(initial=-1) + 2))
    return (
        (key, order[start:end])
        for key, (start, end) in enumerate(zip(bounds, bounds[1:]))
        if start < end
    )


def _expand_sums(sums: np.ndarray) -> np.ndarray:
    """Return a copy with gradient, Hessian and count rows. For unit Hessians, the count is used as the Hessian sum."""
    return sums[[0, 1, -1]]


def _argmax_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum within each run of equal ``groups``."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    maxima = np.maximum.reduceat(values, starts).repeat(
        np.diff(starts, append=len(values))
    )
    candidates = np.flatnonzero(values == maxima)
    return candidates[np.diff(groups[candidates], prepend=-1) > 0]


def _as_columns(*fields: np.ndarray | float) -> Columns:
    """Return the flattened ``_SPLIT_DTYPE`` fields as columns, downcast for collection to the driver."""
    return [narrowed(values) for values in np.broadcast_arrays(*fields)]


def _as_splits(columns: Columns) -> np.ndarray:
    return unstructured_to_structured(
        np.stack(columns, axis=1, dtype=float), _SPLIT_DTYPE
    )

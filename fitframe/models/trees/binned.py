"""Training set for tree models, with features discretized into one-byte quantile bin indices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fitframe.models.trees.edges import ValueCounts
from fitframe.models.trees.nodes import TreeTable
from fitframe.runtime.arrow import map_batches, to_numpy
from fitframe.runtime.partials import (
    Block,
    AggregationRequest,
    aggregate,
    columns_as_blocks,
)
from fitframe.runtime.training import Learner, Model, Name, TrainingSet

MAX_BINS = 256
_SCANS_PER_MARGIN_UPDATE = 16


class BinnedSet(TrainingSet):
    """A ``TrainingSet`` whose blocks hold ``bins`` instead of ``features``.

    A feature with at most ``max_bins`` distinct values gets one bin per value. Other features are binned using counts
    over all rows, so unlike a quantile sketch, the result does not depend on partitioning or merge order. Missing
    values are assigned to the lowest bin.
    """

    # Eight bin indices fit in one double. Each partition emits its own histograms, so fewer partitions are cheaper.
    _FEATURES_PER_VALUE = 8

    def __init__(
        self,
        df: DataFrame,
        key: str,
        features: Column | str = "features",
        max_bins: int = MAX_BINS,
        **columns,
    ):
        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(
                f"max_bins must lie between 2 and {MAX_BINS}, not {max_bins}"
            )
        self._max_bins = max_bins
        super().__init__(df, key, features, **columns)
        self._margins: list[Margins] = []
        self._scans = 0

    def aggregate(
        self, requests: list[AggregationRequest], always_shuffle: bool = False
    ) -> list[dict[int, Any]]:
        """Compute the requested aggregations in a single scan.

        Even small histograms are merged on the executors, and only the selected splits are collected. The data sent
        to the driver therefore scales with the number of tree nodes, not the number of rows or partitions.
        """
        return super().aggregate(
            requests, always_shuffle or any(request.finish for request in requests)
        )

    def in_raw_units(self, trees: TreeTable) -> TreeTable:
        """Convert split thresholds from bin indices to raw feature values."""
        is_split = np.isfinite(trees.threshold)
        thresholds = trees.threshold.copy()
        thresholds[is_split] = self.edges[
            trees.feature[is_split], trees.threshold[is_split].astype(int)
        ]
        return replace(trees, threshold=thresholds)

    def new_margins(self) -> Margins:
        """Register and return an empty ``Margins`` whose per-row values are cached for the current training run."""
        self._margins.append(Margins(f"margins_{len(self._margins)}"))
        return self._margins[-1]

    def train(self, learners: Mapping[Name, Learner[Model]]) -> dict[Name, Model]:
        """Run the learners to completion and return their fitted models."""
        self._margins, self._scans = [], 0
        return super().train(learners)

    def _encoded(self, df: DataFrame) -> DataFrame:
        """Compute bin edges and assign bins before repartitioning, so only one byte per feature is shuffled."""
        features_df = df.select("features")
        max_bins = self._max_bins
        request = AggregationRequest(
            _count_values,
            merge=ValueCounts.merge,
            finish=lambda _, counts: counts.edges(max_bins),
        )
        (edges,) = aggregate(features_df, [request], features_df.rdd.getNumPartitions())
        self.bin_counts = np.array(
            [len(edges[feature]) + 1 for feature in range(self.n_features)]
        )
        self.edges = np.full((self.n_features, self.bin_counts.max()), np.inf)
        for feature, feature_edges in edges.items():
            self.edges[feature, : len(feature_edges)] = feature_edges
        passthrough_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in df.drop("features").dtypes
        )
        return map_batches(
            df, partial(_assign_bins, self.edges), f"{passthrough_schema}, bins binary"
        )

    @staticmethod
    def _decoded(batch: pa.RecordBatch) -> list[Block]:
        bins = np.frombuffer(b"".join(batch["bins"].to_pylist()), np.uint8).reshape(
            len(batch), -1
        )
        return [
            block | {"bins": bins}
            for block in columns_as_blocks(batch.drop_columns("bins"))
        ]

    def _after_scan(self) -> None:
        self._scans += 1
        if self._margins and self._scans % _SCANS_PER_MARGIN_UPDATE == 0:
            self.update(
                partial(
                    _store_margins,
                    {margins.column: margins.settle() for margins in self._margins},
                )
            )


class Margins:
    """A booster's weighted sum of tree outputs for each row.

    Blocks cache the margins as of the last update, and each scan adds only the trees appended or reweighted since
    then. This bounds the work per scan without rewriting the cache after every tree.
    """

    def __init__(self, column: str):
        self.column = column
        self.trees: list[TreeTable] = []
        self.weights = np.zeros(0)
        self._stored_weights: np.ndarray | None = None

    def append(self, tree: TreeTable, weight: float) -> None:
        """Add a tree with the given weight."""
        self.trees.append(tree)
        self.weights = np.append(self.weights, weight)

    def weighted_trees(self, weights: np.ndarray | None = None) -> TreeTable:
        """Return the trees scaled by their weights, or the first ``len(weights)`` trees scaled by ``weights``."""
        pairs = zip(self.trees, self.weights if weights is None else weights)
        return TreeTable.concatenate(
            [tree.scaled(weight) for tree, weight in pairs if weight]
        )

    def function(
        self, weights: np.ndarray | None = None
    ) -> Callable[[Block], np.ndarray]:
        """Return an executor-side function that computes a block's margins with the current or earlier ``weights``."""
        weights = self.weights if weights is None else weights
        if self._stored_weights is None:
            return partial(_add_trees, None, self.weighted_trees(weights))
        target, stored = (
            np.pad(w, (0, len(self.trees) - len(w)))
            for w in (weights, self._stored_weights)
        )
        return partial(_add_trees, self.column, self.weighted_trees(target - stored))

    def settle(self) -> Callable[[Block], np.ndarray]:
        """Return the margin function and mark the weights as cached. The caller must store its output in the blocks."""
        margin_fn = self.function()
        self._stored_weights = self.weights.copy()
        return margin_fn


def _add_trees(column: str | None, pending: TreeTable, block: Block) -> np.ndarray:
    return pending.total(block["bins"]) + (block[column] if column else 0.0)


def _store_margins(
    functions: dict[str, Callable[[Block], np.ndarray]], block: Block
) -> Block:
    return block | {column: margin_fn(block) for column, margin_fn in functions.items()}


def _count_values(block: Block) -> Iterator[tuple[int, ValueCounts]]:
    return enumerate(map(ValueCounts.of, block["features"].T))


def _assign_bins(
    edges: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = zip(edges, np.fmax(to_numpy(batch["features"]), -np.inf).T)
        bins = np.column_stack(
            [
                np.searchsorted(feature_edges, values).astype(np.uint8)
                for feature_edges, values in columns
            ]
        )
        yield batch.drop_columns("features").append_column(
            "bins", pa.array(map(bytes, bins), pa.binary())
        )

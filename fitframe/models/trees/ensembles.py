"""Single trees, bagging, random forests, AdaBoost and gradient boosting, for regression and for 0/1 labels.

Row sampling uses a hash of the row key, and gradients are quantized so that sums over up to half a billion rows are
exact. The fitted trees are therefore independent of executor count and partitioning. For larger datasets, sums are
still computed in a fixed order, so reruns produce the same trees.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np

from fitframe.models.numerics import logistic
from fitframe.models.trees.binned import BinnedSet, Margins
from fitframe.models.trees.growth import (
    GRADIENT,
    HESSIAN,
    RowTerms,
    TreeParams,
    grow,
    check_model_size,
)
from fitframe.models.trees.nodes import TreeEnsemble, TreeTable
from fitframe.operators.features import compute_class_weights
from fitframe.runtime.partials import Block, AggregationRequest
from fitframe.runtime.training import Learner, get_train_mask, row_uniform, total

UNPRUNED = TreeParams(depth=100)
VALIDATION_SHARE = 0.1
BALANCED_PER_SAMPLE = "balanced_per_sample"
_TREES_PER_STAGE = 256
_CELLS_PER_STAGE = 1 << 25
_DRAWS_PER_STEP = 1 << 16
_QUANTIZATION_BITS = 24
_VALIDATION_SALT = 1 << 41
# CDF of Poisson(1), which models how many times a row appears in a bootstrap sample of a large table.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


@dataclass(frozen=True)
class Forest:
    """An averaged ensemble of squared-error trees. For a 0/1 label these are Gini trees and the mean is a probability.

    Attributes:
        bootstrap: grow each tree on its own sample, drawn with replacement.
        features: the number of candidate features per split: ``all``, ``sqrt``, ``log2`` or an integer.
        class_weight: for a 0/1 label, one of ``features.CLASS_WEIGHTINGS``, or ``BALANCED_PER_SAMPLE`` to balance the
            classes within each tree's sample.
    """

    trees: int = 100
    shape: TreeParams = UNPRUNED
    bootstrap: bool = True
    features: str | int = "sqrt"
    class_weight: str = "none"
    seed: int = 42

    @classmethod
    def single_tree(cls, shape: TreeParams = UNPRUNED) -> Forest:
        """Configure a single decision tree that uses all rows and features."""
        return cls(1, shape, bootstrap=False, features="all")

    @classmethod
    def bagging(cls, n_trees: int, shape: TreeParams = UNPRUNED) -> Forest:
        """Configure bagged trees that consider all features at each split."""
        return cls(n_trees, shape, features="all")

    def learner(
        self, data: BinnedSet, held_out: int | None = None
    ) -> Learner[TreeEnsemble]:
        """Fit on the rows outside the ``held_out`` fold."""
        label_stats = yield from _LabelStats.summary(held_out)
        feature_sampler = partial(
            _sample_features,
            np.random.default_rng(self.seed),
            np.arange(data.n_features),
            self.features,
        )
        stages, n_leaves = [], 0
        for tree_ids in map(
            np.array, batched(range(self.trees), self._side_by_side(data))
        ):
            weights = yield from self._class_weights(label_stats, tree_ids, held_out)
            make_row_terms = partial(
                self._terms_of_growing, label_stats, weights, tree_ids, held_out
            )
            stage = (
                yield from grow(
                    data, self.shape, len(tree_ids), make_row_terms, feature_sampler
                )
            )[0]
            stages.append(stage := data.in_raw_units(stage.scaled(1 / self.trees)))
            check_model_size(n_leaves := n_leaves + stage.n_leaves)
        return TreeEnsemble(
            TreeTable.concatenate(stages),
            label_stats.mean,
            low=label_stats.low,
            high=label_stats.high,
        )

    def _side_by_side(self, data: BinnedSet) -> int:
        """Return the number of trees to grow concurrently, limited by histogram memory per task."""
        cells_per_feature = min(
            self.shape.most_leaves(data.n_rows) * data.bin_counts.mean(), data.n_rows
        )
        cells_per_tree = cells_per_feature * _features_per_split(
            self.features, data.n_features
        )
        return int(np.clip(_CELLS_PER_STAGE // cells_per_tree, 1, _TREES_PER_STAGE))

    def _class_weights(
        self, label_stats: _LabelStats, tree_ids: np.ndarray, held_out: int | None
    ) -> Learner[np.ndarray | None]:
        """Return the class weights, either shared by all trees or as one row per tree; None if unweighted."""
        if self.class_weight != BALANCED_PER_SAMPLE:
            return (
                None
                if self.class_weight == "none"
                else label_stats.class_weights(self.class_weight)
            )
        one_hot = np.eye(len(label_stats.class_sizes))

        def count_sampled_classes(block: Block) -> tuple:
            return (
                self._copies(tree_ids, held_out, block)
                @ one_hot[block["label"].astype(int)],
            )

        (class_counts,) = yield from total(
            count_sampled_classes, len(tree_ids) * len(one_hot)
        )
        return np.array(
            [compute_class_weights(counts, "balanced") for counts in class_counts]
        )

    def _copies(
        self, tree_ids: np.ndarray, held_out: int | None, block: Block
    ) -> np.ndarray:
        train_mask = get_train_mask(block, held_out)
        if not self.bootstrap:
            return np.tile(train_mask, (len(tree_ids), 1))
        chunks = np.array_split(
            tree_ids,
            min(len(tree_ids) * len(train_mask) // _DRAWS_PER_STEP + 1, len(tree_ids)),
        )
        draws = (
            row_uniform(block["row_id"], self.seed, chunk[:, None]) for chunk in chunks
        )
        return train_mask * np.vstack(
            [
                sum((u > threshold).view(np.uint8) for threshold in _POISSON_CDF)
                for u in draws
            ]
        )

    def _terms_of_growing(
        self,
        label_stats: _LabelStats,
        weights: np.ndarray | None,
        tree_ids: np.ndarray,
        held_out: int | None,
        active_trees: np.ndarray,
    ) -> RowTerms:
        active_weights = (
            weights[active_trees]
            if self.class_weight == BALANCED_PER_SAMPLE
            else weights
        )
        return partial(
            self._row_terms,
            label_stats,
            active_weights,
            tree_ids[active_trees],
            held_out,
        )

    def _row_terms(
        self,
        label_stats: _LabelStats,
        class_weights: np.ndarray | None,
        tree_ids: np.ndarray,
        held_out: int | None,
        block: Block,
    ) -> tuple:
        sample_counts = self._copies(tree_ids, held_out, block)
        gradients = _quantize(label_stats.mean - block["label"], label_stats.span)
        if class_weights is None:
            return gradients, None, sample_counts
        weights = _quantize(class_weights, 1.0)[..., block["label"].astype(int)]
        return _quantize(gradients * weights, label_stats.span), weights, sample_counts


@dataclass(frozen=True)
class Booster:
    """Second-order gradient boosting.

    Attributes:
        loss: ``squared``, or ``log`` for a 0/1 label.
        row_share: the fraction of rows sampled for each tree.
        column_share: the fraction of features sampled for each tree.
        features: the number of those features considered per split: ``all``, ``sqrt``, ``log2`` or an integer.
        class_weight: one of ``features.CLASS_WEIGHTINGS``, for log loss.
        positive_weight: an additional multiplier on the weight of class 1.
        drop_rate: the probability that an earlier tree is dropped while the next is grown. The dropped trees and the
            new tree are then rescaled to share their weight (DART; Rashmi and Gilad-Bachrach 2015).
        patience: if set, hold out 10% of the rows for validation and stop early after this many consecutive trees
            fail to improve the validation loss. Trees after the best iteration are discarded.
    """

    trees: int = 100
    rate: float = 0.1
    shape: TreeParams = TreeParams(depth=6, min_child_weight=1.0, l2=1.0)
    loss: str = "squared"
    row_share: float = 1.0
    column_share: float = 1.0
    features: str | int = "all"
    class_weight: str = "none"
    positive_weight: float = 1.0
    drop_rate: float = 0.0
    patience: int | None = None
    seed: int = 42

    def __post_init__(self):
        if self.loss not in ("squared", "log"):
            raise ValueError(f"the loss must be 'squared' or 'log', not {self.loss!r}")
        if self.shape.symmetric and self.features != "all":
            raise ValueError(
                "the nodes of a symmetric tree share their split, so they cannot draw their own features"
            )

    def learner(
        self, data: BinnedSet, held_out: int | None = None
    ) -> Learner[TreeEnsemble]:
        """Fit on the rows outside the ``held_out`` fold."""
        label_stats = yield from _LabelStats.summary(held_out)
        objective = _Objective.of(self, label_stats, held_out)
        rng = np.random.default_rng(self.seed)
        margins = data.new_margins()
        n_columns = max(int(self.column_share * data.n_features), 1)
        early_stopping = _EarlyStopping(objective, margins)
        n_leaves = 0
        for tree_id in range(self.trees):
            dropped = rng.random(tree_id) < self.drop_rate
            full_weights, margins.weights = margins.weights, np.where(
                dropped, 0.0, margins.weights
            )
            feature_pool = np.sort(
                rng.choice(data.n_features, n_columns, replace=False)
            )
            tree, _ = yield from grow(
                data,
                self.shape,
                1,
                lambda _, tree_id=tree_id: partial(
                    objective.row_terms, margins.function(), tree_id
                ),
                partial(_sample_features, rng, feature_pool, self.features),
            )
            n_rescaled = dropped.sum() + 1
            margins.weights = np.where(
                dropped, full_weights * (n_rescaled - 1) / n_rescaled, full_weights
            )
            margins.append(tree, self.rate / n_rescaled)
            check_model_size(n_leaves := n_leaves + tree.n_leaves)
            if self.patience and (
                yield from early_stopping.is_due(is_last=tree_id + 1 == self.trees)
            ):
                break
        return objective.model(
            data.in_raw_units(margins.weighted_trees(early_stopping.best_weights))
        )


@dataclass(frozen=True)
class AdaBoost:
    """A weighted vote of Gini trees, each grown with more weight on previously misclassified rows.

    Implements SAMME (Zhu, Zou, Rosset and Hastie 2009) for a 0/1 label. Training stops early if a tree has zero error
    or is no better than chance.
    """

    trees: int = 100
    rate: float = 1.0
    shape: TreeParams = TreeParams(depth=1)

    def learner(
        self, data: BinnedSet, held_out: int | None = None
    ) -> Learner[TreeEnsemble]:
        """Fit on the rows outside the ``held_out`` fold."""
        votes, log_mean_weight, n_leaves = data.new_margins(), 0.0, 0
        for _ in range(self.trees):
            tree, node_sums = yield from grow(
                data,
                self.shape,
                1,
                lambda _, shift=log_mean_weight: partial(
                    _adaboost_row_terms, votes.function(), shift, held_out
                ),
                lambda _: np.arange(data.n_features)[None],
            )
            leaf_sums = node_sums[np.isinf(tree.threshold)]
            error = (
                1 - np.abs(leaf_sums[:, GRADIENT]).sum() / leaf_sums[:, HESSIAN].sum()
            ) / 2
            if error >= 0.5:
                break
            tree_weight = (
                self.rate * math.log((1 - error) / error) if error > 0 else 1.0
            )
            votes.append(
                replace(tree, value=np.where(tree.value > 0, 1.0, -1.0)), tree_weight
            )
            check_model_size(n_leaves := n_leaves + tree.n_leaves)
            if error <= 0:
                break
            log_mean_weight += math.log(
                error * math.exp(tree_weight / 2)
                + (1 - error) * math.exp(-tree_weight / 2)
            )
        trees = votes.weighted_trees(2 * votes.weights / (votes.weights.sum() or 1.0))
        return TreeEnsemble(data.in_raw_units(trees), 0.0, log_odds=True)


@dataclass(frozen=True)
class _LabelStats:
    """Count, sum and range of the training labels."""

    count: int
    sum: float
    low: float
    high: float

    @classmethod
    def summary(cls, held_out: int | None) -> Learner[_LabelStats]:
        def summarize_block(block: Block) -> list[tuple[int, tuple]]:
            y = block["label"][get_train_mask(block, held_out)].astype(float)
            return [
                (0, (len(y), y.sum(), y.min(initial=np.inf), y.max(initial=-np.inf)))
            ]

        def merge(parts: list[tuple]) -> tuple:
            counts, sums, lows, highs = zip(*parts)
            return sum(counts), float(sum(sums)), float(min(lows)), float(max(highs))

        label_stats = cls(*(yield AggregationRequest(summarize_block, 32, merge))[0])
        if not label_stats.count or not math.isfinite(label_stats.sum):
            raise ValueError("a tree model needs at least one row, and finite labels")
        return label_stats

    @property
    def span(self) -> float:
        return self.high - self.low or 1.0

    @property
    def mean(self) -> float:
        return float(_quantize(self.sum / self.count, self.span))

    @property
    def class_sizes(self) -> np.ndarray:
        if not {self.low, self.high} <= {0.0, 1.0}:
            raise ValueError("class weights and log loss need a 0/1 label")
        return np.array([self.count - self.sum, self.sum])

    def class_weights(self, weighting: str) -> np.ndarray:
        return compute_class_weights(self.class_sizes, weighting)


@dataclass(frozen=True)
class _Objective:
    """Computes a booster's loss and its derivatives from a block's margins."""

    booster: Booster
    base: float
    span: float
    class_weights: np.ndarray | None
    held_out: int | None

    @classmethod
    def of(
        cls, booster: Booster, label_stats: _LabelStats, held_out: int | None
    ) -> _Objective:
        if booster.loss == "squared":
            return cls(booster, label_stats.mean, label_stats.span, None, held_out)
        weights = label_stats.class_weights(booster.class_weight) * [
            1.0,
            booster.positive_weight,
        ]
        negative, positive = np.maximum(label_stats.class_sizes * weights, 1e-6)
        return cls(booster, math.log(positive / negative), 1.0, weights, held_out)

    def model(self, trees: TreeTable) -> TreeEnsemble:
        return TreeEnsemble(trees, self.base, log_odds=self.class_weights is not None)

    def row_terms(
        self, margin_fn: Callable[[Block], np.ndarray], tree_id: int, block: Block
    ) -> tuple:
        train_mask = get_train_mask(block, self.held_out)
        if self.booster.patience:
            train_mask &= ~self._validates(block)
        if self.booster.row_share < 1:
            train_mask &= (
                row_uniform(block["row_id"], self.booster.seed, tree_id)
                < self.booster.row_share
            )
        scores = self.base + margin_fn(block)
        y = block["label"]
        if self.class_weights is None:
            return _quantize(scores - y, self.span), None, train_mask[None]
        p = logistic(scores)
        weights = self.class_weights[y.astype(int)]
        return (
            _quantize(weights * (p - y), self.span),
            _quantize(weights * p * (1 - p), self.span),
            train_mask[None],
        )

    def validation_loss(
        self, margin_fn: Callable[[Block], np.ndarray], block: Block
    ) -> tuple[int, float]:
        validation_mask = get_train_mask(block, self.held_out) & self._validates(block)
        scores = (self.base + margin_fn(block))[validation_mask]
        y = block["label"][validation_mask]
        if self.class_weights is None:
            return len(y), ((scores - y) ** 2).sum()
        return len(y), self.class_weights[y.astype(int)] @ (
            np.logaddexp(0, scores) - y * scores
        )

    def _validates(self, block: Block) -> np.ndarray:
        return (
            row_uniform(block["row_id"], self.booster.seed, _VALIDATION_SALT)
            < VALIDATION_SHARE
        )


class _EarlyStopping:
    """Tracks the validation loss for each boosting iteration.

    Early stopping cannot trigger until ``patience`` iterations after the best, so their losses are batched in one scan.
    """

    def __init__(self, objective: _Objective, margins: Margins):
        self.best_weights: np.ndarray | None = None
        self._objective = objective
        self._margins = margins
        self._best_loss = np.inf
        self._best_size = 0
        self._unchecked = []

    def is_due(self, is_last: bool) -> Learner[bool]:
        """Record the latest iteration and return whether training should stop."""
        self._unchecked.append(self._margins.weights)
        if self._is_overdue() or is_last:
            loss_fn = self._objective.validation_loss
            margin_fns = list(map(self._margins.function, self._unchecked))
            sums = yield from total(
                lambda block: [np.array(loss_fn(f, block)) for f in margin_fns],
                2 * len(margin_fns),
            )
            for weights, (n_rows, loss) in zip(self._unchecked, sums):
                if loss < self._best_loss or not n_rows:
                    self._best_loss, self._best_size, self.best_weights = (
                        loss,
                        len(weights),
                        weights,
                    )
            self._unchecked = []
        return self._is_overdue()

    def _is_overdue(self) -> bool:
        return (
            len(self._margins.weights) - self._best_size
            >= self._objective.booster.patience
        )


def _adaboost_row_terms(
    votes: Callable[[Block], np.ndarray],
    log_mean_weight: float,
    held_out: int | None,
    block: Block,
) -> tuple:
    """Weight each row by its exponential loss under the current ensemble, normalized to a mean weight of 1."""
    signs = 2.0 * block["label"] - 1
    weights = _quantize(
        np.exp(np.minimum(-signs * votes(block) / 2 - log_mean_weight, 100)), 1.0
    )
    return -signs * weights, weights, get_train_mask(block, held_out)[None]


def _quantize(values: np.ndarray | float, span: float) -> np.ndarray:
    """Round values to multiples of a power of two near ``span / 2^24``, so that sums are exact in any order."""
    step = 2.0 ** (math.ceil(math.log2(span)) - _QUANTIZATION_BITS)
    return np.rint(values / step) * step


def _features_per_split(rule: str | int, n_features: int) -> int:
    counts = {
        "all": n_features,
        "sqrt": math.isqrt(n_features),
        "log2": max(int(math.log2(n_features)), 1),
    }
    if isinstance(rule, str) and rule not in counts:
        raise ValueError(
            f"features per split must be a number or one of {list(counts)}, not {rule!r}"
        )
    return counts.get(rule, rule)


def _sample_features(
    random: np.random.Generator, pool: np.ndarray, rule: str | int, n_nodes: int
) -> np.ndarray:
    """Sample distinct features per node with Floyd's algorithm, or return ``pool`` as one row if all are needed."""
    sample_size = _features_per_split(rule, len(pool))
    if sample_size >= len(pool):
        return pool[None]
    sampled = np.empty((sample_size, n_nodes), int)
    for i, max_index in enumerate(range(len(pool) - sample_size, len(pool))):
        candidates = random.integers(max_index + 1, size=n_nodes)
        sampled[i] = np.where(
            (sampled[:i] == candidates).any(axis=0), max_index, candidates
        )
    return np.ascontiguousarray(pool[sampled.T], np.min_scalar_type(pool.max()))

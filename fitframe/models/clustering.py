"""k-means and Gaussian mixtures on standardized features, fitted for multiple cluster counts and restarts at once.

Initialization follows k-means|| (Bahmani et al. 2012). A few scans sample landmarks from the full dataset, favouring
rows far from the existing landmarks so that even a single outlier is covered. Rows are then aggregated into one cell
per nearest landmark, and each restart is fitted on those aggregates in its own task. Finally, all models are refined
on the full dataset, sharing one scan per Lloyd or EM iteration. Converged models are excluded from later scans.

Both methods are linear in a few *terms* of a row (its sufficient statistics): 1, its features and, for a mixture, their
pairwise products. A task computes the terms once, so scoring and per-cluster aggregation take two matrix products per
model. The summed terms of a cell act as a single row weighted by the cell's row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column

from fitframe.functions.arrays import affine_transform, affine_rows, argmax
from fitframe.functions.columns import col
from fitframe.models.numerics import softmax
from fitframe.runtime.arrow import batch_udf
from fitframe.runtime.partials import Block, AggregationRequest, add_up
from fitframe.runtime.training import Learner, Name, TrainingSet, row_uniform, total

COVARIANCE_REGULARIZATION = 1e-6
_LANDMARK_ROUNDS, _LANDMARKS_PER_ROUND = 5, 128
_PRODUCTS_PER_STEP = 1 << 19


@dataclass(frozen=True)
class KMeansModel:
    """A k-means model with one centroid per row of ``means``."""

    means: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each row."""
        return (
            affine_rows(-2 * self.means, (self.means**2).sum(axis=1), x)
            .argmin(axis=1)
            .astype(np.int32)
        )

    def label(self, features: Column | str = "features") -> Column:
        """Return the predicted cluster as a column expression. Small models are evaluated in the JVM."""
        return argmax(
            affine_transform(features, 2 * self.means, -(self.means**2).sum(axis=1))
        )

    def reordered(self, order: Sequence[int]) -> KMeansModel:
        """Return a copy of the model with its clusters in the given order."""
        return KMeansModel(self.means[order])

    @staticmethod
    def terms(x: np.ndarray) -> np.ndarray:
        """Return one column of terms per input row: 1, its features and its squared norm."""
        return np.vstack([np.ones(len(x)), x.T, np.vecdot(x, x)])

    def statistics(self, terms: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the within-cluster sum of squares and the sum of the terms per cluster."""
        coefficients = np.column_stack(
            [
                np.vecdot(self.means, self.means),
                -2 * self.means,
                np.ones(len(self.means)),
            ]
        )
        distances = coefficients @ terms
        min_distances = distances.min(axis=0)
        membership = distances == min_distances
        if np.count_nonzero(membership) > len(min_distances):
            membership &= membership.cumsum(axis=0) == 1
        return min_distances.clip(0).sum(), membership.astype(float) @ terms.T

    def refitted(self, sums: np.ndarray) -> KMeansModel:
        """Return a model with each centroid set to its cluster mean. Empty clusters keep their centroid."""
        return KMeansModel(
            np.where(
                sums[:, :1] > 0, sums[:, 1:-1] / np.maximum(sums[:, :1], 1), self.means
            )
        )


@dataclass(frozen=True)
class GaussianMixtureModel:
    """A mixture of Gaussians with full covariances."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_sums(cls, sums: np.ndarray, n_features: int) -> GaussianMixtureModel:
        """Return the maximum-likelihood mixture given each component's weighted sum of the terms."""
        sizes = sums[:, 0] + np.finfo(float).eps
        means, products = np.split(sums[:, 1:] / sizes[:, None], [n_features], axis=1)
        i, j = np.triu_indices(n_features)
        covariances = np.empty((len(sums), n_features, n_features))
        covariances[:, i, j] = covariances[:, j, i] = (
            products - means[:, i] * means[:, j]
        )
        return cls(
            sizes / sizes.sum(),
            means,
            covariances + COVARIANCE_REGULARIZATION * np.eye(n_features),
        )

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the most probable component of each row."""
        labels = [
            (self._log_density @ self.terms(chunk)).argmax(axis=0)
            for chunk in _steps(x)
        ]
        return np.concatenate(labels).astype(np.int32)

    def label(self, features: Column | str = "features") -> Column:
        """Return the predicted component as a column expression."""
        return batch_udf(self.predict, "int")(col(features))

    def reordered(self, order: Sequence[int]) -> GaussianMixtureModel:
        """Return a copy of the model with its components in the given order."""
        return GaussianMixtureModel(
            self.weights[order], self.means[order], self.covariances[order]
        )

    @staticmethod
    def terms(x: np.ndarray) -> np.ndarray:
        """Return one column of terms per input row: 1, its features and their pairwise products."""
        features = np.ascontiguousarray(x.T)
        return np.vstack(
            [
                np.ones(len(x)),
                features,
                *[feature * features[i:] for i, feature in enumerate(features)],
            ]
        )

    def statistics(self, terms: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and each component's responsibility-weighted sum of the terms."""
        responsibilities, log_densities = softmax(
            self._log_density @ terms / terms[0], axis=0
        )
        return -log_densities @ terms[0], responsibilities @ terms.T

    def refitted(self, sums: np.ndarray) -> GaussianMixtureModel:
        """Return the model produced by the M-step of EM."""
        return self.from_sums(sums, self.means.shape[1])

    @cached_property
    def _log_density(self) -> np.ndarray:
        """The coefficients of the terms in each component's weighted log density."""
        precisions = np.linalg.inv(self.covariances)
        precisions = (precisions + precisions.mT) / 2
        linear = np.vecdot(precisions, self.means[:, None])
        log_dets = np.linalg.slogdet(2 * np.pi * self.covariances)[1]
        constant = np.log(self.weights) - (log_dets + np.vecdot(linear, self.means)) / 2
        i, j = np.triu_indices(self.means.shape[1])
        return np.column_stack(
            [constant, linear, precisions[:, i, j] * np.where(i == j, -0.5, -1.0)]
        )


ClusterModel = KMeansModel | GaussianMixtureModel


@dataclass(frozen=True)
class ClusterFit:
    """A fitted model with its ``loss`` over all rows: the within-cluster sum of squares or negative log-likelihood."""

    model: ClusterModel
    loss: float
    iterations: int


@dataclass(frozen=True)
class KMeans:
    """Lloyd's algorithm. Converges when the relative decrease in the sum of squares is at most ``tolerance``."""

    starts: int = 10
    max_iterations: int = 1000
    tolerance: float = 1e-4
    seed: int = 42

    terms = staticmethod(KMeansModel.terms)

    def initial(
        self, cells: _LandmarkCells, k: int, rng: np.random.Generator
    ) -> KMeansModel:
        """Select initial centroids from the cell means using greedy k-means++ (Arthur and Vassilvitskii 2007)."""

        def sample_means(weights: np.ndarray, n: int) -> np.ndarray:
            return cells.means[
                np.searchsorted(weights.cumsum(), rng.random(n) * weights.sum()).clip(
                    0, len(weights) - 1
                )
            ]

        centroids, costs = [], np.inf
        for _ in range(k):
            candidates = (
                sample_means(costs, 2 + int(np.log(k)))
                if centroids
                else sample_means(cells.sizes, 1)
            )
            candidate_costs = np.minimum(
                costs,
                cells.sizes * ((cells.means - candidates[:, None]) ** 2).sum(axis=2),
            )
            best = candidate_costs.sum(axis=1).argmin()
            centroids.append(candidates[best])
            costs = candidate_costs[best]
        return KMeansModel(np.array(centroids))

    def settled(self, previous_loss: float, loss: float, n_rows: int) -> bool:
        """Return whether the loss has converged."""
        return previous_loss - loss <= self.tolerance * loss


@dataclass(frozen=True)
class GaussianMixture:
    """Expectation maximization. Converges when the mean log-likelihood improves by less than ``tolerance``."""

    starts: int = 10
    max_iterations: int = 100
    tolerance: float = 1e-3
    seed: int = 42

    terms = staticmethod(GaussianMixtureModel.terms)

    def initial(
        self, cells: _LandmarkCells, k: int, rng: np.random.Generator
    ) -> GaussianMixtureModel:
        """Initialize the mixture from k-means cluster assignments."""
        kmeans_cells = replace(
            cells, terms=KMeansModel.terms(cells.means) * cells.sizes
        )
        membership = np.eye(k)[
            _fit_on_cells(KMeans(), kmeans_cells, k, rng).predict(cells.means)
        ]
        return GaussianMixtureModel.from_sums(
            (cells.terms @ membership).T, cells.means.shape[1]
        )

    def settled(self, previous_loss: float, loss: float, n_rows: int) -> bool:
        """Return whether the loss has converged."""
        return previous_loss - loss < self.tolerance * n_rows


ClusteringMethod = KMeans | GaussianMixture


def sweep(
    data: TrainingSet, method: ClusteringMethod, counts: Sequence[int]
) -> dict[int, ClusterFit]:
    """Return the best fit across ``method.starts`` restarts for each cluster count."""
    landmarks = np.zeros((0, data.n_features))
    for _ in range(_LANDMARK_ROUNDS):
        landmarks = data.fit(
            oversample_by_distance(
                landmarks, max(_LANDMARKS_PER_ROUND, 2 * max(counts)), method.seed
            )
        )
    initialize = partial(_initialize_models, method, counts, data.n_features)
    (initial_models,) = data.aggregate(
        [AggregationRequest(partial(_cell_sums, method, landmarks), finish=initialize)]
    )
    fits = data.fit(
        refine_models(
            data,
            method,
            {
                (k, start): initial_models[start][k]
                for k in counts
                for start in initial_models
            },
        )
    )
    return {
        k: min((fits[k, start] for start in initial_models), key=lambda fit: fit.loss)
        for k in counts
    }


def refine_models(
    data: TrainingSet, method: ClusteringMethod, models: Mapping[Name, ClusterModel]
) -> Learner[dict[Name, ClusterFit]]:
    """Refine each model on the full dataset until it converges or reaches ``method.max_iterations``."""
    fits = {name: ClusterFit(model, np.inf, 0) for name, model in models.items()}
    n_terms = len(next(iter(models.values())).terms(np.zeros((1, data.n_features))))
    for iteration in range(method.max_iterations + 1):
        size = n_terms * sum(len(model.means) for model in models.values())
        losses, *sums = yield from total(
            partial(_block_statistics, list(models.values())), size
        )
        unconverged = {}
        for (name, model), loss, model_sums in zip(
            models.items(), losses.tolist(), sums
        ):
            if not method.settled(fits[name].loss, loss, data.n_rows):
                unconverged[name] = model.refitted(model_sums)
            fits[name] = ClusterFit(model, loss, iteration)
        if not (models := unconverged):
            break
    return fits


def oversample_by_distance(
    points: np.ndarray, n_samples: int, seed: int
) -> Learner[np.ndarray]:
    """Append up to ``n_samples`` sampled rows to ``points``, weighted by squared distance to the nearest point."""

    def merge_samples(partials: list[tuple]) -> tuple:
        sort_keys, rows = map(np.concatenate, zip(*partials))
        selected = np.argsort(sort_keys, kind="stable")[:n_samples]
        return sort_keys[selected], rows[selected]

    def sample_block(block: Block) -> list[tuple]:
        x = block["features"]
        weights = (
            (_relative_squared_distances(points, x).min(axis=1) + np.vecdot(x, x)).clip(
                1e-30
            )
            if len(points)
            else 1.0
        )
        return [
            (
                0,
                merge_samples(
                    [
                        (
                            -np.log1p(-row_uniform(block["row_id"], seed, len(points)))
                            / weights,
                            x,
                        )
                    ]
                ),
            )
        ]

    samples = yield AggregationRequest(
        sample_block, 8 * n_samples * (points.shape[1] + 1), merge_samples
    )
    return np.vstack([points, samples[0][1]])


def mixture_parameters(k: int, n_features: int) -> int:
    """Return the number of free parameters in a mixture of ``k`` full-covariance Gaussians."""
    return k * (n_features + n_features * (n_features + 1) // 2 + 1) - 1


def _steps(x: np.ndarray) -> list[np.ndarray]:
    """Split a block into chunks to limit the memory used by the expanded terms."""
    return np.array_split(x, min(x.size * x.shape[1] // _PRODUCTS_PER_STEP + 1, len(x)))


def _block_statistics(models: Sequence[ClusterModel], block: Block) -> tuple:
    """Return an array of model losses, followed by each model's per-cluster sums."""

    def chunk_statistics(x: np.ndarray) -> tuple:
        terms = models[0].terms(x)
        losses, sums = zip(*(model.statistics(terms) for model in models))
        return np.array(losses), *sums

    return add_up([chunk_statistics(x) for x in _steps(block["features"])])


@dataclass(frozen=True)
class _LandmarkCells:
    """Rows aggregated by nearest landmark. Each cell has a column of summed terms, a row count and a mean."""

    terms: np.ndarray
    sizes: np.ndarray
    means: np.ndarray


def _relative_squared_distances(points: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return each row's squared distance to each point, minus the row's squared norm."""
    return np.vecdot(points, points) - x @ (2 * points.T)


def _cell_sums(
    method: ClusteringMethod, landmarks: np.ndarray, block: Block
) -> list[tuple[int, tuple]]:
    """Sum the terms by nearest landmark and emit the result once for each restart's task."""

    def chunk_sums(x: np.ndarray) -> tuple:
        nearest = _relative_squared_distances(landmarks, x).argmin(axis=1)
        return (
            np.array(
                [np.bincount(nearest, term, len(landmarks)) for term in method.terms(x)]
            ),
        )

    return list(
        enumerate(
            [add_up([chunk_sums(x) for x in _steps(block["features"])])] * method.starts
        )
    )


def _initialize_models(
    method: ClusteringMethod,
    counts: Sequence[int],
    n_features: int,
    start: int,
    sums: tuple,
) -> dict[int, ClusterModel]:
    terms = sums[0][:, sums[0][0] > 0]
    cells = _LandmarkCells(terms, terms[0], (terms[1 : 1 + n_features] / terms[0]).T)
    return {
        k: _fit_on_cells(
            method, cells, k, np.random.default_rng([method.seed, start, k])
        )
        for k in counts
    }


def _fit_on_cells(
    method: ClusteringMethod, cells: _LandmarkCells, k: int, rng: np.random.Generator
) -> ClusterModel:
    """Fit a model on the cell aggregates. This warm start avoids many full scans."""
    model = method.initial(cells, k, rng)
    previous_loss = np.inf
    for _ in range(method.max_iterations):
        loss, sums = model.statistics(cells.terms)
        if method.settled(previous_loss, loss, cells.sizes.sum()):
            break
        model, previous_loss = model.refitted(sums), loss
    return model

"""Linear regressions solved from ``Moments``, so that any number of models and steps costs one scan of the rows."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from fitframe.functions.arrays import MAX_INLINED_WEIGHTS, affine_rows
from fitframe.functions.columns import assemble_features, finite
from fitframe.models.moments import Moments, column_moments
from fitframe.models.sparse_quadratic import minimize_sparse_quadratic
from fitframe.runtime.arrow import batch_udf

RANK_TOLERANCE = 1e-12
COLLINEAR_VIF = 1e9
VIF_LIMIT = 5.0
PENALTIES = ("none", "ridge", "lasso")


class CollinearityError(ValueError):
    """The features are too dependent on each other for their weights to mean anything."""


@dataclass(frozen=True)
class LinearModel:
    """Weights from standardized features to the standardized target, with the scaling of both."""

    features: list[str]
    means: np.ndarray
    deviations: np.ndarray
    target_mean: float
    target_deviation: float
    weights: np.ndarray

    @property
    def raw_weights(self) -> np.ndarray:
        """The weights in the original units."""
        return self.weights * self.target_deviation / self.deviations

    @property
    def raw_intercept(self) -> float:
        """The intercept in the original units."""
        return float(self.target_mean - self.raw_weights @ self.means)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predict a block of raw rows; a missing value takes the training mean."""
        centred = np.where(np.isfinite(x), x - self.means, 0.0)
        return affine_rows(self.raw_weights[None], self.target_mean, centred)[:, 0]

    def prediction(self) -> Column:
        """Return ``predict`` as a column computed from the feature columns, in generated code if they are few."""
        if len(self.features) > MAX_INLINED_WEIGHTS:
            return batch_udf(self.predict, "double")(assemble_features(self.features))
        terms = zip(self.features, self.means.tolist(), self.raw_weights.tolist())
        effects = (
            coalesce((finite(name) - mean) * weight, lit(0.0))
            for name, mean, weight in terms
        )
        return sum(effects, lit(self.target_mean))


class Regression:
    """A least-squares problem on standardized columns, with the cost ``mean squared error / 2``.

    The intercept is never penalized, and is 0 at every optimum because the columns are centred.

    Args:
        moments: the moments of ``columns``.
        columns: their names; the last one is the target.
        features: the columns to regress on; by default all the others.
    """

    def __init__(
        self,
        moments: Moments,
        columns: Sequence[str],
        features: Sequence[str] | None = None,
    ):
        self.moments = moments
        self.features = list(columns[:-1] if features is None else features)
        self._positions = [list(columns).index(name) for name in self.features]
        correlation = moments.correlation
        self._gram = correlation[np.ix_(self._positions, self._positions)]
        self._pull = correlation[self._positions, -1]
        self._target_variance = correlation[-1, -1]
        self._varies = np.diag(self._gram) > 0

    @classmethod
    def from_rows(
        cls, df: DataFrame, features: Sequence[str], target: str
    ) -> Regression:
        """Scan the rows once. Missing feature values take their column's mean; the target must be present."""
        return cls(
            column_moments(df, assemble_features([*features, target])),
            [*features, target],
        )

    def objective(
        self,
        weights: np.ndarray,
        intercept: float = 0.0,
        penalty: str = "none",
        strength: float = 0.0,
    ) -> tuple[float, np.ndarray, float]:
        """Return the cost, its gradient by the weights and its derivative by the intercept.

        ``ridge`` adds ``strength`` times the sum of squared weights, ``lasso`` times the sum of absolute weights.
        """
        if penalty not in PENALTIES:
            raise ValueError(f"unknown penalty {penalty!r}; choose from {PENALTIES}")
        gradient = self._gram @ weights - self._pull
        cost = (
            self._target_variance + weights @ (gradient - self._pull) + intercept**2
        ) / 2
        if penalty == "ridge":
            return (
                cost + strength * weights @ weights,
                gradient + 2 * strength * weights,
                intercept,
            )
        if penalty == "lasso":
            return (
                cost + strength * np.abs(weights).sum(),
                gradient + strength * np.sign(weights),
                intercept,
            )
        return cost, gradient, intercept

    def least_squares(self) -> LinearModel:
        """Return the ordinary least-squares fit; linearly dependent features are an error."""
        if self.rank < self._varies.sum():
            raise CollinearityError(
                "the features are linearly dependent; use ridge or a component regression"
            )
        return self.on_components()

    def ridge(self, strength: float) -> LinearModel:
        """Minimize the cost plus ``strength`` times the sum of squared weights."""
        return self._model(
            np.linalg.solve(
                self._gram + 2 * strength * np.eye(len(self.features)), self._pull
            )
        )

    def lasso(self, strength: float) -> LinearModel:
        """Minimize the cost plus ``strength`` times the sum of absolute weights; unused weights are exactly 0."""
        size = len(self.features)
        definite = self._gram + RANK_TOLERANCE * np.eye(size)
        return self._model(
            minimize_sparse_quadratic(
                definite, self._pull, np.full(size, strength), np.zeros(size)
            )
        )

    def descent(
        self,
        rate: float = 1e-3,
        tolerance: float = 1e-8,
        max_steps: int = 1_000_000,
        penalty: str = "none",
        strength: float = 0.0,
    ) -> tuple[LinearModel, int, float]:
        """Take full-batch gradient steps from zero until one changes the cost by less than ``tolerance``.

        The gradient over all rows is an exact function of the moments, so a step reads no rows. Returns the model,
        the number of steps and the final cost.
        """
        weights = np.zeros(len(self.features))
        cost, gradient, _ = self.objective(weights, 0.0, penalty, strength)
        for steps in range(1, max_steps + 1):
            weights = weights - rate * gradient
            previous = cost
            cost, gradient, _ = self.objective(weights, 0.0, penalty, strength)
            if abs(cost - previous) < tolerance:
                return self._model(weights), steps, cost
        raise RuntimeError(f"gradient descent did not settle within {max_steps} steps")

    def on_components(self, n_components: int | None = None) -> LinearModel:
        """Regress on the leading principal components; by default on all that have any variance."""
        variances, axes = (values[..., :n_components] for values in self._components)
        return self._model(axes @ (axes.T @ self._pull / variances))

    def partial_least_squares(
        self, n_directions: int | None = None
    ) -> tuple[LinearModel, int]:
        """Regress on partial-least-squares directions, and return the model and how many did not vanish.

        The directions are built on the principal axes, where the features are uncorrelated and noise from their
        exact dependencies cannot leak in. With all directions this is the least-squares fit of least norm.
        """
        variances, axes = self._components
        pull = axes.T @ self._pull
        directions = np.empty((0, self.rank))
        weights = np.zeros(self.rank)
        while len(directions) < min(
            self.rank, self.rank if n_directions is None else n_directions
        ):
            direction = pull - variances * weights
            if np.linalg.norm(direction) <= RANK_TOLERANCE * np.linalg.norm(pull):
                break
            for _ in range(2):
                direction = direction - directions.T @ (
                    directions @ (variances * direction)
                )
            direction /= np.sqrt(direction @ (variances * direction))
            directions = np.vstack([directions, direction])
            weights = weights + direction * (direction @ pull)
        return self._model(axes @ weights), len(directions)

    def mean_squared_error(self, model: LinearModel, other: Moments) -> float:
        """Return a model's error, in the target's units, on other rows given by the moments of the same columns."""
        effect = np.zeros(len(other.means))
        effect[self._positions], effect[-1] = model.raw_weights, -1.0
        shifted = effect * (other.means - self.moments.means)
        shape = other.scatter.shape
        gap_sums = np.broadcast_to(other.gap_sums, shape)
        pair_counts = np.broadcast_to(other.pair_counts, shape)
        squares = (
            effect @ other.scatter @ effect
            + 2 * effect @ gap_sums @ shifted
            + shifted @ pair_counts @ shifted
        )
        return max(float(squares), 0.0) / other.n_rows

    def check_collinearity(self, stop: bool) -> float:
        """Return the largest variance inflation factor. From ``VIF_LIMIT`` on, fail if ``stop`` and else warn."""
        return check_inflation(
            variance_inflation_factors(self._gram), self.features, stop
        )

    @property
    def rank(self) -> int:
        """The number of principal components whose variance is more than numerical noise."""
        return len(self._components[0])

    @cached_property
    def _components(self) -> tuple[np.ndarray, np.ndarray]:
        variances, axes = np.linalg.eigh(self._gram)
        kept = np.flatnonzero(variances > RANK_TOLERANCE * variances[-1])[::-1]
        return variances[kept], axes[:, kept]

    def _model(self, weights: np.ndarray) -> LinearModel:
        means = self.moments.means
        deviations = self.moments.deviations
        scaling = (
            means[self._positions],
            deviations[self._positions],
            float(means[-1]),
            float(deviations[-1]),
        )
        return LinearModel(
            self.features, *scaling, np.where(self._varies, weights, 0.0)
        )


def variance_inflation_factors(correlation: np.ndarray) -> np.ndarray:
    """Return ``1 / (1 - R^2)`` of each column regressed on the others; infinity if it is constant or dependent.

    This is the diagonal of the inverse correlation matrix. Vanishing eigenvalues are raised to a floor, so they
    blow up exactly the columns that take part in a dependency.
    """
    variances, axes = np.linalg.eigh(correlation)
    factors = axes**2 @ (1 / np.maximum(variances, 1e-18))
    return np.where(factors > COLLINEAR_VIF, np.inf, np.maximum(factors, 1.0))


def check_inflation(factors: np.ndarray, names: Sequence[str], stop: bool) -> float:
    """Return the largest factor. From ``VIF_LIMIT`` on, name its feature in an error if ``stop``, else in a warning."""
    worst = int(factors.argmax())
    if factors[worst] >= VIF_LIMIT:
        message = f"{names[worst]} is largely explained by the other features: variance inflation {factors[worst]:.4g}"
        if stop:
            raise CollinearityError(message)
        warnings.warn(message, stacklevel=2)
    return float(factors[worst])

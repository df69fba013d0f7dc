"""Binary and multinomial logistic regression with an L1 or L2 penalty, fitted by the (proximal) Newton method.

Each iteration computes the loss, gradient and Hessian in one scan, and about ten iterations converge to high
precision. All candidates and folds of a hyperparameter search share the same scans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column

from fitframe.functions.arrays import affine_transform, affine_rows, sigmoid
from fitframe.models.numerics import softmax
from fitframe.models.sparse_quadratic import minimize_sparse_quadratic
from fitframe.operators.features import compute_class_weights
from fitframe.runtime.partials import Block
from fitframe.runtime.training import Learner, TrainingSet, get_train_mask, total

MAX_PARAMETERS = 2048
_MAX_SCANS = 200
_RELATIVE_TOLERANCE = 1e-10
_SUFFICIENT_DECREASE = 1e-4
_DAMPING = 1e-10


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with one weight row and intercept per class. Binary models fix those of class 0 at zero."""

    weights: np.ndarray
    intercepts: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the class probabilities of a block of rows."""
        return softmax(affine_rows(self.weights, self.intercepts, x))[0]

    def positive_probability(self, features: Column | str = "features") -> Column:
        """Return a binary model's class 1 probability as a column expression. Small models are evaluated in the JVM."""
        return sigmoid(
            affine_transform(
                features, np.diff(self.weights, axis=0), np.diff(self.intercepts)
            )[0]
        )


@dataclass(frozen=True)
class Logistic:
    """An estimator that minimizes ``c`` times the total weighted log loss plus a penalty. Intercepts are not penalized.

    Attributes:
        n_classes: the number of classes; labels are ``0 .. n_classes - 1``.
        penalty: ``l1`` is the sum of absolute weights, ``l2`` half the sum of squared weights.
        c: the inverse regularization strength.
        class_weight: one of ``features.CLASS_WEIGHTINGS``.
    """

    n_classes: int = 2
    penalty: str = "l2"
    c: float = 1.0
    class_weight: str = "none"

    def __post_init__(self):
        if self.penalty not in ("l1", "l2") or self.c <= 0:
            raise ValueError(
                f"the penalty must be 'l1' or 'l2' and c positive, not {self.penalty!r} and {self.c}"
            )

    def learner(
        self, data: TrainingSet, held_out: int | None = None
    ) -> Learner[LogisticModel]:
        """Fit the model on all folds except ``held_out``."""
        shape = (1 if self.n_classes == 2 else self.n_classes, data.n_features + 1)
        n_params = shape[0] * shape[1]
        if n_params > MAX_PARAMETERS:
            raise ValueError(
                f"{n_params} parameters are too many for Newton steps; use MLlib's LogisticRegression"
            )
        (class_counts,) = yield from total(
            partial(_class_counts, self.n_classes, held_out), self.n_classes
        )
        row_weights = self.c * compute_class_weights(class_counts, self.class_weight)
        is_weight = np.tile(np.arange(shape[1]) < data.n_features, shape[0]).astype(
            float
        )

        def evaluate_loss(params: np.ndarray) -> Learner[tuple]:
            model = self._model(params.reshape(shape))
            return total(
                partial(_newton_sums, model, shape[0], row_weights, held_out),
                n_params**2,
            )

        optimum = yield from _minimize(
            evaluate_loss,
            is_weight * (self.penalty == "l1"),
            is_weight * (self.penalty == "l2"),
        )
        return self._model(optimum.reshape(shape))

    def _model(self, params: np.ndarray) -> LogisticModel:
        padded = np.vstack(
            [np.zeros((self.n_classes - len(params), params.shape[1])), params]
        )
        return LogisticModel(padded[:, :-1], padded[:, -1])


def _minimize(
    evaluate_loss: Callable[[np.ndarray], Learner[tuple]],
    l1: np.ndarray,
    l2: np.ndarray,
) -> Learner[np.ndarray]:
    """Minimize a loss plus per-parameter L1 and L2 penalties, using the loss's gradient and Hessian.

    Each step minimizes a quadratic approximation. Backtracking line search halves it until the Armijo condition holds.
    """
    params = np.zeros(len(l1))
    step = np.zeros(len(l1))
    best_objective, expected_decrease = np.inf, 0.0
    for _ in range(_MAX_SCANS):
        candidate = params + step
        loss, gradient, hessian = yield from evaluate_loss(candidate)
        objective = loss + l1 @ np.abs(candidate) + l2 @ candidate**2 / 2
        if objective > best_objective - _SUFFICIENT_DECREASE * expected_decrease:
            step = step / 2
            expected_decrease = expected_decrease / 2
        else:
            params, best_objective = candidate, objective
            penalized_gradient = gradient + l2 * params
            # Softmax is invariant to shifting all class scores equally, so the Hessian needs slight damping.
            damped_hessian = hessian + np.diag(
                l2 + _DAMPING * max(hessian.diagonal().max(), 1.0)
            )
            step = (
                minimize_sparse_quadratic(
                    damped_hessian,
                    damped_hessian @ params - penalized_gradient,
                    l1,
                    params,
                )
                - params
            )
            expected_decrease = (
                l1 @ (np.abs(params) - np.abs(params + step))
                - penalized_gradient @ step
            )
        if expected_decrease <= _RELATIVE_TOLERANCE * (1 + best_objective):
            return params + step
    raise RuntimeError(f"Newton's method did not converge within {_MAX_SCANS} scans")


def _class_counts(
    n_classes: int, held_out: int | None, block: Block
) -> tuple[np.ndarray]:
    labels = block["label"][get_train_mask(block, held_out)]
    if not np.isin(labels, np.arange(n_classes)).all():
        raise ValueError(f"labels must be whole numbers from 0 to {n_classes - 1}")
    return (np.bincount(labels.astype(int), minlength=n_classes),)


def _newton_sums(
    model: LogisticModel,
    n_free: int,
    row_weights: np.ndarray,
    held_out: int | None,
    block: Block,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return a block's weighted log loss, with its gradient and Hessian for the last ``n_free`` classes' parameters."""
    # Put samples on the last axis, where NumPy is fastest. Held-out rows get zero weight instead of being filtered.
    labels = block["label"].astype(int)
    x = np.vstack([block["features"].T, np.ones(len(labels))]).copy()
    weights = row_weights[labels] * get_train_mask(block, held_out)
    one_hot = labels == np.arange(len(model.intercepts))[:, None]
    scores = np.column_stack([model.weights, model.intercepts]) @ x
    probabilities, log_sum_exp = softmax(scores, axis=0)
    loss = weights @ (log_sum_exp - (scores * one_hot).sum(axis=0))
    gradient = (weights * (probabilities - one_hot)[-n_free:]) @ x.T

    # The Hessian has one block per pair of classes, and each block row sums to zero.
    hessian = np.zeros((len(one_hot), len(x), len(one_hot), len(x)))
    for i, j in combinations(range(len(one_hot)), 2):
        hessian_block = (x * (weights * probabilities[i] * probabilities[j])) @ x.T
        hessian[i, :, j] = hessian[j, :, i] = -hessian_block
        hessian[i, :, i] += hessian_block
        hessian[j, :, j] += hessian_block
    return (
        loss,
        gradient.ravel(),
        hessian[-n_free:, :, -n_free:].reshape(gradient.size, gradient.size),
    )

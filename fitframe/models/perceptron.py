"""Multilayer perceptrons with data-parallel training: gradients are summed across tasks before each update."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame

from fitframe.functions.arrays import apply_activation, affine_transform, affine_rows
from fitframe.models.numerics import logistic, softmax
from fitframe.runtime.partials import Block
from fitframe.runtime.training import (
    MiniBatchRequest,
    BatchAssignment,
    Learner,
    TrainingSet,
    get_train_mask,
    row_uniform,
)

# (activation, derivative) pairs. Each derivative takes the activation's output.
ACTIVATIONS = {
    "linear": (lambda z: z, np.ones_like),
    "relu": (lambda z: np.maximum(z, 0.0), lambda a: a > 0),
    "sigmoid": (logistic, lambda a: a * (1 - a)),
    "tanh": (np.tanh, lambda a: 1 - a * a),
}
# Standard deviations of a layer's initial weights and biases, given its fan-in and fan-out.
INITIALIZATIONS = {
    "small": lambda fan_in, fan_out: (0.001, 0.0),
    "random": lambda fan_in, fan_out: (0.001, 0.001),
    "he": lambda fan_in, fan_out: (np.sqrt(2 / fan_in),) * 2,
    "xavier": lambda fan_in, fan_out: (np.sqrt(2 / (fan_in + fan_out)),) * 2,
}
OPTIMIZERS = ("gd", "gd_m", "adam")
MOMENTUM = 0.9
SECOND_MOMENTUM = 0.999
ADAM_EPSILON = 1e-8


@dataclass(frozen=True)
class Network:
    """Dense layers with weights shaped (outputs, inputs). Classifiers end in softmax, regressors in one linear unit."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]
    classifier: bool
    activation: str = "relu"

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return class probabilities or predicted values for a block of rows, without dropout."""
        for weights, bias in zip(self.weights[:-1], self.biases):
            x = ACTIVATIONS[self.activation][0](affine_rows(weights, bias, x))
        scores = affine_rows(self.weights[-1], self.biases[-1], x)
        return softmax(scores)[0] if self.classifier else scores[:, 0]

    def with_scores(self, df: DataFrame, features: Column | str) -> DataFrame:
        """Add the last layer's outputs, before any softmax, as ``scores``. Small layers are evaluated in the JVM."""
        for weights, bias in zip(self.weights[:-1], self.biases):
            df = df.withColumn(
                "scores",
                apply_activation(
                    affine_transform(features, weights, bias), self.activation
                ),
            )
            features = "scores"
        return df.withColumn(
            "scores", affine_transform(features, self.weights[-1], self.biases[-1])
        )

    def loss_and_gradient(
        self, x: np.ndarray, y: np.ndarray, dropout_masks: list
    ) -> tuple[float, np.ndarray]:
        """Return the summed loss (cross-entropy, or half the squared error) and its gradient as one flat vector.

        Each hidden layer's output is multiplied by its entry in ``dropout_masks``.
        """
        activation_fn, derivative_fn = ACTIVATIONS[self.activation]
        inputs, derivatives = [x], []
        for weights, bias, mask in zip(self.weights, self.biases, dropout_masks):
            output = activation_fn(inputs[-1] @ weights.T + bias)
            inputs.append(output * mask)
            derivatives.append(derivative_fn(output) * mask)
        scores = inputs[-1] @ self.weights[-1].T + self.biases[-1]
        if self.classifier:
            one_hot = np.eye(scores.shape[1])[y.astype(int)]
            probabilities, log_sum_exp = softmax(scores)
            loss, errors = log_sum_exp.sum() - (scores * one_hot).sum(), [
                probabilities - one_hot
            ]
        else:
            errors = [scores - y[:, None]]
            loss = (errors[0] ** 2).sum() / 2
        for weights, derivative in zip(self.weights[:0:-1], derivatives[::-1]):
            errors.insert(0, errors[0] @ weights * derivative)
        weight_gradients = [
            (error.T @ layer_input).ravel()
            for error, layer_input in zip(errors, inputs)
        ]
        return loss, np.concatenate(
            weight_gradients + [error.sum(axis=0) for error in errors]
        )

    def moved(self, update: np.ndarray) -> Network:
        """Return a copy with ``update``, a flat vector laid out like the gradient, added to the parameters."""
        params = self.weights + self.biases
        deltas = np.split(update, np.cumsum([param.size for param in params])[:-1])
        new_params = [
            param + delta.reshape(param.shape) for param, delta in zip(params, deltas)
        ]
        return replace(
            self,
            weights=new_params[: len(self.weights)],
            biases=new_params[len(self.weights) :],
        )


@dataclass(frozen=True)
class TrainedNetwork:
    """A trained network and its mean loss per epoch. Each batch's loss is measured before its parameter update."""

    network: Network
    losses: list[float]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the network's predictions for a block of rows."""
        return self.network.predict(x)


@dataclass(frozen=True)
class Perceptron:
    """A multilayer perceptron estimator, with its architecture and training hyperparameters.

    Attributes:
        n_classes: the number of softmax outputs, for the labels ``0 .. n_classes - 1``; ``None`` for a regressor.
        batches: the number of mini-batches per epoch. Rows are reassigned every epoch by hashing their key.
        dropout: the per-row probability of dropping a hidden unit; the rest are rescaled (inverted dropout).
        decay: the fractional learning rate reduction at epochs 0, ``decay_every``, ``2 * decay_every`` and so on.
    """

    hidden: tuple[int, ...]
    n_classes: int | None = None
    epochs: int = 1000
    rate: float = 0.1
    optimizer: str = "gd"
    initialization: str = "small"
    activation: str = "relu"
    batches: int = 1
    dropout: float = 0.0
    decay: float = 0.0
    decay_every: int = 10
    seed: int = 42

    def __post_init__(self):
        choices = {
            "optimizer": OPTIMIZERS,
            "initialization": INITIALIZATIONS,
            "activation": ACTIVATIONS,
        }
        for option, valid_values in choices.items():
            if getattr(self, option) not in valid_values:
                raise ValueError(
                    f"unknown {option} {getattr(self, option)!r}; choose from {list(valid_values)}"
                )
        if not 0 <= self.dropout < 1:
            raise ValueError(f"dropout must lie in [0, 1), not {self.dropout}")

    def initial(self, n_features: int) -> Network:
        """Return a randomly initialized network."""
        rng = np.random.default_rng(self.seed)
        weights = []
        biases = []
        for fan_in, fan_out in pairwise(
            [n_features, *self.hidden, self.n_classes or 1]
        ):
            weight_scale, bias_scale = INITIALIZATIONS[self.initialization](
                fan_in, fan_out
            )
            weights.append(rng.normal(0.0, weight_scale, (fan_out, fan_in)))
            biases.append(rng.normal(0.0, bias_scale, fan_out))
        return Network(weights, biases, self.n_classes is not None, self.activation)

    def learner(
        self, data: TrainingSet, held_out: int | None = None
    ) -> Learner[TrainedNetwork]:
        """Train on all folds except ``held_out``, scanning one mini-batch per step."""
        network, optimizer, learning_rate, losses = (
            self.initial(data.n_features),
            _Optimizer(self.optimizer),
            self.rate,
            [],
        )
        n_params = sum(param.size for param in network.weights + network.biases)
        for epoch in range(self.epochs):
            if epoch % self.decay_every == 0:
                learning_rate *= 1 - self.decay
            assignment = BatchAssignment(self.seed, epoch, self.batches)
            epoch_loss = 0.0
            epoch_rows = 0
            for batch in range(self.batches):
                compute_sums = partial(
                    self._batch_sums, network, assignment, batch, held_out
                )
                result = yield MiniBatchRequest(
                    compute_sums, 8 * n_params, deal=assignment, batch=batch
                )
                n_rows, loss, gradient = result.get(0, (0, 0.0, None))
                if not np.isfinite(loss):
                    raise FloatingPointError(
                        f"training diverged in epoch {epoch}; lower the rate"
                    )
                if n_rows:
                    network = network.moved(
                        -learning_rate * optimizer.direction(gradient / n_rows)
                    )
                epoch_loss = epoch_loss + loss
                epoch_rows = epoch_rows + n_rows
            losses.append(float(epoch_loss / epoch_rows))
        return TrainedNetwork(network, losses)

    def _batch_sums(
        self,
        network: Network,
        assignment: BatchAssignment,
        batch: int,
        held_out: int | None,
        block: Block,
    ) -> list[tuple]:
        batch_mask = get_train_mask(block, held_out) & (
            assignment.batch_of(block) == batch
        )
        row_ids = block["row_id"][batch_mask, None]
        epoch = assignment.epoch
        dropout_masks = [
            (
                (
                    row_uniform(row_ids, self.seed, epoch, layer, np.arange(units))
                    >= self.dropout
                )
                / (1 - self.dropout)
                if self.dropout
                else 1.0
            )
            for layer, units in enumerate(self.hidden)
        ]
        return [
            (
                0,
                (
                    len(row_ids),
                    *network.loss_and_gradient(
                        block["features"][batch_mask],
                        block["label"][batch_mask],
                        dropout_masks,
                    ),
                ),
            )
        ]


class _Optimizer:
    """Computes update directions using plain gradient descent, momentum or Adam (Kingma and Ba 2015)."""

    def __init__(self, name: str):
        self._name = name
        self._steps = 0
        self._velocity = 0.0
        self._energy = 0.0

    def direction(self, gradient: np.ndarray) -> np.ndarray:
        if self._name == "gd":
            return gradient
        self._steps += 1
        self._velocity = MOMENTUM * self._velocity + (1 - MOMENTUM) * gradient
        if self._name == "gd_m":
            return self._velocity
        self._energy = (
            SECOND_MOMENTUM * self._energy + (1 - SECOND_MOMENTUM) * gradient**2
        )
        gradient_rms = np.sqrt(self._energy / (1 - SECOND_MOMENTUM**self._steps))
        return (
            self._velocity / (1 - MOMENTUM**self._steps) / (gradient_rms + ADAM_EPSILON)
        )

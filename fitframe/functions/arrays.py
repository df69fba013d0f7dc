"""Array column functions: activations, softmax, one-hot encoding and affine transforms."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    concat,
    exp,
    forall,
    greatest,
    lit,
    log,
    tanh,
    transform,
    when,
)

from fitframe.functions.columns import col, is_finite
from fitframe.runtime.arrow import batch_udf

MAX_INLINED_WEIGHTS = 64


def relu(x: Column) -> Column:
    """Return ``max(0, x)``."""
    return greatest(x, lit(0.0))


def sigmoid(x: Column) -> Column:
    """Return ``1 / (1 + e^-x)``."""
    return 1.0 / (1.0 + exp(-x))


ACTIVATIONS = {
    "linear": lambda x: x,
    "relu": relu,
    "sigmoid": sigmoid,
    "tanh": lambda x: tanh(x),
}


def apply_activation(scores: Column | str, activation: str) -> Column:
    """Apply one of ``ACTIVATIONS`` to every element."""
    if activation not in ACTIVATIONS:
        raise ValueError(
            f"unknown activation {activation!r}; choose from {list(ACTIVATIONS)}"
        )
    return transform(col(scores), ACTIVATIONS[activation])


def softmax(scores: Column | str) -> Column:
    """Convert scores to probabilities, subtracting the maximum first to avoid overflow."""
    scores = col(scores)

    def normalize(max_score: Column) -> Column:
        return aggregate(
            scores,
            lit(0.0),
            lambda acc, x: acc + exp(x - max_score),
            lambda sum_exp: transform(scores, lambda x: exp(x - max_score) / sum_exp),
        )

    return aggregate(
        scores, lit(float("-inf")), lambda acc, x: greatest(acc, x), normalize
    )


def cross_entropy(logits: Column | str, target: Column | str) -> Column:
    """Return the cross-entropy loss in nats for the 0-based ``target`` class.

    Returns null unless ``target`` is in range and all logits are finite. The maximum logit is subtracted first, which
    avoids overflow and keeps the result shift-invariant.
    """
    logits, target = col(logits).cast("array<double>"), col(target)

    def compute_loss(x_max: Column) -> Column:
        return log(aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x - x_max))) + (
            x_max - logits[target]
        )

    is_valid = all_elements_finite(logits) & target.between(0, F.size(logits) - 1)
    return when(
        is_valid,
        aggregate(
            logits, lit(float("-inf")), lambda acc, x: greatest(acc, x), compute_loss
        ),
    )


def argmax(scores: Column | str) -> Column:
    """Return the 0-based index of the first maximum."""
    return (array_position(col(scores), array_max(col(scores))) - 1).cast("int")


def one_hot(index: Column | str, size: int) -> Column:
    """One-hot encode the 0-based ``index`` as ``size`` integers; all zeros if it is null or out of range."""
    index = col(index).cast("int")
    zeros = partial(array_repeat, lit(0))
    encoded = concat(zeros(index), array(lit(1)), zeros(size - 1 - index))
    return when(index.between(0, size - 1), encoded).otherwise(zeros(size))


def all_elements_finite(values: Column | str) -> Column:
    """Return a predicate matching non-empty arrays with no null, NaN or infinite elements."""
    return (F.size(col(values)) > 0) & forall(col(values), is_finite)


def affine_rows(weights: np.ndarray, bias: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return ``weights @ row + bias`` for each row of ``x``.

    Unlike BLAS, this sums every row in the same order, so equal rows give bit-identical results and ties are preserved.
    """
    return (
        np.einsum(
            "rf,of->ro", np.ascontiguousarray(x, float), np.ascontiguousarray(weights)
        )
        + bias
    )


def affine_transform(
    features: Column | str, weights: np.ndarray, bias: np.ndarray
) -> Column:
    """Return the array ``weights @ features + bias``, where ``weights`` has shape ``(outputs, inputs)``.

    Small weight matrices are inlined into generated code; larger ones are applied in an Arrow batch UDF.
    """
    features = col(features)
    if weights.size > MAX_INLINED_WEIGHTS:
        return batch_udf(partial(affine_rows, weights, bias), "array<double>")(features)
    inputs = [features[i] for i in range(weights.shape[1])]
    params = zip(weights.tolist(), bias.tolist())
    return array(
        *[
            sum((x * weight for x, weight in zip(inputs, row)), lit(b))
            for row, b in params
        ]
    )

"""Numerically stable link functions for blocks of scores."""

from __future__ import annotations

import numpy as np


def logistic(scores: np.ndarray) -> np.ndarray:
    """Return ``1 / (1 + e^-score)``."""
    return 1 / (1 + np.exp(-np.maximum(scores, -700)))


def softmax(scores: np.ndarray, axis: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp along an axis."""
    max_scores = scores.max(axis=axis, keepdims=True)
    exp_scores = np.exp(scores - max_scores)
    sum_exp = exp_scores.sum(axis=axis, keepdims=True)
    return exp_scores / sum_exp, (max_scores + np.log(sum_exp)).squeeze(axis)


def cross_entropy(scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each row's cross-entropy in nats, given its class scores and true class index."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return (
        np.log(np.exp(shifted).sum(axis=1)) - shifted[np.arange(len(targets)), targets]
    )

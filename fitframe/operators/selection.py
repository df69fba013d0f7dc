"""Model selection: grid search, random search, and cross-validation of many candidates in shared scans."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, product
from typing import Any, Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode_outer

from fitframe.functions.columns import col
from fitframe.models.scoring import Predictor
from fitframe.operators.reshape import column_name_at, union_all
from fitframe.runtime.arrow import batch_udf
from fitframe.runtime.frames import spread
from fitframe.runtime.training import Learner, TrainingSet

MAX_FITS_PER_BATCH = 96


@dataclass(frozen=True)
class Integer:
    """A uniform distribution over the integers from ``low`` to ``high``, inclusive."""

    low: int
    high: int

    def at(self, quantile: float) -> int:
        """Return the value at a quantile in [0, 1)."""
        return self.low + int(quantile * (self.high - self.low + 1))


@dataclass(frozen=True)
class Uniform:
    """A continuous uniform distribution between ``low`` and ``high``."""

    low: float
    high: float

    def at(self, quantile: float) -> float:
        """Return the value at a quantile in [0, 1)."""
        return self.low + quantile * (self.high - self.low)


@dataclass(frozen=True)
class LogUniform:
    """A log-uniform distribution between the positive bounds ``low`` and ``high``."""

    low: float
    high: float

    def at(self, quantile: float) -> float:
        """Return the value at a quantile in [0, 1)."""
        return self.low * math.exp(quantile * math.log(self.high / self.low))


@dataclass(frozen=True)
class Choice:
    """A categorical parameter. Pass a mapping to give each option its own conditional search space."""

    options: Sequence[Any] | Mapping[Any, SearchSpace]

    def at(self, quantile: float) -> Any:
        """Return the value at a quantile in [0, 1)."""
        return list(self.options)[int(quantile * len(self.options))]


SearchSpace = Mapping[str, Integer | Uniform | LogUniform | Choice]


class Estimator(Protocol):
    """A model configuration that can be fitted on a ``TrainingSet``."""

    def learner(self, data: Any, held_out: int | None = None) -> Learner[Predictor]:
        """Return a learner that fits on all rows, excluding the ``held_out`` fold if given."""


@dataclass(frozen=True)
class FittedCandidate:
    """A candidate's fitted models: one per held-out fold and, optionally, one fitted on all training rows."""

    model: Predictor | None
    by_fold: list[Predictor]


@dataclass(frozen=True)
class SearchResult:
    """The scores of every candidate, the index of the best one, and models fitted on all training rows."""

    scores: list[list[float]]
    best: int
    model: Predictor
    baselines: list[Predictor]


def grid(**param_values: Sequence[Any]) -> list[dict[str, Any]]:
    """Return the Cartesian product of the parameter values; the last parameter varies fastest."""
    return [
        dict(zip(param_values, values)) for values in product(*param_values.values())
    ]


def sample_trials(space: SearchSpace, n_trials: int, seed: int) -> list[dict[str, Any]]:
    """Draw parameters by Latin hypercube sampling, which covers each range evenly for any number of trials."""
    trials: list[dict[str, Any]] = [{} for _ in range(n_trials)]
    _sample_params_into(trials, space, np.random.default_rng(seed))
    return trials


def _sample_params_into(
    trials: list[dict[str, Any]], space: SearchSpace, rng: np.random.Generator
) -> None:
    for name, distribution in space.items():
        quantiles = (rng.permutation(len(trials)) + rng.random(len(trials))) / max(
            len(trials), 1
        )
        for trial, quantile in zip(trials, quantiles.tolist()):
            trial[name] = distribution.at(quantile)
        if isinstance(distribution, Choice) and isinstance(
            distribution.options, Mapping
        ):
            for option, subspace in distribution.options.items():
                _sample_params_into(
                    [trial for trial in trials if trial[name] == option], subspace, rng
                )


def fit_with_folds(
    data: TrainingSet, candidates: Sequence[Estimator], folds: int = 0
) -> list[FittedCandidate]:
    """Fit every candidate on all rows and with each of the first ``folds`` folds held out, using shared scans."""
    fits = list(product(range(len(candidates)), [None, *range(folds)]))
    models = {}
    for batch in batched(fits, MAX_FITS_PER_BATCH):
        models |= data.train(
            {
                (index, fold): candidates[index].learner(data, fold)
                for index, fold in batch
            }
        )
    return [
        FittedCandidate(
            models[index, None], [models[index, fold] for fold in range(folds)]
        )
        for index in range(len(candidates))
    ]


def predictions(
    df: DataFrame, models: Sequence[Predictor], keep: Sequence[str]
) -> DataFrame:
    """Return ``(keep..., candidate, output)`` per row and model, where ``candidate`` is the model's index.

    ``output`` is an array holding the class probabilities or a single predicted value.
    """
    outputs = batch_udf(partial(_outputs, models), "array<array<double>>")(
        F.col("features")
    )
    return _explode_candidate_outputs(df, outputs, keep)


def predict_out_of_fold(
    df: DataFrame, fitted: Sequence[FittedCandidate], keep: Sequence[str]
) -> DataFrame:
    """Like ``predictions``, but score each row with the models that were fitted with its ``fold`` held out."""
    by_fold = list(zip(*(candidate.by_fold for candidate in fitted)))
    outputs = batch_udf(
        partial(_predict_held_out_batch, by_fold), "array<array<double>>"
    )(F.col("features"), F.col("fold"))
    return _explode_candidate_outputs(df, outputs, keep)


def predict_with_fold_models(
    df: DataFrame,
    models: Mapping[tuple[str, int | None], Predictor],
    keep: Sequence[str],
) -> DataFrame:
    """Return ``(model, keep..., output)``: each model, keyed by ``(name, fold)``, predicts a scalar per row of its fold.

    Each fold is scanned separately, so a task only loads the models for one fold.
    """

    def predict_fold(fold: int | None) -> DataFrame:
        fold_models = {
            name: model
            for (name, model_fold), model in models.items()
            if model_fold == fold
        }
        outputs = batch_udf(
            partial(_outputs, list(fold_models.values())), "array<array<double>>"
        )(F.col("features"))
        scored = df.filter(F.col("fold").eqNullSafe(lit(fold))).withColumn(
            "_outputs", outputs
        )
        scored = scored.select(
            *map(col, keep), posexplode_outer("_outputs").alias("position", "output")
        )
        return scored.select(
            column_name_at(list(fold_models)), *map(col, keep), F.col("output")[0]
        ).toDF("model", *keep, "output")

    return union_all(map(predict_fold, dict.fromkeys(fold for _, fold in models)))


def batch_by_capacity[Item](
    items: Iterable[Item], capacity_share: Callable[[Item], float]
) -> Iterator[list[Item]]:
    """Yield consecutive batches whose capacity shares sum to at most 1; an oversized item gets its own batch."""
    batch, used_capacity = [], 0.0
    for item in items:
        if batch and round(used_capacity + capacity_share(item), 9) > 1:
            yield batch
            batch, used_capacity = [], 0.0
        batch.append(item)
        used_capacity += capacity_share(item)
    if batch:
        yield batch


def search(
    data: TrainingSet,
    candidates: Sequence[Estimator],
    scorer: Callable[[list[FittedCandidate]], DataFrame],
    folds: int = 0,
    baselines: Sequence[Estimator] = (),
    memory_share: Callable[[Any], float] = lambda _: 0.0,
) -> SearchResult:
    """Select the candidate with the highest mean score; ties go to the first.

    Candidates are fitted and scored in batches, and only the best model so far is kept, so memory does not grow with
    the candidate count. With cross-validation, only the best candidate is refitted on all rows, unless a single batch
    has the capacity to do so for every candidate, which avoids the extra scans.

    Args:
        scorer: returns ``(candidate, fold, score)`` for a batch, indexing candidates from 0. Null scores are skipped.
        baselines: models that are excluded from selection but fitted in the same scans as the first batch.
        memory_share: returns the fraction of a batch's memory budget used by one model of a candidate.
    """

    def capacity_share(candidate: Estimator) -> float:
        return max(memory_share(candidate), 1 / MAX_FITS_PER_BATCH)

    fit_on_all_rows = (
        not folds or (folds + 1) * sum(map(capacity_share, candidates)) <= 1
    )
    held_out = [*([None] if fit_on_all_rows else []), *range(folds)]
    scores: list[list[float]] = []
    best_index = None
    best_mean = -np.inf
    best_model = None
    baseline_models = []
    for batch in batch_by_capacity(
        candidates, lambda candidate: len(held_out) * capacity_share(candidate)
    ):
        learners = {
            (index, fold): candidate.learner(data, fold)
            for index, candidate in enumerate(batch)
            for fold in held_out
        }
        pending_baselines = baselines[len(baseline_models) :]
        models = data.train(
            learners
            | {
                index: baseline.learner(data)
                for index, baseline in enumerate(pending_baselines)
            }
        )
        baseline_models += [models[index] for index in range(len(pending_baselines))]
        fitted = [
            FittedCandidate(
                models.get((i, None)), [models[i, fold] for fold in range(folds)]
            )
            for i in range(len(batch))
        ]
        score_rows = sorted(
            scorer(fitted).select("candidate", "fold", "score").dropna().collect()
        )
        for index in range(len(batch)):
            scores.append([row.score for row in score_rows if row.candidate == index])
            mean = np.mean(scores[-1]) if scores[-1] else -np.inf
            if best_index is None or mean > best_mean:
                best_index = len(scores) - 1
                best_mean = mean
                best_model = fitted[index].model
    model = (
        best_model
        if fit_on_all_rows
        else data.fit(candidates[best_index].learner(data))
    )
    return SearchResult(scores, best_index, model, baseline_models)


def _outputs(models: Sequence[Predictor], x: np.ndarray) -> np.ndarray:
    return np.stack([model.predict(x).reshape(len(x), -1) for model in models], axis=1)


def _predict_held_out_batch(
    by_fold: Sequence[Sequence[Predictor]], x: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    order = np.argsort(folds, kind="stable")
    sorted_outputs = np.concatenate(
        [_outputs(by_fold[fold], x[folds == fold]) for fold in np.unique(folds)]
    )
    return sorted_outputs[order.argsort()]


def _explode_candidate_outputs(
    df: DataFrame, outputs: Column, keep: Sequence[str]
) -> DataFrame:
    scored = spread(df).withColumn("_outputs", outputs)
    # Use an outer explode: otherwise Spark infers a filter on the array and runs the models again to evaluate it.
    return scored.select(
        *map(col, keep), posexplode_outer("_outputs").alias("candidate", "output")
    )

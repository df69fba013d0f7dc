"""The Yeo-Johnson power transform (Yeo and Johnson 2000), with a maximum-likelihood power per column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from fitframe.functions.columns import assemble_features
from fitframe.operators.profile import compute_feature_stats
from fitframe.runtime.arrow import batch_udf
from fitframe.runtime.partials import Block
from fitframe.runtime.training import Learner, TrainingSet, total

_UNIT_GRID = np.linspace(-1.0, 1.0, 17)
_INITIAL_SEARCH_RADIUS = 4.0
_PRECISION = 1e-4
_MAX_SCANS = 40


@dataclass(frozen=True)
class PowerTransform:
    """The fitted power and standardization parameters for one column.

    With an extreme power, all transformed values can agree in their first sixteen digits. To preserve precision, they
    are computed relative to the transform of a ``pivot`` within the column's range. This changes only the offset and
    scale, which standardization removes. ``centre`` and ``spread`` standardize these relative values.
    """

    power: float
    pivot: float = 0.0
    centre: float = 0.0
    spread: float = 1.0

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Transform and standardize the values, returning NaN for non-finite inputs."""
        return (
            _relative_yeo_johnson(
                np.where(np.isfinite(x), x, np.nan), self.power, self.pivot
            )
            - self.centre
        ) / self.spread

    @property
    def mean(self) -> float:
        """The mean of the raw Yeo-Johnson values."""
        return float(
            _relative_yeo_johnson(self.pivot, self.power, 0.0)
            + np.exp(_log_scale_factor(self.power, self.pivot)) * self.centre
        )

    @property
    def deviation(self) -> float:
        """The population standard deviation of the raw Yeo-Johnson values, or 1 for a constant column."""
        return float(np.exp(_log_scale_factor(self.power, self.pivot)) * self.spread)


def fit_power_transforms(
    df: DataFrame, key: str, columns: Sequence[str]
) -> dict[str, PowerTransform]:
    """Fit a transform to each column's finite values, sharing scans across all columns."""
    ranges = {
        row.feature: (row.min_value or 0.0, row.max_value or 0.0)
        for row in compute_feature_stats(df, columns).collect()
    }
    with TrainingSet(df, key, assemble_features(columns)) as data:
        return data.train(
            {
                name: _search_power(position, *ranges[name])
                for position, name in enumerate(columns)
            }
        )


def apply_power_transforms(transforms: Mapping[str, PowerTransform]) -> Column:
    """Transform and standardize the fitted columns, returning a single array column."""

    def transform_batch(x: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                transform.predict(values)
                for transform, values in zip(transforms.values(), x.T)
            ]
        )

    return batch_udf(transform_batch, "array<double>")(assemble_features(transforms))


def _search_power(position: int, low: float, high: float) -> Learner[PowerTransform]:
    """Grid-search the power, one grid per scan. Recentre on the best; widen if it is on the boundary, else refine."""
    if low == high:
        return PowerTransform(1.0, pivot=low, spread=1 / (1 + abs(low)))
    pivot = (
        0.0
        if low < 0 < high
        else float(np.sign(low + high) * np.expm1(np.log1p(np.abs([low, high])).mean()))
    )
    best_power, radius = 1.0, _INITIAL_SEARCH_RADIUS
    for _ in range(_MAX_SCANS):
        powers = best_power + radius * _UNIT_GRID
        n, signed_log_sum, sums, sum_squares = yield from total(
            partial(_power_sums, position, pivot, powers), 2 * len(powers)
        )
        with np.errstate(all="ignore"):
            variances = sum_squares / n - (sums / n) ** 2
            log_likelihoods = (
                (powers - 1) * signed_log_sum / n
                - np.log(variances) / 2
                - _log_scale_factor(powers, pivot)
            )
        best_index = int(
            np.where(np.isfinite(log_likelihoods), log_likelihoods, -np.inf).argmax()
        )
        best_power = powers[best_index]
        spacing = powers[1] - powers[0]
        if spacing <= _PRECISION:
            return PowerTransform(
                float(best_power),
                pivot,
                float(sums[best_index] / n),
                float(np.sqrt(variances[best_index])),
            )
        radius = 4 * radius if best_index in (0, len(powers) - 1) else spacing
    raise RuntimeError(
        f"no power was found for column {position} within {_MAX_SCANS} scans"
    )


def _power_sums(position: int, pivot: float, powers: np.ndarray, block: Block) -> tuple:
    values = block["features"][:, position]
    x, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    with np.errstate(over="ignore", invalid="ignore"):
        y = _relative_yeo_johnson(x, powers[:, None], pivot)
        return (
            counts.sum(),
            (np.sign(x) * np.log1p(np.abs(x))) @ counts,
            y @ counts,
            y**2 @ counts,
        )


def _log_scale_factor(power: np.ndarray | float, pivot: float) -> np.ndarray | float:
    """Return the log of the scale factor from pivot-relative to raw Yeo-Johnson values."""
    return (power if pivot >= 0 else 2 - power) * np.log1p(abs(pivot))


def _relative_yeo_johnson(
    x: np.ndarray | float, power: np.ndarray | float, pivot: float
) -> np.ndarray:
    """Return ``(transform(x) - transform(pivot)) / scale_factor``. A pivot of 0 gives the raw transform."""
    sign = np.where((x < 0) | ((x == 0) & (pivot < 0)), -1.0, 1.0)
    # The epsilon avoids division by zero at exponent 0, where the quotient tends to the logarithm.
    exponent = np.where(sign > 0, power, 2 - power) + 1e-100
    relative = (
        sign
        * np.expm1(exponent * (np.log1p(np.abs(x)) - np.log1p(abs(pivot))))
        / exponent
    )
    opposite_sign = sign * pivot < 0
    if not opposite_sign.any():
        return relative
    offsets = _relative_yeo_johnson(x, power, 0.0) - _relative_yeo_johnson(
        pivot, power, 0.0
    )
    return np.where(
        opposite_sign, offsets / np.exp(_log_scale_factor(power, pivot)), relative
    )

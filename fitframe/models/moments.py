"""Single-scan column means and co-moments: the sufficient statistics for linear regression and PCA."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from fitframe.functions.columns import col
from fitframe.runtime.partials import Block, AggregationRequest, aggregate

MAX_COLUMNS = 4096
MAX_PARTS = 100


@dataclass(frozen=True)
class Moments:
    """Mergeable moments of a set of rows, with missing values imputed by the column mean.

    Merging changes the means and therefore the imputed values. ``gap_sums`` and ``pair_counts`` correct for this
    exactly, so one scan gives the moments of any union of folds. Both are scalars if no values are missing.

    Attributes:
        present: the number of finite values per column.
        scatter: the summed products of the centred columns.
        gap_sums: ``[i, j]`` sums the centred column ``i`` over the rows where column ``j`` is not missing.
        pair_counts: ``[i, j]`` counts the rows where neither column is missing.
    """

    n_rows: int
    present: np.ndarray
    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    scatter: np.ndarray
    gap_sums: np.ndarray | float
    pair_counts: np.ndarray | float

    @classmethod
    def of(cls, x: np.ndarray) -> Moments:
        """Return the moments of one block of rows."""
        if x.shape[1] > MAX_COLUMNS:
            raise ValueError(
                f"co-moments are limited to {MAX_COLUMNS} columns, not {x.shape[1]}"
            )
        x = x.astype(float, copy=False)
        is_finite = np.isfinite(x)
        finite_counts = is_finite.sum(axis=0)
        means = x.sum(axis=0, where=is_finite) / np.maximum(finite_counts, 1)
        centred = np.where(is_finite, x - means, 0.0)
        mask = is_finite.astype(float)
        imputation_stats = (
            (0.0, float(len(x)))
            if is_finite.all()
            else (centred.T @ mask, mask.T @ mask)
        )
        mins = x.min(axis=0, where=is_finite, initial=np.inf)
        maxs = x.max(axis=0, where=is_finite, initial=-np.inf)
        return cls(
            len(x),
            finite_counts,
            means,
            mins,
            maxs,
            centred.T @ centred,
            *imputation_stats,
        )

    @classmethod
    def merge(cls, parts: Sequence[Moments]) -> Moments:
        """Return the moments of the union of disjoint sets of rows."""
        if not parts:
            raise ValueError("there are no rows to fit on")
        if len(parts) == 1:
            return parts[0]
        finite_counts = sum(part.present for part in parts)
        means = sum(part.present * part.means for part in parts) / np.maximum(
            finite_counts, 1
        )
        scatter = gap_sums = pair_counts = 0.0
        for part in parts:
            shift = part.means - means
            cross_term = np.broadcast_to(part.gap_sums * shift, part.scatter.shape)
            scatter = (
                scatter
                + part.scatter
                + cross_term
                + cross_term.T
                + part.pair_counts * np.outer(shift, shift)
            )
            gap_sums = gap_sums + part.gap_sums + shift[:, None] * part.pair_counts
            pair_counts = pair_counts + part.pair_counts
        mins = np.min([part.lows for part in parts], axis=0)
        maxs = np.max([part.highs for part in parts], axis=0)
        n_rows = sum(part.n_rows for part in parts)
        return cls(
            n_rows,
            finite_counts,
            means,
            mins,
            maxs,
            scatter,
            gap_sums if np.ndim(pair_counts) else 0.0,
            pair_counts,
        )

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance; exactly 0 for constant and empty columns."""
        has_variance = self.lows < self.highs
        return self.scatter * np.outer(has_variance, has_variance) / self.n_rows

    @property
    def deviations(self) -> np.ndarray:
        """The population standard deviations; 1 for constant and empty columns."""
        return np.sqrt(
            np.where(self.lows < self.highs, np.diag(self.scatter) / self.n_rows, 1.0)
        )

    @property
    def correlation(self) -> np.ndarray:
        """The covariance of the standardized columns."""
        return self.covariance / np.outer(self.deviations, self.deviations)


def moments_by_part(
    df: DataFrame, values_col: Column | str, group_col: Column | str
) -> dict[int, Moments]:
    """Return the moments of an array column grouped by ``group_col``, a small non-negative integer such as a fold."""
    input_df = df.select(col(values_col).alias("values"), col(group_col).alias("part"))
    return aggregate(
        input_df, [AggregationRequest(_block_moments, merge=Moments.merge)]
    )[0]


def column_moments(df: DataFrame, values_col: Column | str) -> Moments:
    """Return the moments of an array column over all rows."""
    return Moments.merge(list(moments_by_part(df, values_col, lit(0)).values()))


def _block_moments(block: Block) -> Iterator[tuple[int, Moments]]:
    for group_id in np.unique(block["part"]):
        if not 0 <= group_id < MAX_PARTS:
            raise ValueError(
                f"a part must lie between 0 and {MAX_PARTS - 1}, not {group_id}"
            )
        yield int(group_id), Moments.of(block["values"][block["part"] == group_id])

"""Fitted feature transformers. ``fit`` uses only its input rows; the fitted object returns plain column expressions.

Applying a transformer therefore needs no join or shuffle, and works on both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    concat,
    expr,
    lit,
    nullifzero,
    posexplode,
    split,
    struct,
    when,
)

from fitframe.functions.arrays import one_hot
from fitframe.functions.columns import (
    array_of_doubles,
    assemble_features,
    col,
    double_sql,
    double_array_literal,
    finite,
    is_finite_sql,
    quote,
    string_sql,
    string_array_literal,
)
from fitframe.operators.profile import count_categories, compute_global_stats
from fitframe.operators.reshape import split_columns_by_type
from fitframe.runtime.arrow import arrow_udf
from fitframe.runtime.frames import collect_at_most
from fitframe.runtime.session import run_concurrently

MAX_CATEGORIES = 100_000
_MAX_INLINED_LEVELS = 64
CLASS_WEIGHTINGS = ("none", "balanced", "max_ratio", "sqrt_ratio")


@dataclass(frozen=True)
class Scaler:
    """Mean imputation and standardization using the mean and population standard deviation.

    A constant column uses a standard deviation of 1. An all-missing column has a NaN mean and scales to 0.
    """

    columns: list[str]
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], fill_first: bool = False
    ) -> Scaler:
        """Fit on the finite values. With ``fill_first``, compute the standard deviation after mean imputation."""
        means = np.full(len(columns), np.nan)
        stddevs = np.ones(len(columns))
        stats = (
            compute_global_stats(df, columns).filter("n_present > 0").collect()
            if columns
            else []
        )
        for row in stats:
            index = list(columns).index(row.feature)
            has_variance = row.min_value < row.max_value
            means[index] = row.mean_value if has_variance else row.min_value
            if has_variance:
                n_values = row.n_present + (row.n_missing if fill_first else 0)
                stddevs[index] = row.std_value * np.sqrt((row.n_present - 1) / n_values)
        return cls(list(columns), means, stddevs)

    def filled(self, name: str) -> Column:
        """Return the column with missing values imputed with the mean."""
        return coalesce(finite(name), finite(lit(self._statistics(name)[0])))

    def scaled(self, name: str) -> Column:
        """Return the standardized column; missing values map to exactly 0."""
        return expr(self._scaled_sql(name))

    def unscaled(self, name: str, scaled: Column) -> Column:
        """Convert standardized values back to the original scale of column ``name``."""
        mean, stddev = self._statistics(name)
        return scaled * stddev + mean

    def vector(self, names: Sequence[str] | None = None) -> Column:
        """Standardize the named columns (all by default) and assemble them into one array."""
        return array_of_doubles(
            map(self._scaled_sql, self.columns if names is None else names)
        )

    def _scaled_sql(self, name: str) -> str:
        mean, stddev = self._statistics(name)
        z_score_sql = (
            f"(double({quote(name)}) - {double_sql(mean)}) / {double_sql(stddev)}"
        )
        return (
            "0D" if np.isnan(mean) else f"if({is_finite_sql(name)}, {z_score_sql}, 0D)"
        )

    def _statistics(self, name: str) -> tuple[float, float]:
        index = self.columns.index(name)
        return float(self.means[index]), float(self.deviations[index])


@dataclass(frozen=True)
class Categories:
    """Sorted levels of categorical columns, used for ordinal and one-hot encoding. Values must match exactly."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Categories:
        """Collect the distinct non-null values of each column. Strings sort by code point, numbers by value."""
        levels: dict[str, list[str]] = {name: [] for name in columns}
        if columns:
            for name, value, _ in collect_at_most(
                count_categories(df, columns), MAX_CATEGORIES, "categories"
            ):
                levels[name].append(value)
        numeric = {
            name
            for name, data_type in df.dtypes
            if data_type.endswith(("int", "float", "double"))
        }
        return cls(
            {
                name: sorted(values, key=float if name in numeric else str)
                for name, values in levels.items()
            }
        )

    def code(self, name: str) -> Column:
        """Return the 0-based category index, or null for null and unseen values."""
        levels = self.levels[name]
        value = col(name).cast("string")
        if len(levels) > _MAX_INLINED_LEVELS:
            # Spark scans a literal array or map linearly; Arrow uses a hash lookup.
            return arrow_udf(partial(pc.index_in, value_set=pa.array(levels)), "int")(
                value
            )
        return (
            nullifzero(array_position(string_array_literal(levels), value)) - 1
        ).cast("int")

    def indicators(self, name: str, drop_first: bool = False) -> dict[str, Column]:
        """Return a 0/1 indicator column ``name=value`` per level; null and unseen values encode as all zeros."""
        value = col(name).cast("string")
        return {
            f"{name}={level}": value.eqNullSafe(level).cast("int")
            for level in self.levels[name][drop_first:]
        }

    @property
    def names(self) -> list[str]:
        """The feature names, in ``vector`` order."""
        return [
            f"{name}={level}"
            for name, levels in self.levels.items()
            for level in levels
        ]

    def vector(self) -> Column:
        """One-hot encode all columns into a single array."""

        def encode_column(name: str, levels: list[str]) -> Column:
            if len(levels) > _MAX_INLINED_LEVELS:
                return one_hot(self.code(name), len(levels)).cast("array<double>")
            return array_of_doubles(
                f"double({quote(name)} <=> {string_sql(level)})" for level in levels
            )

        return concat(
            double_array_literal([]),
            *[encode_column(name, levels) for name, levels in self.levels.items()],
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return ``(column_name, category, n_rows)`` for the categories in ``df`` not seen during fitting."""
        unseen_values = [
            when(self.code(name).isNull(), col(name)).alias(name)
            for name in self.levels
        ]
        return count_categories(df.select(*unseen_values), list(self.levels))

    def unseen_columns(self) -> Column:
        """Return, for each row, the names of the columns that contain an unseen category."""
        unseen_names = [
            when(col(name).isNotNull() & self.code(name).isNull(), name)
            for name in self.levels
        ]
        return array_compact(array(*unseen_names))

    def require_seen(self, df: DataFrame) -> None:
        """Raise ``ValueError`` with the column and value if ``df`` contains an unseen category."""
        if unseen_row := self.unseen(df).orderBy("column_name", "category").first():
            raise ValueError(
                f"{unseen_row.column_name} has the unseen category {unseen_row.category!r}"
            )


@dataclass(frozen=True)
class Featurizer:
    """Assembles a feature array from scaled numeric, one-hot encoded and passthrough columns, in that order."""

    scaler: Scaler
    categories: Categories
    unchanged: list[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        scaled: Sequence[str] = (),
        categorical: Sequence[str] = (),
        unchanged: Sequence[str] = (),
    ) -> Featurizer:
        """Fit the scaler and the categorical encoder on ``df``."""
        scaler, categories = run_concurrently(
            df.sparkSession,
            lambda: Scaler.fit(df, scaled),
            lambda: Categories.fit(df, categorical),
        )
        return cls(scaler, categories, list(unchanged))

    @classmethod
    def fit_by_role(cls, df: DataFrame, exclude: Sequence[str]) -> Featurizer:
        """Fit a featurizer that scales numeric columns and encodes string columns, except those in ``exclude``."""
        return cls.fit(df, *split_columns_by_type(df, exclude))

    @property
    def names(self) -> list[str]:
        """The feature names, in ``vector`` order."""
        return [*self.scaler.columns, *self.categories.names, *self.unchanged]

    def vector(self) -> Column:
        """Return the feature array."""
        return concat(
            self.scaler.vector(),
            self.categories.vector(),
            assemble_features(self.unchanged),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the feature array as ``features``."""
        return df.withColumn("features", self.vector())

    def sparse_vector(self) -> Column:
        """Return ``vector`` as an array of ``(position, value)``, omitting the zeros of the one-hot features.

        Its size does not depend on the number of categories.
        """
        levels = self.categories.levels
        scaled_cols = self.scaler.columns
        *offsets, passthrough_start = accumulate(
            map(len, levels.values()), initial=len(scaled_cols)
        )
        entries = [
            *[
                (lit(index), self.scaler.scaled(name))
                for index, name in enumerate(scaled_cols)
            ],
            *[
                (offset + self.categories.code(name), lit(1.0))
                for offset, name in zip(offsets, levels)
            ],
            *[
                (lit(index), col(name).cast("double"))
                for index, name in enumerate(self.unchanged, passthrough_start)
            ],
        ]
        entry_array = array(
            *[
                struct(index.alias("position"), value.alias("value"))
                for index, value in entries
            ]
        )
        return F.filter(entry_array, lambda entry: entry["position"].isNotNull())

    def densified(self, sparse: Column | str) -> Column:
        """Convert a ``sparse_vector`` column to the dense ``vector`` format."""

        def zero_pad(dense: Column, size: Column | int) -> Column:
            return concat(dense, array_repeat(lit(0.0), size - F.size(dense)))

        return aggregate(
            col(sparse),
            double_array_literal([]),
            lambda acc, entry: concat(
                zero_pad(acc, entry["position"]), array(entry["value"])
            ),
            lambda acc: zero_pad(acc, len(self.names)),
        )


@dataclass(frozen=True)
class Dictionary:
    """An ordered vocabulary for dictionary-encoding multiple columns with the same codes."""

    entries: list[str]

    @classmethod
    def from_lines(cls, lines_df: DataFrame, extra: Sequence[str] = ()) -> Dictionary:
        """Read ``(line_no, line_text)`` in order, split on commas, drop empty entries and append ``extra``."""
        entries_df = lines_df.select(
            "line_no", posexplode(split("line_text", ",")).alias("position", "entry")
        )
        sorted_rows = sorted(
            collect_at_most(
                entries_df.filter("entry != ''"), MAX_CATEGORIES, "dictionary entries"
            )
        )
        return cls([entry for _, _, entry in sorted_rows] + list(extra))

    def code(self, column: Column | str) -> Column:
        """Return the 1-based index of the first matching entry; 0 for null and -1 for out-of-vocabulary values."""
        index = array_position(string_array_literal(self.entries), col(column)).cast(
            "int"
        )
        return when(col(column).isNull(), 0).when(index == 0, -1).otherwise(index)


def compute_class_weights(class_counts: np.ndarray, weighting: str) -> np.ndarray:
    """Compute a weight per class from the class counts.

    ``balanced`` is ``N / (K * n)`` over the K non-empty classes, ``max_ratio`` is the largest count divided by ``n``,
    and ``sqrt_ratio`` is the square root of ``max_ratio``.
    """
    if weighting not in CLASS_WEIGHTINGS:
        raise ValueError(
            f"unknown class weighting {weighting!r}; choose from {CLASS_WEIGHTINGS}"
        )
    if weighting == "none":
        return np.ones(len(class_counts))
    if weighting == "balanced":
        return class_counts.sum() / np.maximum(
            np.count_nonzero(class_counts) * class_counts, 1
        )
    ratios = class_counts.max(initial=0) / np.maximum(class_counts, 1)
    return ratios if weighting == "max_ratio" else np.sqrt(ratios)


def with_class_weights(
    df: DataFrame, label_col: str, weightings: Sequence[str]
) -> DataFrame:
    """Add one weight column per weighting scheme, named after the scheme. Unlabeled rows get null."""
    counts = collect_at_most(
        count_categories(df, [label_col]), MAX_CATEGORIES, "classes"
    )
    code = Categories({label_col: [value for _, value, _ in counts]}).code(label_col)
    sizes = np.array([size for _, _, size in counts])
    return df.withColumns(
        {
            name: double_array_literal(compute_class_weights(sizes, name))[code]
            for name in weightings
        }
    )

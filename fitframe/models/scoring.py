"""Score DataFrames with fitted models. A model is any object whose ``predict`` maps a block of rows to an array."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, lit, struct

from fitframe.functions.arrays import argmax
from fitframe.functions.columns import all_finite, col
from fitframe.operators.reshape import column_name_at
from fitframe.runtime.arrow import batch_udf

MAX_GRID_POINTS = 10**9


class Predictor(Protocol):
    """A fitted model."""

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return one value or one array of class probabilities per input row."""


def predicted_value(model: Predictor, features: Column | str = "features") -> Column:
    """Return a column with the model's scalar prediction for each row."""
    return batch_udf(model.predict, "double")(col(features))


def class_probabilities(
    model: Predictor, features: Column | str = "features"
) -> Column:
    """Return an array column with the model's class probabilities for each row."""
    return batch_udf(model.predict, "array<double>")(col(features))


def with_predicted_class(
    df: DataFrame, probabilities: Column | str, classes: Sequence[str] | None = None
) -> DataFrame:
    """Add ``probabilities``, the most likely class as ``prediction``, and its ``probability``.

    The prediction is the class index, or the class name if ``classes`` is given. Ties resolve to the first class.
    """
    class_index = argmax("probabilities")
    prediction = (
        class_index if classes is None else column_name_at(classes, class_index)
    )
    scored_df = df.withColumn("probabilities", col(probabilities))
    return scored_df.withColumns(
        {"prediction": prediction, "probability": array_max("probabilities")}
    )


def build_prediction_grid(
    df: DataFrame,
    axes: Mapping[str, str],
    points_per_unit: int = 100,
    margin: float = 1.0,
    max_points: int = MAX_GRID_POINTS,
) -> DataFrame:
    """Build a regular grid for plotting predictions, extending ``margin`` beyond the data range.

    ``axes`` maps each 0-based index column name to its numeric feature column. If the grid would exceed
    ``max_points``, which a single mistyped value can cause, raise ``ValueError`` rather than truncate it.
    """
    names = list(axes.values())
    ranges = (
        df.filter(all_finite(names))
        .agg(*[struct(F.min(col(name)), F.max(col(name))) for name in names])
        .first()
    )
    sizes = [
        (
            0
            if low is None
            else math.ceil(round(points_per_unit * (high - low + 2 * margin), 6))
        )
        for low, high in ranges
    ]
    if math.prod(sizes) > max_points:
        extents = ", ".join(
            f"{name} from {low} to {high}" for name, (low, high) in zip(names, ranges)
        )
        raise ValueError(
            f"a grid over {extents} would have {math.prod(sizes)} points, more than {max_points}"
        )
    indexes, values = {}, {}
    for axis, (index_name, name) in enumerate(axes.items()):
        indexes[index_name] = F.expr(
            f"int(id div {math.prod(sizes[axis + 1 :])} % {sizes[axis]})"
        )
        values[name] = (
            lit(ranges[axis][0]).cast("double")
            - margin
            + indexes[index_name] / points_per_unit
        )
    return df.sparkSession.range(math.prod(sizes)).select(
        *[expr.alias(name) for name, expr in (indexes | values).items()]
    )

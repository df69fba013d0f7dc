"""Column selection by type or signal, wide-to-long reshaping, unions and row completeness checks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    expr,
    get,
    lit,
    posexplode,
    when,
    zip_with,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

from fitframe.functions.columns import (
    assemble_features,
    col,
    finite,
    missing_flags,
    quote,
    string_array_literal,
)

_LAG_COLUMN_PATTERN = re.compile(
    r"(?P<signal>[A-Za-z]+)[_-](?P<hours>\d+)[_:](?P<minutes>\d\d)"
)


def split_columns_by_type(
    df: DataFrame, exclude: Iterable[str] = ()
) -> tuple[list[str], list[str]]:
    """Return the numeric (including boolean) and categorical (string) column names, in schema order."""
    fields = [field for field in df.schema if field.name not in set(exclude)]
    numeric = [
        field.name
        for field in fields
        if isinstance(field.dataType, (NumericType, BooleanType))
    ]
    return numeric, [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]


def column_name_at(names: Sequence[str], position: Column | str = "position") -> Column:
    """Return the name at a 0-based position. Aggregating by position first avoids storing a string in every row."""
    return get(string_array_literal(names), col(position))


def melt_numbers(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``(keep..., position, value)`` rows, converting missing values to null."""
    melted = df.select(
        *map(col, keep), posexplode(assemble_features(names)).alias("position", "value")
    )
    return melted.withColumn("value", finite("value"))


def melt_categories(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns to ``(keep..., position, value)`` rows, casting values to strings."""
    values = expr(
        f"cast(array({', '.join(f'string({quote(name)})' for name in names)}) as array<string>)"
    )
    return df.select(*map(col, keep), posexplode(values).alias("position", "value"))


def parse_lag_columns(names: Iterable[str]) -> dict[str, tuple[str, int]]:
    """Map each lag column name, such as ``bg_1_05`` or ``bg-1:05``, to ``(signal, lag in minutes)``."""
    matches = ((name, _LAG_COLUMN_PATTERN.fullmatch(name)) for name in names)
    return {
        name: (m["signal"], 60 * int(m["hours"]) + int(m["minutes"]))
        for name, m in matches
        if m
    }


def unpivot_lag_columns(
    df: DataFrame, signals: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot non-missing values of ``signals`` to ``(keep..., signal, minutes_before, numeric_value, text_value)``.

    Each signal uses a separate column-pruned scan, which keeps it narrow enough for whole-stage code generation.
    """
    lags = parse_lag_columns(df.columns)
    dtypes = dict(df.dtypes)

    def melt_signal(signal: str) -> DataFrame:
        lag_minutes = {
            name: lag
            for name, (column_signal, lag) in lags.items()
            if column_signal == signal
        }
        if not lag_minutes:
            raise ValueError(f"no column belongs to the signal {signal!r}")
        is_text = any(dtypes[name] == "string" for name in lag_minutes)
        melted = (melt_categories if is_text else melt_numbers)(
            df, list(lag_minutes), keep
        ).filter("value is not null")
        return melted.select(
            *map(col, keep),
            lit(signal).alias("signal"),
            column_name_at([str(lag) for lag in lag_minutes.values()])
            .cast("int")
            .alias("minutes_before"),
            (lit(None) if is_text else F.col("value"))
            .cast("double")
            .alias("numeric_value"),
            (F.col("value") if is_text else lit(None))
            .cast("string")
            .alias("text_value"),
        )

    return union_all(map(melt_signal, signals))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def is_complete(df: DataFrame, names: Sequence[str] | None = None) -> Column:
    """Return true for rows with no missing values in the named columns (all columns by default)."""
    return ~array_contains(missing_flags(df, names or df.columns), True)


def missing_column_names(df: DataFrame) -> Column:
    """Return the names of the columns with a missing value in each row, in schema order."""
    return array_compact(
        zip_with(missing_flags(df, df.columns), string_array_literal(df.columns), when)
    )

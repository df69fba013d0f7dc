"""Column helpers for name quoting, missing values and seeded randomness.

Expressions over hundreds of columns are built as SQL text and parsed once: composing them from ``Column`` objects
costs a JVM call per node and takes seconds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, conv, expr, lit, md5, substring, when


def quote(name: str) -> str:
    """Quote a column name for SQL. The name may contain dots, spaces, special characters or backticks."""
    return "`" + name.replace("`", "``") + "`"


def col(column: Column | str) -> Column:
    """Return the column with this literal name. A ``Column`` is returned unchanged."""
    return F.col(quote(column)) if isinstance(column, str) else column


def double_sql(value: float) -> str:
    """Return a lossless SQL expression for a double, including NaN and infinities."""
    return f"double('{float(value)!r}')"


def string_sql(value: str) -> str:
    """Return a lossless SQL expression for a string, hex-encoding its UTF-8 bytes to avoid escaping."""
    return f"string(X'{value.encode().hex()}')"


def is_finite_sql(name: str) -> str:
    """Return the SQL equivalent of ``is_finite``."""
    return f"abs(double({quote(name)})) < double('inf')"


def array_of_doubles(exprs: Iterable[str]) -> Column:
    """Build an array of doubles from one SQL expression per element."""
    return expr(f"cast(array({', '.join(exprs)}) as array<double>)")


def double_array_literal(values: Iterable[float]) -> Column:
    """Return a constant array of doubles."""
    return array_of_doubles(map(double_sql, values))


def string_array_literal(values: Iterable[str]) -> Column:
    """Return a constant array of strings."""
    return expr(f"cast(array({', '.join(map(string_sql, values))}) as array<string>)")


def is_finite(column: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input. Spark orders NaN above infinity."""
    return F.abs(col(column).cast("double")) < float("inf")


def finite(column: Column | str) -> Column:
    """Return the value as a double, or null if it is NaN or infinite."""
    return when(is_finite(column), col(column).cast("double"))


def all_finite(names: Iterable[str]) -> Column:
    """Return a predicate matching rows where all the given numeric columns are finite."""
    return expr(" and ".join(map(is_finite_sql, names)))


def missing_flags(df: DataFrame, names: Sequence[str]) -> Column:
    """Return an array of missing-value flags, one per column: true for null, and for NaN or infinite floats."""
    float_cols = {
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    }
    flags = (
        (
            f"({is_finite_sql(c)}) is not true"
            if c in float_cols
            else f"{quote(c)} is null"
        )
        for c in names
    )
    return expr(f"array({', '.join(flags)})")


def assemble_features(names: Iterable[str]) -> Column:
    """Assemble the columns into a feature array of doubles, preserving missing values."""
    return array_of_doubles(f"double({quote(name)})" for name in names)


def at_most_indicator(column: Column | str, threshold: float) -> Column:
    """Return 1 if the value is at most ``threshold`` and 0 otherwise, including for null and NaN."""
    return when(col(column) <= threshold, 1).otherwise(0)


def shuffle_key(seed: Column | int | str, *keys: Column | str) -> Column:
    """Return the hex MD5 of ``seed:key``, a pseudorandom sort key that is stable across partitioning and retries."""
    return md5(
        concat_ws(
            ":", lit(seed).cast("string"), *[col(key).cast("string") for key in keys]
        )
    )


def random_integer(seed: int | str, *keys: Column | str) -> Column:
    """Return a deterministic 52-bit pseudorandom integer from the first 13 hex digits of ``shuffle_key``."""
    return conv(substring(shuffle_key(seed, *keys), 1, 13), 16, 10).cast("long")

"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    ceil,
    coalesce,
    concat,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from fitframe.functions.columns import col
from fitframe.runtime.frames import checkpoint

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_HOT_KEYS = 10_000
MIN_HOT_ROWS = 20_000


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one or very few rows per key; ``how`` is ``inner`` or ``left``.

    The lookup table is checkpointed, then broadcast if it is small enough. Otherwise a shuffle join is used: rows
    with a hot key are salted by hashing the ``spread_by`` column, and their lookup rows are replicated for every salt.
    """
    on, table = list(on), checkpoint(table)
    if (
        table.count() <= MAX_BROADCAST_ROWS
        and _estimate_size_bytes(table) <= MAX_BROADCAST_BYTES
    ):
        return df.join(broadcast(table), on, how)
    # At most MAX_HOT_KEYS keys can exceed this row count, which bounds the size of the hot key broadcast.
    rows_per_salt = max(df.count() // MAX_HOT_KEYS + 1, MIN_HOT_ROWS)
    salt_counts = df.groupBy(*map(col, on)).agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = broadcast(checkpoint(salt_counts.filter("_salts > 1")))
    n_salts = coalesce("_salts", lit(1))
    salted_df = df.join(hot_keys, on, "left").withColumn(
        "_salt", pmod(xxhash64(col(spread_by)), n_salts)
    )
    replicated_df = table.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def join_one_to_one(key: str, first: DataFrame, *others: DataFrame) -> DataFrame:
    """Join DataFrames one-to-one on a unique key, never by row position.

    If any input is missing a key, evaluating the result raises an error that reports that key.
    """
    flag_cols = [f"_in_{index}" for index in range(1 + len(others))]
    flagged_dfs = [
        df.withColumn(flag_col, lit(True))
        for df, flag_col in zip((first, *others), flag_cols)
    ]
    joined_df = reduce(lambda left, right: left.join(right, key, "full"), flagged_dfs)
    message = concat(lit(f"a table has no row for {key} "), col(key).cast("string"))
    return joined_df.filter(
        assert_true(expr(" and ".join(flag_cols)), message).isNull()
    ).drop(*flag_cols)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0

"""Global ranks and running totals that avoid moving a whole table or skewed group into one window partition.

The sort order is split into small contiguous buckets. A window function runs within each bucket, then a join adds
the totals of the preceding buckets, using one small offset row per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    substring,
)

from fitframe.functions.columns import col, shuffle_key
from fitframe.runtime.frames import checkpoint

SECTION_BITS = 18
MAX_WINDOW_ROWS = 1 << SECTION_BITS


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column | str],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add a column per entry in ``totals`` that sums its values over the group's *preceding* rows.

    ``order_by`` must be unique within a group. The rows are sorted and eagerly checkpointed so that both sides of the
    join see the same buckets. This is skipped if ``largest_group`` is given and fits in one window partition.
    """
    order_cols = [col(column) for column in order_by]
    if largest_group is not None and largest_group <= MAX_WINDOW_ROWS:
        return df.withColumns(
            _build_exclusive_prefix_sums(
                totals, [col(name) for name in group_by], order_cols
            )
        )
    sorted_df = checkpoint(
        df.sort(*map(col, group_by), *order_cols).withColumn(
            "_position", monotonically_increasing_id()
        )
    )
    bucket = shiftright("_position", SECTION_BITS)
    return _with_bucketed_running_totals(
        sorted_df, totals, "_position", bucket, group_by
    ).drop("_position")


def with_rank(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 0-based rank within its group."""
    return with_running_totals(df, {name: lit(1)}, order_by, group_by)


def with_shuffled_rank(
    df: DataFrame,
    name: str,
    key: str,
    seed: Column | int | str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 0-based rank within its group, ordered by ``shuffle_key(seed, key)``.

    Hashes are uniformly distributed, so their prefixes give balanced buckets without a global sort or checkpoint.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = substring("_hash", 1, math.ceil(math.log(n_partitions, 16)) + 1)
    hashed_df = df.withColumn("_hash", shuffle_key(seed, key))
    return _with_bucketed_running_totals(
        hashed_df, {name: lit(1)}, "_hash", bucket, group_by
    ).drop("_hash")


def _build_exclusive_prefix_sums(
    totals: Mapping[str, Column | str], partition_by: list, order_by: list
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: coalesce(F.sum(col(value)).over(window), lit(0))
        for name, value in totals.items()
    }


def _with_bucketed_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column | str],
    order_col: str,
    bucket: Column,
    group_by: Sequence[str],
) -> DataFrame:
    # Wrap the group keys in a struct so that nulls compare equal in the join.
    group_key = struct(lit(0), *map(col, group_by))
    bucketed_df = df.withColumn(
        "_section", struct(group_key.alias("group"), bucket.alias("number"))
    )
    sums_df = bucketed_df.groupBy("_section").agg(
        *[F.sum(col(value)).alias(name) for name, value in totals.items()]
    )
    offset_cols = {f"_before_{name}": name for name in totals}
    offsets_df = sums_df.withColumns(
        _build_exclusive_prefix_sums(
            offset_cols, ["_section.group"], ["_section.number"]
        )
    ).drop(*totals)
    return (
        bucketed_df.withColumns(
            _build_exclusive_prefix_sums(totals, ["_section"], [order_col])
        )
        .join(offsets_df, "_section")
        .withColumns(
            {
                name: col(name) + col(offset_col)
                for offset_col, name in offset_cols.items()
            }
        )
        .drop("_section", *offset_cols)
    )

"""Reproducible splits, folds, samples and mini-batches of exact size.

Rows are ordered by a seeded hash of their key, so results are independent of storage order and partitioning. Splits
and consecutive folds only search for the boundary hashes; the table itself is then labelled without a shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    least,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
)

from fitframe.functions.columns import col, random_integer, shuffle_key
from fitframe.operators.ordering import with_rank, with_shuffled_rank
from fitframe.runtime.frames import collect_at_most

MAX_STRATA = 1000
_DIGITS_PER_SCAN = 3
_HASH_DIGITS = 32
_PIVOT_SAMPLE = 1 << 14
_DRAWS_PER_TASK = 1 << 21
_HASH_UPPER_BOUND = "g"


def random_split(
    df: DataFrame,
    key: str,
    shares: Mapping[str, float],
    seed: int | str,
    stratify: str | None = None,
    among: Column | None = None,
    others: str = "test",
) -> DataFrame:
    """Add a ``split`` column, assigning each of ``shares`` in order its fraction of the remaining rows, rounded up.

    The remainder is labelled ``train``. For example, ``{"test": 0.2, "val": 0.25}`` gives a 60/20/20 split.

    Args:
        key: a unique, non-null column.
        stratify: a class column. Each split is allocated across the classes by the largest remainder method.
        among: a predicate selecting the rows to split, such as the labelled ones.
        others: the split assigned to rows that do not match ``among``.
    """
    eligible = lit(True) if among is None else coalesce(among, lit(False))
    stratum = col(stratify) if stratify else lit(0)
    selector = _HashRankSelector(df.filter(eligible), stratum, shuffle_key(seed, key))
    remaining, split_ends = dict(selector.sizes), []
    for name, share in shares.items():
        for label, quota in allocate_proportionally(
            math.ceil(_to_fraction(share) * sum(remaining.values())), remaining
        ).items():
            remaining[label] -= quota
            split_ends.append((name, label, selector.sizes[label] - remaining[label]))
    bounds = selector.bounds((label, rank) for _, label, rank in split_ends)
    split = when(~eligible, others)
    for name, label, rank in split_ends:
        split = split.when(
            stratum.eqNullSafe(lit(label)) & (F.col("_hash") < bounds[label, rank]),
            name,
        )
    return (
        df.withColumn("_hash", shuffle_key(seed, key))
        .withColumn("split", split.otherwise("train"))
        .drop("_hash")
    )


def ordered_split(df: DataFrame, key: str, train_share: float) -> DataFrame:
    """Add a ``split`` column: ``train`` for the lowest ``train_share`` of keys (rounded down), otherwise ``test``."""
    keys = df.select(col(key).alias("key")).dropna()
    n_keys = keys.count()
    n_train = math.floor(_to_fraction(train_share) * n_keys)
    last_train_key = _find_key_at_rank(keys, n_keys, n_train - 1) if n_train else None
    return df.withColumn(
        "split", when(col(key) <= lit(last_train_key), "train").otherwise("test")
    )


def with_consecutive_folds(
    df: DataFrame, key: str, folds: int, seed: int | str, name: str = "fold"
) -> DataFrame:
    """Assign the hash-ordered rows to consecutive folds; the first ``N mod folds`` folds get one extra row."""
    selector = _HashRankSelector(df, lit(0), shuffle_key(seed, key))
    fold_size, remainder = divmod(selector.sizes.get(0, 0), folds)
    fold_ends = list(
        accumulate(fold_size + (fold < remainder) for fold in range(folds - 1))
    )
    bounds = selector.bounds((0, end) for end in fold_ends)
    fold = sum(
        ((F.col("_hash") >= bounds[0, end]).cast("int") for end in fold_ends), lit(0)
    )
    return (
        df.withColumn("_hash", shuffle_key(seed, key))
        .withColumn(name, fold)
        .drop("_hash")
    )


def with_stratified_folds(
    df: DataFrame,
    key: str,
    folds: int,
    seed: int | str,
    stratify: Sequence[str] = (),
    name: str = "fold",
) -> DataFrame:
    """Assign each class's hash-ordered rows to folds round-robin, so its fold sizes differ by at most one."""
    return with_shuffled_rank(df, name, key, seed, stratify).withColumn(
        name, (col(name) % folds).cast("int")
    )


def sample_rows(df: DataFrame, key: str, size: int, seed: int | str) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer."""
    return df.orderBy(shuffle_key(seed, key)).limit(size)


def assign_epoch_batches(
    df: DataFrame, key: str, epochs: int, batch_size: int, batch_count: int
) -> DataFrame:
    """Replicate and reshuffle the rows for each ``epoch``, adding ``row_no`` and two mini-batch assignments.

    ``batch_by_size`` has batches of ``batch_size`` rows and ``batch_by_count`` has ``batch_count`` batches. In both
    cases the last batch includes the remainder.
    """
    n_rows = df.count()

    def compute_batch_index(size: int, count: int) -> Column:
        last_batch = lit(count - 1).cast("long")
        return least(expr(f"row_no div {size}"), last_batch) if size else last_batch

    replicated = df.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    return with_shuffled_rank(
        replicated, "row_no", key, F.col("epoch"), ["epoch"]
    ).withColumns(
        {
            "batch_by_size": compute_batch_index(
                batch_size, max(n_rows // batch_size, 1)
            ),
            "batch_by_count": compute_batch_index(
                n_rows // batch_count, batch_count
            ).cast("int"),
        }
    )


def bootstrap(df: DataFrame, key: str, n_samples: int, seed: int | str) -> DataFrame:
    """Draw samples of exactly the table's size, with replacement; return each ``sample``'s rows with their ``n_draws``.

    Draw ``d`` of sample ``s`` selects the row whose rank by key is ``random_integer(seed, s, d)`` modulo the row count.
    """
    n_rows, spark = df.count(), df.sparkSession
    n_partitions = max(
        math.ceil(n_samples * n_rows / _DRAWS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    draws = spark.range(n_rows, numPartitions=n_partitions)
    draws = draws.withColumn("sample", explode(sequence(lit(0), lit(n_samples - 1))))
    sampled = draws.select(
        "sample", (random_integer(seed, "sample", "id") % max(n_rows, 1)).alias("_row")
    )
    # Repartition by row index so the aggregation and the join share one shuffle.
    draw_counts = (
        sampled.repartition(n_partitions, "_row")
        .groupBy("_row", "sample")
        .agg(F.count("*").alias("n_draws"))
    )
    # Force a sort-merge join: Spark estimates the counts' size as if there were one sample and would broadcast them.
    return (
        draw_counts.hint("merge")
        .join(with_rank(df, "_row", [key]), "_row")
        .drop("_row")
    )


def allocate_proportionally(n_items: int, sizes: Mapping[Any, int]) -> dict[Any, int]:
    """Allocate ``n_items`` in proportion to ``sizes`` by the largest remainder method; ties go to the lower label."""
    total_size = max(sum(sizes.values()), 1)
    quotas = {label: n_items * size // total_size for label, size in sizes.items()}
    by_remainder = sorted(
        sizes,
        key=lambda label: (
            -(n_items * sizes[label] % total_size),
            label is None,
            label,
        ),
    )
    for label in by_remainder[: n_items - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _to_fraction(share: float) -> Fraction:
    """Convert a share to an exact fraction via its decimal string, avoiding floating-point error in row counts."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return Fraction(str(share))


def _find_key_at_rank(keys: DataFrame, n_keys: int, rank: int) -> Any:
    """Return the key at a 0-based rank without a full sort (Floyd and Rivest 1975).

    Each iteration samples two pivots that bracket the target with high probability. Counting the keys in each range
    verifies this and narrows the search to about a thirtieth of the keys.
    """
    key = F.col("key")
    while True:
        sample_df = keys.orderBy(xxhash64(key, lit(n_keys))).limit(_PIVOT_SAMPLE)
        sample = sorted(
            value for (value,) in collect_at_most(sample_df, _PIVOT_SAMPLE, "keys")
        )
        if n_keys <= _PIVOT_SAMPLE:
            return sample[rank]
        expected_index = rank * len(sample) // n_keys
        margin = 2 * math.isqrt(len(sample))
        low = sample[max(expected_index - margin, 0)]
        high = sample[min(expected_index + margin, len(sample) - 1)]
        bucket = (
            when(key < low, 0)
            .when(key == low, 1)
            .when(key < high, 2)
            .when(key == high, 3)
            .otherwise(4)
        )
        bucket_sizes = dict(keys.groupBy(bucket).count().collect())
        target_bucket, rank = _locate(sorted(bucket_sizes.items()), rank)
        if target_bucket in (1, 3):
            return low if target_bucket == 1 else high
        keys = keys.filter(bucket == target_bucket)
        n_keys = bucket_sizes[target_bucket]


def _locate(buckets: list[tuple[Any, int]], rank: int) -> tuple[Any, int]:
    """Return the name of the bucket that holds the row at ``rank``, and that row's rank within the bucket."""
    for name, count in buckets:
        if rank < count:
            return name, rank
        rank -= count
    raise ValueError("the rows changed between two scans")


class _HashRankSelector:
    """Finds the hash at a given rank by radix selection: count rows per hash prefix, then refine the matching prefix.

    Each scan reads only the key columns and narrows the search 4,096-fold, so a trillion rows take about four scans.
    """

    def __init__(self, df: DataFrame, stratum: Column, row_hash: Column):
        self._hashes = df.select(stratum.alias("stratum"), row_hash.alias("hash"))
        self._top = self._count_below({""})
        self.sizes = {
            label: sum(count for _, count in counts)
            for (label, _), counts in self._top.items()
        }

    def bounds(self, ranks: Iterable[tuple[Any, int]]) -> dict[tuple[Any, int], str]:
        """Map each ``(stratum, rank)`` to a boundary string with exactly ``rank`` of the stratum's hashes below it."""
        bounds = dict.fromkeys(ranks, _HASH_UPPER_BOUND)
        pending = {
            (label, rank): ("", rank)
            for label, rank in bounds
            if rank < self.sizes.get(label, 0)
        }
        counts = self._top
        while pending:
            refined = {
                target: _locate(counts[target[0], prefix], offset)
                for target, (prefix, offset) in pending.items()
            }
            bounds.update({target: prefix for target, (prefix, _) in refined.items()})
            pending = {
                target: (prefix, offset)
                for target, (prefix, offset) in refined.items()
                if offset
            }
            if pending:
                counts = self._count_below({prefix for prefix, _ in pending.values()})
        return bounds

    def _count_below(
        self, prefixes: set[str]
    ) -> dict[tuple[Any, str], list[tuple[str, int]]]:
        """Return the sorted ``(child prefix, row count)`` pairs per stratum and prefix."""
        prefix_len = len(next(iter(prefixes)))
        if prefix_len >= _HASH_DIGITS:
            raise ValueError(
                "the key has repeats, so the rows cannot be cut at an exact position"
            )
        matching = (
            self._hashes.filter(substring("hash", 1, prefix_len).isin(*prefixes))
            if prefix_len
            else self._hashes
        )
        grouped = matching.groupBy(
            "stratum", substring("hash", 1, prefix_len + _DIGITS_PER_SCAN)
        ).count()
        rows = collect_at_most(
            grouped,
            MAX_STRATA * 16**_DIGITS_PER_SCAN,
            "hash buckets: there are too many classes",
        )
        counts = defaultdict(list)
        for label, child_prefix, count in sorted(rows, key=lambda row: row[1]):
            counts[label, child_prefix[:prefix_len]].append((child_prefix, count))
        return counts

"""Similarity operators: k-nearest-neighbor imputation and Gower distances over mixed column types."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    count,
    exists,
    explode,
    get,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fitframe.functions.columns import col, finite
from fitframe.operators.distances import DistanceMetric
from fitframe.operators.features import Scaler
from fitframe.operators.joins import lookup_join
from fitframe.operators.neighbors import knn_join
from fitframe.runtime.arrow import to_numpy
from fitframe.runtime.session import run_concurrently, distribute_package

GOWER = DistanceMetric()
MAX_PAIRED_ROWS = 20_000
_TILE_ROWS = 500


def knn_impute(
    df: DataFrame,
    donors: DataFrame,
    key: str,
    features: Sequence[str],
    targets: Sequence[str],
    k: int = 5,
) -> DataFrame:
    """Impute missing values in ``targets``, a subset of ``features``, from each row's k nearest donors.

    Donors are weighted by inverse distance; if any are at distance 0, only those are used, with equal weights. A row
    with no observed feature in common with any donor falls back to the donor mean. Distances always use the original
    values, never imputed ones.
    """
    metric = DistanceMetric(euclidean_dimensions=len(features), decimals=9)

    def build_point_without(target: str) -> Column:
        return array(*[finite(name) for name in features if name != target]).alias(
            "point"
        )

    def estimate_target(target: str) -> DataFrame:
        donor_points = donors.select(
            col(key).alias("key"),
            build_point_without(target),
            finite(target).alias("value"),
        )
        query_points = df.filter(finite(target).isNull()).select(
            build_point_without(target)
        )
        matches = knn_join(
            query_points, donor_points.filter("value is not null"), k, metric
        )
        return matches.select(
            "point",
            _inverse_distance_mean(F.col("neighbors")).alias(f"_estimate_{target}"),
        )

    searches = [partial(estimate_target, target) for target in targets]
    scaler, *estimates = run_concurrently(
        df.sparkSession, lambda: Scaler.fit(donors, targets), *searches
    )
    # Complete rows bypass the joins, so only rows with a missing target are shuffled.
    has_missing = exists(array(*map(finite, targets)), isnull)
    incomplete = df.filter(has_missing)
    for target, target_estimates in zip(targets, estimates):
        with_point = incomplete.select("*", build_point_without(target))
        incomplete = lookup_join(
            with_point, target_estimates, ["point"], spread_by=key, how="left"
        ).drop("point")
    imputed = {
        name: coalesce(finite(name), col(f"_estimate_{name}"), scaler.filled(name))
        for name in targets
    }
    return (
        incomplete.withColumns(imputed)
        .select(*map(col, df.columns))
        .unionByName(df.filter(~has_missing))
    )


def build_gower_points(
    df: DataFrame, key: str, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Encode rows as ``(key, point)`` so that ``GOWER`` computes Gower's distance (Gower 1971) between them.

    Numeric columns are min-max scaled to [0, 1] using the ranges in ``df``. Categories are encoded as 52-bit hashes,
    so no dictionary is needed regardless of cardinality.
    """
    ranges = df.agg(
        count("*"),
        *[struct(F.min(finite(name)), F.max(finite(name))) for name in numeric],
    ).first()
    scaled = [
        finite(name) * 0.0 if low == high else (finite(name) - low) / (high - low)
        for name, (low, high) in zip(numeric, ranges[1:])
    ]
    codes = [
        when(col(name).isNotNull(), shiftrightunsigned(xxhash64(col(name)), 12))
        for name in categorical
    ]
    return df.select(
        col(key).alias("key"),
        array(*scaled, *[code.cast("double") for code in codes]).alias("point"),
    )


def knn_self_join(
    points: DataFrame, k: int, metric: DistanceMetric = GOWER, slack: float = 0.0
) -> DataFrame:
    """Return ``(key, neighbor_rank, neighbor_key, distance)`` for the k nearest other rows of each ``(key, point)``."""
    matches = lookup_join(
        points,
        knn_join(points, points, k + 1, metric, slack),
        ["point"],
        spread_by="key",
    )
    non_self_neighbors = F.slice(
        F.filter("neighbors", lambda neighbor: neighbor["key"] != F.col("key")), 1, k
    )
    return matches.select(
        "key", posexplode(non_self_neighbors).alias("position", "neighbor")
    ).select(
        "key",
        (F.col("position") + 1).alias("neighbor_rank"),
        F.col("neighbor.key").alias("neighbor_key"),
        "neighbor.distance",
    )


def compute_pairwise_distances(
    sample: DataFrame, metric: DistanceMetric = GOWER
) -> DataFrame:
    """Return ``(key_a, key_b, distance)`` with ``key_a < key_b`` for a small sample of ``(key, point)``.

    The output size is quadratic, so inputs over ``MAX_PAIRED_ROWS`` rows are rejected; use ``knn_self_join`` for
    full tables. The distance matrix is computed in tiles, one task each.
    """
    n_rows = sample.count()
    if n_rows > MAX_PAIRED_ROWS:
        raise ValueError(
            f"a distance matrix takes at most {MAX_PAIRED_ROWS} rows, not {n_rows}"
        )
    n_bands = max(math.ceil(n_rows / _TILE_ROWS), 1)

    def group_by_tile(hashed_axis: str, replicated_axis: str) -> GroupedData:
        # Fresh aliases disambiguate the cogroup sides; with shared attributes Spark prunes one side's columns.
        aliased = sample.select(
            F.col("key").alias("key"), F.col("point").alias("point")
        )
        banded = aliased.withColumn(
            hashed_axis, pmod(xxhash64("key"), lit(n_bands)).cast("int")
        )
        replicated = banded.withColumn(
            replicated_axis, explode(sequence(lit(0), lit(n_bands - 1)))
        )
        return replicated.repartition(n_bands**2, "row_band", "column_band").groupBy(
            "row_band", "column_band"
        )

    def compute_tile(a: pa.Table, b: pa.Table) -> pa.Table:
        rows, columns = np.nonzero(a["key"].to_numpy()[:, None] < b["key"].to_numpy())
        values = (
            metric.between(to_numpy(a["point"]), to_numpy(b["point"]))[rows, columns]
            if rows.size
            else np.zeros(0)
        )
        distances = pa.array(values, mask=np.isinf(values))
        return pa.table(
            {
                "key_a": a["key"].take(rows),
                "key_b": b["key"].take(columns),
                "distance": distances,
            }
        )

    distribute_package(sample.sparkSession)
    key_type = dict(sample.dtypes)["key"]
    tiles = group_by_tile("row_band", "column_band").cogroup(
        group_by_tile("column_band", "row_band")
    )
    return tiles.applyInArrow(
        compute_tile, f"key_a {key_type}, key_b {key_type}, distance double"
    )


def _inverse_distance_mean(neighbors: Column) -> Column:
    def weight(neighbor: Column) -> Column:
        is_exact_match = (neighbor["distance"] == 0).cast("double")
        return when(get(neighbors, 0)["distance"] == 0, is_exact_match).otherwise(
            1 / neighbor["distance"]
        )

    weighted_sum = aggregate(
        neighbors,
        lit(0.0),
        lambda acc, neighbor: acc + weight(neighbor) * neighbor["value"],
    )
    return try_divide(
        weighted_sum,
        aggregate(neighbors, lit(0.0), lambda acc, neighbor: acc + weight(neighbor)),
    )

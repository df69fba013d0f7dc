"""Tests that compare the kNN join with brute force on data with missing values, ties and skew from duplicates."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose

from fitframe.operators import neighbors, similarity
from fitframe.operators.distances import DistanceMetric
from fitframe.runtime.frames import create_small_dataframe
from tests.support import fetch


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.random((2400, 3)).round(1), rng.integers(4, size=2400)])
    x[rng.random(x.shape) < 0.05] = np.nan
    x[::3], x[1] = x[0], np.nan
    return x


def make_points_df(spark, x):
    rows = [
        (key, [None if np.isnan(value) else value for value in point])
        for key, point in enumerate(x)
    ]
    return create_small_dataframe(
        spark, rows, "key long, point array<double>"
    ).repartition(4)


def brute_force_distances(x, euclidean):
    abs_diffs = np.ma.masked_invalid(np.abs(x[:, None] - x))
    distances = (
        np.ma.sqrt(4 * (abs_diffs**2).mean(axis=2))
        if euclidean
        else abs_diffs.clip(max=1).mean(axis=2)
    )
    return np.where(np.eye(len(x), dtype=bool), np.inf, distances.filled(np.inf)).round(
        9
    )


@pytest.mark.parametrize("euclidean", [False, True])
def test_knn_join_is_exact_when_cells_are_split_across_tasks(
    spark, points, monkeypatch, euclidean
):
    monkeypatch.setattr(neighbors, "MAX_CELLS", 5)
    monkeypatch.setattr(neighbors, "CANDIDATES_PER_TASK", 150)
    monkeypatch.setattr(neighbors, "QUERIES_PER_TASK", 200)
    result = similarity.knn_self_join(
        make_points_df(spark, points),
        4,
        DistanceMetric(4 if euclidean else None, decimals=9),
    )
    result = fetch(result, "key", "neighbor_rank")
    distances = np.delete(brute_force_distances(points, euclidean), 1, axis=0)
    assert list(result.neighbor_key) == list(
        distances.argsort(axis=1, kind="stable")[:, :4].ravel()
    )
    assert_allclose(result.distance, np.sort(distances, axis=1)[:, :4].ravel())


def test_shuffle_size_grows_roughly_linearly_beyond_max_cells(spark, monkeypatch):
    for name, limit in {
        "MAX_CELLS": 2,
        "CANDIDATES_PER_TASK": 400,
        "QUERIES_PER_TASK": 400,
    }.items():
        monkeypatch.setattr(neighbors, name, limit)
    original_sliced = neighbors._sliced
    join_sides = []
    shuffle_counts = []
    monkeypatch.setattr(
        neighbors,
        "_sliced",
        lambda *args: join_sides.append(original_sliced(*args)) or join_sides[-1],
    )
    for n_rows in (2000, 8000):
        df = make_points_df(spark, np.random.default_rng(4).random((n_rows, 2)))
        neighbors.knn_join(df, df, 3, DistanceMetric(2))
        shuffle_counts.append(
            sum(join_sides.pop().count() for _ in range(len(join_sides)))
        )
    assert shuffle_counts[1] < 4.5 * shuffle_counts[0]


def test_slack_bounds_neighbor_approximation_error(spark, points):
    result = fetch(
        similarity.knn_self_join(make_points_df(spark, points), 4, slack=1.0),
        "key",
        "neighbor_rank",
    )
    exact_distances = np.sort(
        np.delete(brute_force_distances(points, False), 1, axis=0), axis=1
    )[:, :4].ravel()
    assert (
        (exact_distances - 1e-8 <= result.distance)
        & (result.distance <= 2 * exact_distances + 1e-8)
    ).all()


def test_knn_impute_weights_by_distance_and_falls_back_to_donor_mean(spark):
    donors = [(1, 0.0, 10.0), (2, 0.0, 20.0), (3, 4.0, 50.0), (4, 9.0, None)]
    query_rows = [
        (5, 0.0, None),
        (6, 3.0, float("nan")),
        (7, None, None),
        (8, 1.0, 7.0),
    ]
    df = create_small_dataframe(
        spark, donors + query_rows, "id long, x double, y double"
    )
    imputed = fetch(
        similarity.knn_impute(df, df.filter("id <= 4"), "id", ["x", "y"], ["y"], k=3),
        "id",
    )
    assert_allclose(
        imputed.y[[5, 6, 7, 8]], [15, (10 / 3 + 20 / 3 + 50) / (5 / 3), 80 / 3, 7]
    )


def test_knn_join_returns_no_neighbors_for_empty_candidates(spark, points):
    df = make_points_df(spark, points[:5])
    result = neighbors.knn_join(df, df.filter("key < 0"), 3, DistanceMetric())
    assert {len(row.neighbors) for row in result.collect()} == {0}


def test_pairwise_distances_rejects_input_over_row_limit(spark, points, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_PAIRED_ROWS", 10)
    with pytest.raises(ValueError, match="at most 10 rows"):
        similarity.compute_pairwise_distances(make_points_df(spark, points[:11]))

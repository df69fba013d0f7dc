"""Validate the clustering jobs against NumPy reference implementations and per-cluster statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from fitframe.plans import segmentation
from fitframe.plans.datasets import CARD_NUMERIC_COLUMNS, FLOWER_MEASUREMENT_COLUMNS
from fitframe.plans.segmentation import EMPLOYEE_FEATURES
from fitframe.sources.store import Store
from tests.support import (
    fit_yeo_johnson_power,
    fetch,
    load,
    compute_pca_scores,
    standardize,
    yeo_johnson,
)


def squared_distances(x, centroids):
    return (
        (x**2).sum(axis=1, keepdims=True)
        - 2 * x @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def find_min_wcss(x, k, starts=20):
    rng, min_wcss = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centroids = x[rng.integers(len(x), size=1)]
        while len(centroids) < k:
            sq_distances = squared_distances(x, centroids).min(axis=1).clip(0)
            centroids = np.vstack(
                [centroids, x[rng.choice(len(x), p=sq_distances / sq_distances.sum())]]
            )
        for _ in range(40):
            membership = np.eye(k)[squared_distances(x, centroids).argmin(axis=1)]
            centroids = membership.T @ x / membership.sum(axis=0).clip(1)[:, None]
        min_wcss = min(min_wcss, squared_distances(x, centroids).min(axis=1).sum())
    return min_wcss


def log_density(cluster_points, x):
    covariance = np.cov(cluster_points.T, bias=True) + 1e-6 * np.eye(x.shape[1])
    centered = x - cluster_points.mean(axis=0)
    sq_mahalanobis = (centered * np.linalg.solve(covariance, centered.T).T).sum(axis=1)
    return -(sq_mahalanobis + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2


def assert_numbered_by_size(result, x, k, tolerance=1e-8):
    sizes = np.bincount(result.cluster)
    assert len(sizes) == k and list(sizes) == sorted(sizes, reverse=True)
    assert_allclose(result[["pc1", "pc2"]], compute_pca_scores(x), atol=tolerance)


def assert_stable_mixture(result, x, gain):
    labels = result.cluster.to_numpy()
    log_joint = np.array(
        [
            np.log(np.mean(labels == c)) + log_density(x[labels == c], x)
            for c in np.unique(labels)
        ]
    )
    assert np.mean(log_joint.argmax(axis=0) == labels) >= 0.95
    assert np.logaddexp.reduce(log_joint).mean() >= log_density(x, x).mean() + gain


@pytest.mark.parametrize(
    ("job", "table", "key", "features", "k"),
    [
        (
            segmentation.card_kmeans_segments,
            "card_accounts",
            "cust_id",
            CARD_NUMERIC_COLUMNS,
            4,
        ),
        (
            segmentation.flower_kmeans_restarts,
            "flowers",
            "row_id",
            FLOWER_MEASUREMENT_COLUMNS,
            3,
        ),
        (
            segmentation.employee_kmeans_segments,
            "employee_surveys",
            "emp_id",
            EMPLOYEE_FEATURES,
            4,
        ),
    ],
)
def test_kmeans_converges_to_near_optimal_wcss(
    spark, data_dir, job, table, key, features, k
):
    rows = load(data_dir, table).dropna(
        subset=[key] if table == "card_accounts" else [key, *features]
    )
    rows = rows.drop_duplicates(key).sort_values(key)
    x = standardize(rows, rows, features)
    result = fetch(job(spark, data_dir), key)
    assert list(result.index) == list(rows[key])
    assert_numbered_by_size(result, x, k)
    distances = squared_distances(
        x, np.array([x[result.cluster == cluster].mean(axis=0) for cluster in range(k)])
    )
    assert np.mean(distances.argmin(axis=1) == result.cluster) >= 0.99
    assert distances[np.arange(len(x)), result.cluster].sum() <= 1.02 * find_min_wcss(
        x, k
    )


def test_elbow_curve_is_decreasing_and_near_optimal(spark, data_dir):
    cards = load(data_dir, "card_accounts")
    x = standardize(cards, cards, CARD_NUMERIC_COLUMNS)
    result = fetch(segmentation.elbow_curve(spark, data_dir), "k")
    assert (
        list(result.index) == list(range(1, 10)) and result.wcss.is_monotonic_decreasing
    )
    assert_allclose([result.wcss[1], np.exp(result.log_wcss[1])], x.size)
    assert all(wcss <= 1.1 * find_min_wcss(x, k) for k, wcss in result.wcss.items())


def test_bic_curve_starts_at_single_gaussian_baseline(spark, data_dir):
    cards = load(data_dir, "card_accounts").dropna()
    x = standardize(cards, cards, CARD_NUMERIC_COLUMNS)
    result = fetch(segmentation.bic_curve(spark, data_dir), "k")
    assert_allclose(result.log_likelihood[1], log_density(x, x).sum(), rtol=1e-8)
    assert (result.log_likelihood.iloc[1:] > result.log_likelihood[1]).all()
    assert_allclose(
        result.bic,
        -2 * result.log_likelihood + (91 * result.index - 1) * np.log(len(x)),
    )
    assert_allclose(result.gradient, np.gradient(result.bic))


def test_card_mixture_is_stable(spark, data_dir):
    cards = load(data_dir, "card_accounts").dropna().sort_values("cust_id")
    result = fetch(segmentation.card_mixture_segments(spark, data_dir), "cust_id")
    assert_numbered_by_size(result, standardize(cards, cards, CARD_NUMERIC_COLUMNS), 3)
    assert_stable_mixture(
        result, standardize(cards, cards, CARD_NUMERIC_COLUMNS), gain=4
    )


def test_passenger_mixture_is_stable(spark, data_dir):
    passengers = (
        load(data_dir, "passengers")
        .dropna(subset=["age", "fare"])
        .sort_values("passenger_id")
    )
    passengers["sex_code"] = np.unique(passengers.sex, return_inverse=True)[1]
    x = standardize(passengers, passengers, ["sex_code", "age", "fare"])
    result = fetch(
        segmentation.passenger_mixture_segments(spark, data_dir), "passenger_id"
    )
    assert list(result.sex_code) == list(passengers.sex_code)
    assert_numbered_by_size(result, x, 2)
    assert_stable_mixture(result, x, gain=0.5)


def test_power_mixture_is_stable_and_rerun_reuses_bic_sweep(spark, data_dir, tmp_path):
    cards = load(data_dir, "card_accounts").dropna().sort_values("cust_id")
    transformed = cards[CARD_NUMERIC_COLUMNS].apply(
        lambda column: yeo_johnson(column, fit_yeo_johnson_power(column))
    )
    x = standardize(transformed, transformed, CARD_NUMERIC_COLUMNS)
    result, rerun_result = (
        fetch(
            segmentation.card_power_mixture_submission(spark, data_dir, str(tmp_path)),
            "cust_id",
        )
        for _ in range(2)
    )
    assert_numbered_by_size(result, x, 7, tolerance=1e-3)
    assert_stable_mixture(result, x, gain=3)
    store = Store(spark, f"{tmp_path}/card_power_mixture_submission")
    assert result.equals(rerun_result) and len(store.versions("bic")) == 1
    assert list(fetch(store.read_export("bic"), "n_components").index) == list(
        range(2, 15)
    )
    assert (
        fetch(store.read_export("submission"), "id").Predicted.to_dict()
        == result.cluster.to_dict()
    )


def test_power_transform_fits_maximum_likelihood_power_per_column(spark, data_dir):
    cards = load(data_dir, "card_accounts").sort_values("cust_id")
    result = fetch(segmentation.power_transform(spark, data_dir), "feature", "cust_id")
    for column in CARD_NUMERIC_COLUMNS:
        values, (power,) = cards[column].dropna(), result.fitted_power[column].unique()
        assert abs(power - fit_yeo_johnson_power(values)) < 2e-4
        expected = yeo_johnson(values, power)
        assert_allclose(
            result.transformed[column],
            (expected - expected.mean()) / expected.std(),
            atol=1e-8,
        )


def test_elbow_curve_assigns_centroids_to_rare_outliers(spark, small, tmp_path):
    cards = pd.concat([load(small, "card_accounts")] * 20, ignore_index=True)
    cards["cust_id"] = cards.index.astype(str)
    for i, column in enumerate(
        ["balance", "cash_advance", "credit_limit", "payments", "minimum_payments"]
    ):
        cards.loc[1000 * i, column] = 1e8
    cards.to_parquet(tmp_path / "card_accounts.parquet")
    x = standardize(cards, cards, CARD_NUMERIC_COLUMNS)
    result = fetch(segmentation.elbow_curve(spark, str(tmp_path)), "k")
    assert all(
        result.wcss[k] <= 1.2 * find_min_wcss(x, k, starts=3) for k in result.index
    )


def test_flower_kmeans_handles_single_outlier_in_large_table(spark, small, tmp_path):
    flowers = pd.concat([load(small, "flowers").dropna()] * 20, ignore_index=True)
    flowers["row_id"] = flowers.index
    flowers.loc[77, FLOWER_MEASUREMENT_COLUMNS[:2]] = 1e6
    flowers.to_parquet(tmp_path / "flowers.parquet")
    x = standardize(flowers, flowers, FLOWER_MEASUREMENT_COLUMNS)
    labels = fetch(
        segmentation.flower_kmeans_restarts(spark, str(tmp_path)), "row_id"
    ).cluster
    wcss = sum(
        x[labels == cluster].var(axis=0).sum() * (labels == cluster).sum()
        for cluster in range(3)
    )
    assert wcss <= 1.02 * find_min_wcss(x, 3, starts=5)

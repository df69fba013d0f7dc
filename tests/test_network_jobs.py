"""Tests that trained networks meet quality thresholds and stored networks match a reference forward pass."""

from __future__ import annotations

import inspect
from itertools import product

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from fitframe.plans import digits, neural
from fitframe.plans.budget import FULL_BUDGET, QUICK_BUDGET
from fitframe.sources.store import Store
from tests.support import fetch, load, compute_pca_scores, r_squared


def tensors(data_dir, network):
    rows = load(data_dir, "network_weights").itertuples(index=False)
    return {
        name.split(".")[1]: values.reshape(dims)
        for name, dims, values in rows
        if name.startswith(network)
    }


def load_valid_images(data_dir):
    images = (
        load(data_dir, "digit_images").dropna(subset="pixels").sort_values("image_id")
    )
    return images[
        images.pixels.map(
            lambda pixels: len(pixels) == 784
            and ((pixels >= 0) & (pixels <= 255)).all()
        )
    ]


def split_by_optimizer(result):
    return (
        [rows for _, rows in result.groupby("optimizer")]
        if "optimizer" in result
        else [result]
    )


@pytest.mark.parametrize(
    ("job", "networks"),
    [(neural.mlp_classifier_basic, 1), (neural.mlp_classifier_optimizers, 3)],
)
def test_mlp_classifiers_meet_accuracy_threshold(spark, small, tmp_path, job, networks):
    results = split_by_optimizer(fetch(job(spark, small, str(tmp_path), QUICK_BUDGET)))
    valid_rows = load(small, "flowers").dropna(subset=["species", *neural.PETALS])
    assert len(results) == networks
    for result in results:
        assert (
            sorted(result.row_id) == sorted(valid_rows.row_id)
            and (result.species == result.prediction).mean() >= 0.9
        )
    for losses in split_by_optimizer(
        fetch(
            Store(spark, f"{tmp_path}/{job.__name__}").read("losses").orderBy("epoch")
        )
    ):
        assert losses.loss.iloc[-1] < losses.loss.iloc[0]


def test_mlp_jobs_default_to_full_training_budget(spark, small, tmp_path):
    other_jobs = [
        neural.mlp_classifier_optimizers,
        neural.mlp_regressor_basic,
        neural.mlp_regressor_optimizers,
    ]
    assert {
        inspect.signature(job).parameters["budget"].default for job in other_jobs
    } == {FULL_BUDGET}
    result = fetch(neural.mlp_classifier_basic(spark, small, str(tmp_path)))
    store = Store(spark, f"{tmp_path}/mlp_classifier_basic")
    assert (
        store.read("losses").count() == 1000
        and store.load("networks")["settings"][0].rate == 0.1
    )
    assert (result.species == result.prediction).mean() >= 0.9


def test_convnet_matches_per_image_forward_pass(spark, data_dir, tmp_path):
    w = tensors(data_dir, "convnet")

    def relu_layer_norm(x, layer):
        x = x.clip(0)
        return w["gamma"][layer] * (x - x.mean()) / (x.std() or 1) + w["beta"][layer]

    def forward(x):
        for layer, kernel in enumerate([w["conv1_w"], w["conv2_w"]]):
            size = len(x) - len(kernel) + 1
            x = sum(
                x[r : r + size, c : c + size] @ kernel[r, c]
                for r, c in product(range(len(kernel)), repeat=2)
            )
            x = (
                relu_layer_norm(x + w[f"conv{layer + 1}_b"], layer)
                .reshape(size // 2, 2, size // 2, 2, -1)
                .max(axis=(1, 3))
            )
        logits = (
            w["dense2_w"]
            @ relu_layer_norm(w["dense1_w"] @ x.ravel() + w["dense1_b"], 2)
            + w["dense2_b"]
        )
        return logits.argmax(), 1 / np.exp(logits - logits.max()).sum()

    images = load_valid_images(data_dir)
    result = fetch(
        digits.digit_convnet_score(spark, data_dir, str(tmp_path)), "image_id"
    )
    expected = [
        forward(pixels.astype(float).reshape(28, 28, 1) / 255)
        for pixels in images.pixels
    ]
    assert_allclose(result[["prediction", "probability"]], expected, atol=1e-10)
    n_quarantined = (
        Store(spark, f"{tmp_path}/digit_convnet_score").read("quarantine").count()
    )
    assert n_quarantined + len(result) == len(load(data_dir, "digit_images"))


def test_pca_projection_matches_svd_reference(spark, data_dir):
    result = fetch(digits.pca_projection(spark, data_dir), "image_id")
    pixels = np.stack(load_valid_images(data_dir).pixels).astype(float)
    assert_allclose(result[["pc1", "pc2"]], compute_pca_scores(pixels / 255), atol=1e-9)


def test_regression_curve_fits_flower_data(spark, small):
    curve = fetch(neural.mlp_regression_curve(spark, small, budget=QUICK_BUDGET), "i")
    flowers = load(small, "flowers").dropna()
    assert_allclose(np.diff(curve.petal_width), 0.01)
    assert (
        r_squared(
            flowers.petal_length,
            np.interp(flowers.petal_width, curve.petal_width, curve.prediction),
        )
        >= 0.8
    )

"""Tests for the side outputs of the data preparation jobs: valid rows, quarantined rows and reports."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose

from fitframe.catalog import get_jobs
from fitframe.sources.store import Store
from tests.support import fetch, load


@pytest.fixture
def run(spark, messy, tmp_path):
    def run_job(name, subdir=None):
        return fetch(get_jobs()[name](spark, messy, str(tmp_path))), Store(
            spark, f"{tmp_path}/{subdir or name}"
        )

    return run_job


def test_complete_and_incomplete_row_counts_sum_to_input_count(run, messy):
    result, store = run("null_rows")
    assert store.read("complete").count() + len(result) == len(
        load(messy, "employee_surveys")
    )


def test_duplicate_keys_are_reported(run):
    result, store = run("row_key")
    assert store.read("key_report").first() == (
        len(result),
        (result.n_copies > 1).sum(),
    )


def test_stored_tensors_match_normalized_images(run, messy):
    result, store = run("digit_tensor_prep")
    tensors = fetch(store.read("tensors"), "image_id")
    images = load(messy, "digit_images").set_index("image_id").loc[tensors.index]
    assert_allclose(np.stack(tensors.tensor), np.stack(images.pixels) / 255, rtol=1e-6)
    assert_allclose(np.stack(tensors.one_hot), np.eye(10)[images.digit.astype(int)])
    assert len(tensors) + store.read("quarantine").count() == len(result)


def test_stored_neighbors_match_pairwise_gower_distances(run):
    pairs, store = run("loan_gower_sample")
    neighbors = fetch(store.read("neighbors"), "id", "neighbor_rank")
    expected = (
        pairs[pairs.id_a == pairs.id_a.min()]
        .dropna()
        .sort_values(["distance", "id_b"])
        .head(500)
    )
    assert list(neighbors.neighbor_id[pairs.id_a.min()]) == list(expected.id_b)


def test_features_are_recomputed_when_input_changes(spark, tiny, tmp_path):
    applications = load(tiny, "loan_applications")
    counts = []
    for rows in (applications, applications.head(100)):
        rows.to_parquet(tmp_path / "loan_applications.parquet")
        counts.append(
            fetch(
                get_jobs()["loan_prepare_features"](
                    spark, str(tmp_path), f"{tmp_path}/output"
                )
            ).id.nunique()
        )
    assert counts == [len(applications), 100]

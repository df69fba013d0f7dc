"""Tests for the tree jobs: split rules against a brute-force reference, holdout metrics, artifacts and restarts."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from fitframe.plans import loan_models
from fitframe.plans.budget import Budget
from fitframe.plans.datasets import MACHINE_FEATURES
from fitframe.sources.store import Store
from tests.support import auc, fetch, load

MINIMAL_BUDGET = Budget(
    trials=2, forest_trees=3, forest_depth=3, boosted_trees=2, boosted_depth=2
)


def read_complete_readings(data_dir):
    readings = load(data_dir, "machine_readings").drop_duplicates()
    return readings.dropna(subset=MACHINE_FEATURES).query("failed in (0, 1)")


def build_reference_tree(x, gain_fn, depth, node=1, rows=None):
    """Yield ``(node, feature, threshold, rows)`` for each node, using exhaustive split search."""
    rows = np.arange(len(x)) if rows is None else rows
    best_gain, best_split = 0.0, (None, np.nan)
    for feature in range(x.shape[1]) if depth else ():
        values = np.unique(x[rows, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            left = x[rows, feature] <= threshold
            if (gain := gain_fn(rows, rows[left], rows[~left])) > best_gain:
                best_gain = gain
                best_split = (MACHINE_FEATURES[feature], threshold)
                children = (rows[left], rows[~left])
    yield node, *best_split, rows
    for child, child_rows in enumerate(children if best_gain else (), start=2 * node):
        yield from build_reference_tree(x, gain_fn, depth - 1, child, child_rows)


def assert_same_rules(result, nodes):
    assert list(result.index) == [node for node, *_ in nodes]
    assert list(result.feature) == [feature for _, feature, _, _ in nodes]
    assert_allclose(
        result[["threshold", "n_readings"]],
        [(threshold, len(rows)) for _, _, threshold, rows in nodes],
    )


@pytest.fixture(scope="module")
def studies(tmp_path_factory):
    """Return the output directory shared by the studies and their leaderboard."""
    return str(tmp_path_factory.mktemp("studies"))


def test_loan_models_meet_min_validation_auc_and_are_reused_by_blend(
    spark, small, tmp_path
):
    store = Store(spark, f"{tmp_path}/loans")
    probabilities_by_model = {}
    for name in loan_models.MODEL_FAMILIES:
        result = fetch(
            getattr(loan_models, f"loan_{name}_submission")(
                spark, small, str(tmp_path)
            ),
            "id",
        )
        val, probabilities_by_model[name] = (
            result[result.split == "val"],
            result.probability,
        )
        assert (
            auc(val.loan_status, val.probability) >= 0.78
            and result.probability.between(0, 1).all()
        )
        exported = fetch(store.child(name).read_export(f"submission_{name}"), "id")
        assert (
            exported.loan_status.to_dict()
            == result.probability[result.split == "test"].to_dict()
        )
        trials = fetch(store.child(name).read("trials"), "trial")
        assert list(trials.index[trials.is_best]) == [
            trials.mean_score.idxmax()
        ] and set(trials.scores.map(len)) == {5}

    blend = fetch(loan_models.loan_blend_submission(spark, small, str(tmp_path)), "id")
    for name in loan_models.BLENDED_FAMILIES:
        assert (
            list(blend[f"p_{name}"]) == list(probabilities_by_model[name])
            and len(store.child(name).versions("model")) == 1
        )
    assert_allclose(
        blend.probability, (blend.p_boost + blend.p_dart + blend.p_symmetric) / 3
    )
    assert fetch(store.child("blend").read("auc"), "split").auc["val"] >= 0.78


def test_loan_blend_is_identical_for_csv_and_parquet_input(spark, messy, tmp_path):
    applications = pq.read_table(f"{messy}/loan_applications.parquet").to_pandas(
        integer_object_nulls=True
    )
    # CSV does not distinguish empty strings from nulls.
    applications = applications.assign(intent=applications.intent.replace({"": None}))
    has_label = applications.loan_status.notna()
    csv_dir = tmp_path / "files"
    csv_dir.mkdir()
    applications.to_parquet(tmp_path / "loan_applications.parquet")
    applications[has_label].to_csv(csv_dir / "train.csv", index=False)
    applications[~has_label].drop(columns="loan_status").to_csv(
        csv_dir / "test.csv", index=False
    )
    parquet_result, csv_result = (
        fetch(
            loan_models.loan_blend_submission(spark, str(path), budget=MINIMAL_BUDGET),
            "id",
        )
        for path in (tmp_path, csv_dir)
    )
    assert (
        parquet_result.equals(csv_result)
        and parquet_result.probability.between(0, 1).all()
    )

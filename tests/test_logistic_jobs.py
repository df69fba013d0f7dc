"""Tests that compare logistic regression jobs with an independent first-order optimizer and check holdout metrics."""

from __future__ import annotations

import numpy as np
from numpy.testing import assert_allclose

from fitframe.plans import logistic_studies, passengers
from fitframe.plans.logistic_studies import (
    MACHINE_CATEGORICAL_COLUMNS,
    PHONE_CATEGORICAL_COLUMNS,
    PRICE_CLASSES,
)
from fitframe.sources.store import Store
from tests.support import auc, fetch, split_holdout, load, standardize


def probabilities(x, params):
    logits = x @ params[:-1] + params[-1]
    logits = (
        np.column_stack([np.zeros(len(x)), logits]) if logits.shape[1] == 1 else logits
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_reference_logistic(x, labels, penalty="l2", row_weights=1.0):
    """Minimize the weighted sum of log losses plus the penalty using accelerated proximal gradient descent."""
    one_hot = np.eye(int(max(labels)) + 1)[np.asarray(labels, int)]
    n_outputs = 1 if one_hot.shape[1] == 2 else one_hot.shape[1]
    design = np.column_stack([x, np.ones(len(x))])
    step = 2 / (np.max(row_weights) * np.linalg.norm(design, 2) ** 2)
    penalty_mask = np.r_[np.ones(x.shape[1]), 0][:, None]
    params = lookahead = np.zeros((design.shape[1], n_outputs))
    momentum_steps = 0
    for _ in range(50_000):
        updated = (
            lookahead
            - step
            * (design.T * row_weights)
            @ (probabilities(x, lookahead) - one_hot)[:, -n_outputs:]
        )
        soft_thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step * penalty_mask, 0
        )
        updated = (
            soft_thresholded if penalty == "l1" else updated / (1 + step * penalty_mask)
        )
        if np.abs(updated - lookahead).max() < 1e-12:
            break
        momentum_steps = (
            0
            if np.vdot(lookahead - updated, updated - params) > 0
            else momentum_steps + 1
        )
        params, lookahead = updated, updated + momentum_steps / (momentum_steps + 3) * (
            updated - params
        )
    return updated


def indicators(train, rows, columns):
    return (
        np.column_stack(
            [
                rows[name] == value
                for name in columns
                for value in train[name].dropna().unique()
            ]
        )
        * 1.0
    )


def test_phone_study_matches_reference_optimizer(spark, data_dir, tmp_path):
    phones = (
        load(data_dir, "phone_specs").query("0 <= price_range <= 3").sort_values("id")
    )
    train, test = split_holdout(phones, "id", 42, "0.5")
    numeric_columns = phones.columns.difference(
        ["id", "price_range", *PHONE_CATEGORICAL_COLUMNS]
    )
    x_train, x = (
        np.hstack(
            [
                standardize(train, rows, numeric_columns, fill_first=False),
                indicators(train, rows, PHONE_CATEGORICAL_COLUMNS),
            ]
        )
        for rows in (train, phones)
    )
    expected = probabilities(x, fit_reference_logistic(x_train, train.price_range))
    result = fetch(
        logistic_studies.phone_price_study(spark, data_dir, str(tmp_path)), "id"
    )
    assert set(result.index[result.split == "test"]) == set(test.id)
    assert list(result.prediction) == list(expected.argmax(axis=1))
    assert_allclose(result.probability, expected.max(axis=1), atol=1e-7)
    store = Store(spark, f"{tmp_path}/phone_price_study")
    assert set(fetch(store.read("test_report")).class_name) == {
        *PRICE_CLASSES,
        "macro",
        "weighted",
    }
    assert (
        fetch(store.read("fold_scores"), "metric").mean_score[
            ["accuracy", "micro_f1", "macro_auc"]
        ]
        > 0.6
    ).all()


def test_l1_phone_model_matches_reference_optimizer(spark, data_dir, tmp_path):
    phones = load(data_dir, "phone_specs").sort_values("id")
    has_label = phones.price_range.between(0, 3)
    features = phones.columns.difference(["id", "price_range"])
    x_train, x = (
        standardize(phones[has_label], phones[mask], features, fill_first=False)
        for mask in (has_label, ~has_label)
    )
    expected = probabilities(
        x, fit_reference_logistic(x_train, phones.price_range[has_label], "l1")
    )
    result = fetch(
        logistic_studies.phone_price_l1_submission(spark, data_dir, str(tmp_path)), "id"
    )
    assert list(result.pred_target) == list(expected.argmax(axis=1))
    assert_allclose(result.probability, expected.max(axis=1), atol=1e-6)
    exported = Store(spark, f"{tmp_path}/phone_price_l1_submission").read_export(
        "submission"
    )
    assert fetch(exported, "id").equals(result[["pred_target"]])


def test_categorical_model_matches_reference_optimizer(spark, data_dir):
    readings = (
        load(data_dir, "machine_readings")
        .drop_duplicates()
        .query("failed in (0, 1)")
        .sort_values("reading_id")
    )
    train, _ = split_holdout(readings, "reading_id", 0, "0.5")
    params = fit_reference_logistic(
        indicators(train, train, MACHINE_CATEGORICAL_COLUMNS), train.failed
    )
    result = fetch(
        logistic_studies.machine_code_logistic(spark, data_dir), "reading_id"
    )
    expected = probabilities(
        indicators(train, readings, MACHINE_CATEGORICAL_COLUMNS), params
    )[:, 1]
    assert_allclose(result.probability, expected, atol=1e-7)
    assert list(result.prediction) == list(expected > 0.5)


def test_grid_search_losses_match_reference_optimizer(spark, data_dir):
    passenger_data = (
        load(data_dir, "passengers")
        .dropna(subset=["age", "fare"])
        .query("survived in (0, 1)")
    )
    passenger_data = passenger_data.assign(male=passenger_data.sex == "male").astype(
        {"survived": int}
    )
    train, val = split_holdout(passenger_data, "passenger_id", 42, "0.25")
    x, x_val = (
        standardize(train, rows, ["pclass", "male", "age", "sibsp", "parch", "fare"])
        for rows in (train, val)
    )
    balanced_weights = (len(train) / (2 * np.bincount(train.survived)))[train.survived]
    result = fetch(passengers.holdout_grid_search(spark, data_dir))
    assert len(result) == 36 and list(result.is_best) == list(
        result.val_loss == result.val_loss.min()
    )
    for row in result.itertuples():
        row_weights = row.c * (
            balanced_weights if row.class_weight == "balanced" else 1
        )
        params = fit_reference_logistic(x, train.survived, row.penalty, row_weights)
        for loss, features, labels in [
            (row.train_loss, x, train.survived),
            (row.val_loss, x_val, val.survived),
        ]:
            true_class_probs = probabilities(features, params)[
                np.arange(len(labels)), labels
            ]
            assert_allclose(loss, -np.log(true_class_probs).mean(), rtol=1e-7)


def test_survival_model_meets_auc_threshold_and_exports_submission(
    spark, small, tmp_path
):
    result = fetch(
        passengers.passenger_survival_submission(spark, small, str(tmp_path)),
        "passenger_id",
    )
    test = result[result.split == "test"]
    store = Store(spark, f"{tmp_path}/passengers")
    assert auc(test.survived, test.probability) >= 0.75
    exported = fetch(store.read_export("submission"), "PassengerId")
    assert (
        exported.Survived.to_dict()
        == result.prediction[result.split == "submit"].to_dict()
    )
    candidates = fetch(store.read("grid")).query("penalty == 'l2'")
    assert candidates.val_loss[candidates.is_best].item() == candidates.val_loss.min()


def test_survival_model_has_no_test_set_leakage(spark, messy, tmp_path):
    before = fetch(
        passengers.passenger_survival_submission(spark, messy), "passenger_id"
    )
    passenger_data = load(messy, "passengers").astype({"survived": "Int32"})
    passenger_data.loc[
        passenger_data.passenger_id.isin(before.index[before.split == "test"]),
        ["age", "fare"],
    ] = 500.0
    passenger_data.to_parquet(tmp_path / "passengers.parquet")
    after = fetch(
        passengers.passenger_survival_submission(spark, str(tmp_path)), "passenger_id"
    )
    assert before.probability.notna().all()
    assert_allclose(
        after.probability[after.split != "test"],
        before.probability[before.split != "test"],
        atol=1e-9,
    )


def test_flower_study_meets_accuracy_threshold(spark, data_dir, tmp_path):
    result = fetch(
        logistic_studies.flower_species_study(spark, data_dir, str(tmp_path)), "row_id"
    )
    store = Store(spark, f"{tmp_path}/flower_species_study")
    is_correct = result.species == result.prediction
    assert len(result) == len(load(data_dir, "flowers").dropna())
    assert is_correct.groupby(result.split).mean().min() >= 0.9
    assert (
        store.read("misclassified_count").first().n_wrong
        == (~is_correct[result.split == "val"]).sum()
    )
    assert len(fetch(store.read("grid"), "c", "class_weight", "side")) == 16
    assert (
        fetch(store.read("confusion_matrix")).n_rows.sum()
        == (result.split != "train").sum()
    )

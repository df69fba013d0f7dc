"""Tests that compare linear regression jobs with in-memory reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from fitframe.models.linear import CollinearityError
from fitframe.plans import regression
from fitframe.plans.datasets import (
    CARD_NUMERIC_COLUMNS,
    EMPLOYEE_NUMERIC_COLUMNS,
    LOAN_NUMERIC_COLUMNS,
)
from fitframe.plans.regression import AMOUNT_FEATURES, PAYMENT_FEATURES
from fitframe.sources.store import Store
from tests.support import (
    fetch,
    load,
    r_squared,
    predict_ridge,
    shuffle_by_hash,
    standardize,
)


def split_train_test_by_key(df, key):
    sorted_df = df.sort_values(key)
    return sorted_df.iloc[: 4 * len(df) // 5], sorted_df.iloc[4 * len(df) // 5 :]


def prepare_payment_data(data_dir):
    cards = load(data_dir, "card_accounts").dropna()
    return (
        cards,
        standardize(cards, cards, PAYMENT_FEATURES),
        standardize(cards, cards, ["payments"])[:, 0],
    )


def prepare_amount_data(data_dir):
    train, test = split_train_test_by_key(
        load(data_dir, "loan_applications").dropna(subset=LOAN_NUMERIC_COLUMNS), "id"
    )
    scaled = [
        standardize(train, rows, [*AMOUNT_FEATURES, "amount"]) for rows in (train, test)
    ]
    return [(values[:, :-1], values[:, -1]) for values in scaled]


def descend(x, y):
    weights = np.zeros(x.shape[1])
    cost = np.mean(y**2) / 2
    steps = 0
    while True:
        weights = weights - 0.001 * x.T @ (x @ weights - y) / len(y)
        steps = steps + 1
        previous_cost = cost
        cost = np.mean((x @ weights - y) ** 2) / 2
        if abs(previous_cost - cost) < 1e-8:
            return weights, steps, cost


def fit_reference_lasso(x, y):
    gram = x.T @ x / len(y)
    xty = x.T @ y / len(y)
    weights = np.zeros(x.shape[1])
    for _ in range(20_000):
        updated = weights - 0.1 * (gram @ weights - xty)
        weights = np.sign(updated) * np.maximum(np.abs(updated) - 0.1 * 0.01, 0)
    return weights


def ridge(x, y, reg_param):
    return np.linalg.solve(
        x.T @ x / len(y) + 2 * reg_param * np.eye(x.shape[1]), x.T @ y / len(y)
    )


def test_study_scores_four_models_on_holdout_set(spark, data_dir):
    (x, y), (x_test, y_test) = prepare_amount_data(data_dir)
    result = fetch(regression.linear_regression_study(spark, data_dir), "model")
    weights_by_model = {
        "ols": ridge(x, y, 0),
        "ridge": ridge(x, y, 0.01),
        "lasso": fit_reference_lasso(x, y),
    }
    max_vif = np.diag(np.linalg.inv(np.corrcoef(x.T))).max()
    for name, weights in (weights_by_model | {"descent": descend(x, y)[0]}).items():
        errors = x_test @ weights - y_test
        scores = [
            np.mean(errors**2),
            np.mean(np.abs(errors)),
            r_squared(y_test, x_test @ weights),
        ]
        assert_allclose(
            result.loc[name], [len(y), len(y_test), max_vif, *scores], rtol=1e-8
        )


def test_study_raises_on_collinear_feature(spark, tiny, tmp_path):
    applications = load(tiny, "loan_applications")
    applications.assign(history_years=2 * applications.age).to_parquet(
        tmp_path / "loan_applications.parquet"
    )
    with pytest.raises(CollinearityError, match="age"):
        regression.linear_regression_study(spark, str(tmp_path))


def test_gradient_descent_matches_reference(spark, data_dir):
    weights, steps, cost = descend(*prepare_amount_data(data_dir)[0])
    result = fetch(
        regression.gradient_descent_regression(spark, data_dir), "feature"
    ).loc[AMOUNT_FEATURES]
    assert set(result.n_steps) == {steps}
    assert_allclose(result.weight, weights, rtol=1e-8)
    assert_allclose(result.final_cost, cost, rtol=1e-9)


def test_scaled_and_raw_coefficients_match_reference_and_rerun_is_idempotent(
    spark, data_dir, tmp_path
):
    cards, x, y = prepare_payment_data(data_dir)
    result, rerun_result = (
        fetch(
            regression.least_squares_coefficients(spark, data_dir, str(tmp_path)),
            "model",
            "term",
        )
        for _ in range(2)
    )
    for name, reg_param in {"ols": 0.0, "ridge": 0.01}.items():
        terms = result.loc[name]
        weights = ridge(x, y, reg_param)
        assert_allclose(
            terms.weight[[*PAYMENT_FEATURES, "intercept"]], [*weights, 0], atol=1e-10
        )
        raw_predictions = (
            cards[PAYMENT_FEATURES] @ terms.raw_weight[PAYMENT_FEATURES]
            + terms.raw_weight["intercept"]
        )
        assert_allclose(
            raw_predictions,
            x @ weights * cards.payments.std(ddof=0) + cards.payments.mean(),
            atol=1e-6,
        )
    assert result.equals(rerun_result)
    assert (
        len(Store(spark, f"{tmp_path}/least_squares_coefficients").versions("models"))
        == 1
    )


def test_lasso_has_exact_zeros(spark, data_dir):
    weights = fit_reference_lasso(*prepare_payment_data(data_dir)[1:])
    result = fetch(regression.lasso_coefficients(spark, data_dir), "feature").loc[
        PAYMENT_FEATURES
    ]
    assert_allclose(result.weight, weights, rtol=1e-7)
    assert list(result.selected) == list(weights != 0) and not result.selected.all()


def test_vif_matches_per_feature_regressions(spark, data_dir):
    cards = prepare_payment_data(data_dir)[0]
    x = standardize(cards, cards, CARD_NUMERIC_COLUMNS)
    with pytest.warns(UserWarning, match="purchases"):
        result = fetch(regression.variance_inflation(spark, data_dir), "feature")
    for i, name in enumerate(CARD_NUMERIC_COLUMNS):
        other_features = np.delete(x, i, axis=1)
        residual_variance = np.mean(
            (x[:, i] - other_features @ np.linalg.lstsq(other_features, x[:, i])[0])
            ** 2
        )
        assert (result.collinear[name], result.too_high[name]) == (
            residual_variance < 1e-9,
            residual_variance <= 0.2,
        )
        assert_allclose(
            result.vif[name],
            np.nan if residual_variance < 1e-9 else 1 / residual_variance,
            rtol=1e-8,
        )


def test_principal_components_regression_handles_exact_collinearity(spark, data_dir):
    train, test = split_train_test_by_key(prepare_payment_data(data_dir)[0], "cust_id")
    features = [name for name in CARD_NUMERIC_COLUMNS if name != "payments"]
    x = standardize(train, train, features)
    x_test = standardize(train, test, features)
    mean = train.payments.mean()
    with pytest.warns(UserWarning):
        result = fetch(
            regression.principal_components_regression(spark, data_dir), "cust_id"
        )
    assert list(result.index) == list(test.cust_id) and set(result.n_dropped) == {1}
    for column, n_components in {"prediction": 10, "prediction_3": 3}.items():
        components = np.linalg.svd(x, full_matrices=False)[2][:n_components].T
        expected = (
            x_test
            @ components
            @ np.linalg.lstsq(x @ components, train.payments - mean)[0]
            + mean
        )
        assert_allclose(result[column], expected, atol=1e-6)


def test_cross_validation_refits_scaler_per_fold(spark, data_dir):
    employees = load(data_dir, "employee_surveys").dropna().drop_duplicates()
    employees = shuffle_by_hash(employees.astype({"emp_id": int}), "emp_id", "fold")
    result = fetch(regression.ridge_cross_validation(spark, data_dir), "metric", "fold")
    for fold, index in enumerate(np.array_split(employees.index, 10)):
        y_true = employees.satisfaction_level[index]
        y_pred = predict_ridge(
            employees.drop(index),
            employees.loc[index],
            EMPLOYEE_NUMERIC_COLUMNS,
            y_true.name,
            0.01,
        )
        assert result.n_rows["r2", fold] == len(index)
        assert_allclose(result.score["r2", fold], r_squared(y_true, y_pred), atol=1e-10)
        assert_allclose(
            result.score["neg_rmse", fold], -np.sqrt(np.mean((y_true - y_pred) ** 2))
        )
    assert_allclose(result.mean_score["r2"], result.score["r2"].mean())
    assert_allclose(result.std_score["neg_rmse"], result.score["neg_rmse"].std(ddof=0))


def test_penalized_gradient_descent_approximates_exact_solutions(spark, data_dir):
    (x, y), _ = prepare_amount_data(data_dir)
    result = fetch(
        regression.penalized_descent_regression(spark, data_dir), "penalty", "feature"
    )
    for penalty, weights in {
        "ridge": ridge(x, y, 0.01),
        "lasso": fit_reference_lasso(x, y),
    }.items():
        assert_allclose(
            result.exact_weight[penalty][AMOUNT_FEATURES], weights, atol=1e-9
        )
        assert_allclose(result.weight[penalty][AMOUNT_FEATURES], weights, atol=0.03)

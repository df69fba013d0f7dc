"""Linear regression studies. Each computes moments in a single scan and fits all its models from them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitframe.catalog import job
from fitframe.functions.columns import all_finite, assemble_features
from fitframe.models.linear import (
    PENALTIES,
    VIF_LIMIT,
    Regression,
    check_inflation,
    variance_inflation_factors,
)
from fitframe.models.moments import Moments, column_moments, moments_by_part
from fitframe.operators.metrics import regression_scores, summarize_folds
from fitframe.operators.splits import ordered_split, with_consecutive_folds
from fitframe.plans.datasets import (
    CARD_NUMERIC_COLUMNS,
    EMPLOYEE_NUMERIC_COLUMNS,
    FOLD_SEED,
    LOAN_NUMERIC_COLUMNS,
    load_complete_cards,
    load_complete_employees,
    loans,
)
from fitframe.runtime.frames import checkpoint, create_small_dataframe
from fitframe.sources.store import Store, fingerprint, compute_input_fingerprint

TRAIN_FRACTION = 0.8
REG_STRENGTH = 0.01
AMOUNT_FEATURES = [name for name in LOAN_NUMERIC_COLUMNS if name != "amount"]
# ``purchases`` is the sum of two other columns, so exclude it to avoid perfect collinearity in OLS.
PAYMENT_FEATURES = [
    name for name in CARD_NUMERIC_COLUMNS if name not in ("payments", "purchases")
]


@job
def linear_regression_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict loan amounts with OLS, ridge, lasso and gradient descent, and compare their test errors.

    Fails before fitting if a feature's variance inflation factor (VIF) is too high. Errors are in standardized units.
    Stores every model with its scaling parameters.
    """
    store = Store.for_job(spark, "linear_regression_study", data_dir, output_dir)
    applications, regression = _prepare_amount_regression(spark, data_dir)
    max_vif = regression.check_collinearity(stop=True)
    models = {
        "ols": regression.least_squares(),
        "ridge": regression.ridge(REG_STRENGTH),
        "lasso": regression.lasso(REG_STRENGTH),
        "descent": regression.descent()[0],
    }
    store.save("models", models)
    prediction_columns = [
        model.prediction().alias(name) for name, model in models.items()
    ]
    test_df = applications.filter("split = 'test'").select(
        "amount", *prediction_columns
    )
    scores = regression_scores(
        test_df.unpivot("amount", list(models), "model", "value"),
        "amount",
        "value",
        ["model"],
    )
    target_std = models["ols"].target_deviation
    return scores.select(
        "model",
        lit(regression.moments.n_rows).cast("long").alias("n_train"),
        col("n_rows").alias("n_test"),
        lit(max_vif).alias("max_vif"),
        (col("mse") / target_std**2).alias("mse"),
        (col("mae") / target_std).alias("mae"),
        "r2",
    )


@job
def gradient_descent_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a loan amount regression with full-batch gradient descent and return the weights at convergence."""
    _, regression = _prepare_amount_regression(spark, data_dir)
    model, n_steps, cost = regression.descent()
    rows = [
        (name, weight, n_steps, cost)
        for name, weight in zip(model.features, model.weights)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, weight double, n_steps int, final_cost double"
    )


@job
def penalized_descent_regression(
    spark: SparkSession, data_dir: str, strength: float = REG_STRENGTH
) -> DataFrame:
    """Fit ridge and lasso regressions of loan amounts by (sub)gradient descent and compare with the exact solutions."""
    _, regression = _prepare_amount_regression(spark, data_dir)
    rows = []
    for penalty, exact_model in {
        "ridge": regression.ridge(strength),
        "lasso": regression.lasso(strength),
    }.items():
        model, n_steps, _ = regression.descent(penalty=penalty, strength=strength)
        rows += [
            (penalty, *term, n_steps)
            for term in zip(model.features, model.weights, exact_model.weights)
        ]
    return create_small_dataframe(
        spark,
        rows,
        "penalty string, feature string, weight double, exact_weight double, n_steps int",
    )


@job
def least_squares_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the OLS and ridge coefficients for card payments, in standardized and original units.

    Stores both models; a rerun on unchanged input loads them.
    """
    store = Store.for_job(spark, "least_squares_coefficients", data_dir, output_dir)
    cache_key = fingerprint(
        compute_input_fingerprint(spark, data_dir, "card_accounts"), REG_STRENGTH
    )

    def fit_models() -> dict:
        regression = Regression.from_rows(
            load_complete_cards(spark, data_dir), PAYMENT_FEATURES, "payments"
        )
        return {
            "ols": regression.least_squares(),
            "ridge": regression.ridge(REG_STRENGTH),
        }

    rows = []
    for name, model in store.load_or_fit("models", cache_key, fit_models).items():
        rows += [
            (name, *term)
            for term in zip(model.features, model.weights, model.raw_weights)
        ]
        rows.append((name, "intercept", 0.0, model.raw_intercept))
    return create_small_dataframe(
        spark, rows, "model string, term string, weight double, raw_weight double"
    )


@job
def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run lasso feature selection for card payments; unselected features have a weight of exactly 0."""
    model = Regression.from_rows(
        load_complete_cards(spark, data_dir), PAYMENT_FEATURES, "payments"
    ).lasso(REG_STRENGTH)
    rows = [
        (name, weight, weight != 0)
        for name, weight in zip(model.features, model.weights.tolist())
    ]
    return create_small_dataframe(
        spark, rows, "feature string, weight double, selected boolean"
    )


@job
def linear_objective(
    spark: SparkSession, data_dir: str, weight: float = 0.1, intercept: float = 0.1
) -> DataFrame:
    """Evaluate the card payment regression's cost and gradient at the given weights, unpenalized and with each penalty."""
    regression = Regression.from_rows(
        load_complete_cards(spark, data_dir), PAYMENT_FEATURES, "payments"
    )
    rows = []
    for penalty in PENALTIES:
        weights = np.full(len(PAYMENT_FEATURES), weight)
        cost, weight_gradients, intercept_gradient = regression.objective(
            weights, intercept, penalty, REG_STRENGTH
        )
        gradients = zip(
            [*PAYMENT_FEATURES, "intercept"], [*weight_gradients, intercept_gradient]
        )
        rows += [(penalty, term, cost, gradient) for term, gradient in gradients]
    return create_small_dataframe(
        spark, rows, "penalty string, term string, total_cost double, gradient double"
    )


@job
def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the VIF of each numeric card column, flag collinear columns, and warn if the largest VIF is too high."""
    vifs = variance_inflation_factors(
        column_moments(
            load_complete_cards(spark, data_dir),
            assemble_features(CARD_NUMERIC_COLUMNS),
        ).correlation
    )
    check_inflation(vifs, CARD_NUMERIC_COLUMNS, stop=False)
    rows = [
        (name, None if math.isinf(vif) else vif, math.isinf(vif), vif >= VIF_LIMIT)
        for name, vif in zip(CARD_NUMERIC_COLUMNS, vifs.tolist())
    ]
    return create_small_dataframe(
        spark, rows, "feature string, vif double, collinear boolean, too_high boolean"
    )


@job
def principal_components_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict payments for the last 20% of card holders by ``cust_id`` from perfectly collinear features.

    ``prediction`` uses all principal components with nonzero variance and ``prediction_3`` uses the top three. Warns
    about the collinearity, and stores the models and the test errors.
    """
    store = Store.for_job(
        spark, "principal_components_regression", data_dir, output_dir
    )
    feature_columns = [name for name in CARD_NUMERIC_COLUMNS if name != "payments"]
    cards = ordered_split(
        load_complete_cards(spark, data_dir), "cust_id", TRAIN_FRACTION
    )
    regression = Regression.from_rows(
        cards.filter("split = 'train'"), feature_columns, "payments"
    )
    regression.check_collinearity(stop=False)
    models = store.save(
        "models",
        {
            "prediction": regression.on_components(),
            "prediction_3": regression.on_components(3),
        },
    )
    prediction_columns = [
        model.prediction().alias(name) for name, model in models.items()
    ]
    test_df = cards.filter("split = 'test'").select(
        "cust_id", "payments", *prediction_columns
    )
    long_df = test_df.unpivot("payments", list(models), "model", "value")
    store.write("errors", regression_scores(long_df, "payments", "value", ["model"]))
    return test_df.withColumn("n_dropped", lit(len(feature_columns) - regression.rank))


@job
def ridge_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 10
) -> DataFrame:
    """Cross-validate a ridge regression of employee satisfaction, with the scaling refitted for every fold.

    Returns each fold's R^2 and negative RMSE with their mean and standard deviation. Models and scores are both
    computed from per-fold moments, so all folds share a single scan.
    """
    columns = [*EMPLOYEE_NUMERIC_COLUMNS, "satisfaction_level"]
    employees = with_consecutive_folds(
        checkpoint(load_complete_employees(spark, data_dir)), "emp_id", folds, FOLD_SEED
    )
    moments_by_fold = moments_by_part(employees, assemble_features(columns), "fold")
    rows = []
    for fold, val_moments in moments_by_fold.items():
        regression = Regression(
            Moments.merge(
                [
                    moments
                    for other_fold, moments in moments_by_fold.items()
                    if other_fold != fold
                ]
            ),
            columns,
        )
        mse = regression.mean_squared_error(regression.ridge(REG_STRENGTH), val_moments)
        variance = val_moments.covariance[-1, -1]
        rows.append(
            (
                fold,
                val_moments.n_rows,
                1 - mse / variance if variance else None,
                -math.sqrt(mse),
            )
        )
    scores = create_small_dataframe(
        spark, rows, "fold int, n_rows bigint, r2 double, neg_rmse double"
    )
    metric_names = ["r2", "neg_rmse"]
    return scores.unpivot(["fold", "n_rows"], metric_names, "metric", "score").join(
        summarize_folds(scores, metric_names), "metric"
    )


def _prepare_amount_regression(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Regression]:
    """Return the complete applications, split by id, and the ``amount`` regression built from the train split."""
    applications = ordered_split(
        loans(spark, data_dir).filter(all_finite(LOAN_NUMERIC_COLUMNS)),
        "id",
        TRAIN_FRACTION,
    )
    return applications, Regression.from_rows(
        applications.filter("split = 'train'"), AMOUNT_FEATURES, "amount"
    )

"""Linear glucose forecasting. Each job reads the window values once, regardless of the number of trials or folds."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitframe.catalog import job
from fitframe.functions.columns import all_finite, assemble_features, finite, is_finite
from fitframe.models.linear import LinearModel, Regression
from fitframe.models.moments import Moments, moments_by_part
from fitframe.operators.metrics import regression_scores
from fitframe.operators.selection import Choice, Integer, LogUniform, sample_trials
from fitframe.operators.splits import ordered_split, with_stratified_folds
from fitframe.plans.datasets import FOLD_SEED, SEED
from fitframe.plans.glucose_features import (
    NUMERIC_SIGNALS,
    TARGET,
    lag_columns,
    read_windows,
    split_windows,
)
from fitframe.runtime.arrow import batch_udf
from fitframe.runtime.frames import checkpoint, create_small_dataframe
from fitframe.sources.store import Store

STACKING_FOLDS = 5
STACKING_REG_STRENGTH = 0.01
BASE_MODEL_FEATURES = {
    "bg_prediction": lag_columns("bg"),
    "dose_prediction": lag_columns("insulin", "carbs"),
}
SEARCH_SPACE = {
    "model": Choice(
        {
            "ridge": {"strength": LogUniform(0.001, 10.0)},
            "components": {"n_components": Integer(1, 72)},
        }
    )
}


@job
def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence baseline per participant, using the latest reading as the one-hour forecast."""
    windows = read_windows(spark, data_dir).filter(all_finite(["bg_0_00", TARGET]))
    return regression_scores(windows, TARGET, "bg_0_00", ["p_num"])


@job
def partial_least_squares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit partial least squares on all 432 correlated features and predict the last 20% of the labelled windows.

    ``prediction`` uses all non-degenerate components and ``prediction_5`` the first five. Saves the models,
    the number of skipped components and the test set errors.
    """
    store = Store.for_job(spark, "partial_least_squares", data_dir, output_dir)
    feature_cols = lag_columns(*NUMERIC_SIGNALS)
    windows = ordered_split(
        read_windows(spark, data_dir).filter(is_finite(TARGET)), "id", 0.8
    )
    regression = Regression.from_rows(
        windows.filter("split = 'train'"), feature_cols, TARGET
    )
    (full_model, n_components), (truncated_model, _) = (
        regression.partial_least_squares(),
        regression.partial_least_squares(5),
    )
    models = {"prediction": full_model, "prediction_5": truncated_model}
    store.save("models", models)
    prediction_cols = [model.prediction().alias(name) for name, model in models.items()]
    test_predictions = windows.filter("split = 'test'").select(
        "id", col(TARGET).alias("target"), *prediction_cols
    )
    test_predictions = store.write("predictions", test_predictions)
    unpivoted = test_predictions.unpivot("target", list(models), "model", "forecast")
    store.write_all(
        errors=regression_scores(unpivoted, "target", "forecast", ["model"]),
        directions=create_small_dataframe(
            spark,
            [(n_components, len(feature_cols) - n_components)],
            "n_used int, n_skipped int",
        ),
    )
    return test_predictions


@job
def trial_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trials: int = 100,
) -> DataFrame:
    """Tune ridge and principal component regression on lagged glucose values to minimize validation MSE.

    Saves the trial results and the best model with its hyperparameters.
    """
    store = Store.for_job(spark, "trial_search", data_dir, output_dir)
    columns = [*lag_columns("bg"), TARGET]
    labelled = split_windows(
        read_windows(spark, data_dir).selectExpr("id", *columns)
    ).filter(is_finite(TARGET))
    moments = moments_by_part(
        labelled, assemble_features(columns), (col("split") == "val").cast("int")
    )
    if len(moments) < 2:
        raise ValueError("the search needs at least one train and one val window")
    regression = Regression(moments[0], columns)
    val_moments = moments[1]

    trials = sample_trials(SEARCH_SPACE, n_trials, SEED)
    models = [
        (
            regression.ridge(trial["strength"])
            if trial["model"] == "ridge"
            else regression.on_components(trial["n_components"])
        )
        for trial in trials
    ]
    val_errors = [regression.mean_squared_error(model, val_moments) for model in models]
    best_index = int(np.argmin(val_errors))
    store.save(
        "best",
        {
            "trial": best_index,
            "parameters": trials[best_index],
            "model": models[best_index],
        },
    )
    rows = [
        (
            index,
            trial["model"],
            trial.get("strength"),
            trial.get("n_components"),
            val_moments.n_rows,
            mse,
            index == best_index,
        )
        for index, (trial, mse) in enumerate(zip(trials, val_errors))
    ]
    schema = "trial int, model string, strength double, n_components int, n_val bigint, val_mse double, is_best boolean"
    return store.write("trials", create_small_dataframe(spark, rows, schema))


@job
def out_of_fold_stack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stack two ridge models, one on glucose and one on insulin and carbohydrates, with a least-squares meta-model.

    Base predictions for training windows are out-of-fold, so the meta-model never sees in-sample predictions.
    Saves the base prediction matrix and all models.
    """
    store = Store.for_job(spark, "out_of_fold_stack", data_dir, output_dir)
    columns = [
        *[
            name
            for feature_cols in BASE_MODEL_FEATURES.values()
            for name in feature_cols
        ],
        TARGET,
    ]
    windows = split_windows(read_windows(spark, data_dir))
    assembled = windows.select(
        "id",
        "split",
        finite(TARGET).alias("target"),
        assemble_features(columns).alias("values"),
    )
    train = checkpoint(
        with_stratified_folds(
            assembled.filter("split = 'train'"), "id", STACKING_FOLDS, FOLD_SEED
        )
    )
    fold_moments = moments_by_part(train, "values", "fold")
    # Non-training windows go in an extra fold, whose models are fitted on the full training set.
    train_moments = [
        Moments.merge([moments for i, moments in fold_moments.items() if i != fold])
        for fold in range(STACKING_FOLDS + 1)
    ]
    base_models = {
        name: [
            Regression(moments, columns, feature_cols).ridge(STACKING_REG_STRENGTH)
            for moments in train_moments
        ]
        for name, feature_cols in BASE_MODEL_FEATURES.items()
    }
    prediction_cols = [
        batch_udf(partial(_predict_by_fold, models, columns), "double")(
            col("values"), col("fold")
        ).alias(name)
        for name, models in base_models.items()
    ]
    all_windows = train.unionByName(
        assembled.filter("split != 'train'").withColumn("fold", lit(STACKING_FOLDS))
    )
    base_predictions = store.write(
        "base_matrix", all_windows.select("id", "split", "target", *prediction_cols)
    )
    meta_model = Regression.from_rows(
        base_predictions.filter("split = 'train'"), list(base_models), "target"
    ).on_components()
    store.save("models", {"bases": base_models, "second": meta_model})
    return base_predictions.select(
        "id", "split", *base_models, meta_model.prediction().alias("prediction")
    )


def _predict_by_fold(
    models: list[LinearModel], columns: list[str], rows: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    x = rows[:, [columns.index(name) for name in models[0].features]]
    predictions = np.empty(len(rows))
    for fold, model in enumerate(models):
        predictions[folds == fold] = model.predict(x[folds == fold])
    return predictions

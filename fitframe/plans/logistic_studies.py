"""Classification studies with cross-validated logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, isnotnull, lit, when

from fitframe.catalog import job
from fitframe.functions.arrays import argmax
from fitframe.functions.columns import all_finite
from fitframe.models.logistic import Logistic
from fitframe.models.scoring import class_probabilities, with_predicted_class
from fitframe.operators import metrics
from fitframe.operators.features import Categories, Featurizer
from fitframe.operators.profile import compute_feature_stats
from fitframe.operators.reshape import column_name_at
from fitframe.operators.selection import (
    FittedCandidate,
    fit_with_folds,
    grid,
    predict_out_of_fold,
    predictions,
)
from fitframe.operators.splits import random_split, with_stratified_folds
from fitframe.plans.datasets import (
    FLOWER_MEASUREMENT_COLUMNS,
    FOLD_SEED,
    SEED,
    load_labelled_readings,
)
from fitframe.runtime.frames import checkpoint
from fitframe.runtime.training import TrainingSet
from fitframe.sources.store import Store
from fitframe.sources.tables import read_table

FOLDS = 10
PRICE_CLASSES = ["low_cost", "medium_cost", "high_cost", "very_high_cost"]
PHONE_CATEGORICAL_COLUMNS = [
    "blue",
    "dual_sim",
    "four_g",
    "n_cores",
    "three_g",
    "touch_screen",
    "wifi",
]
MACHINE_CATEGORICAL_COLUMNS = ["temp_mode", "aq", "uss", "cs", "voc", "ip"]
FLOWER_GRID = grid(c=[0.01, 0.1, 1.0, 10.0], class_weight=["balanced", "none"])


@job
def flower_species_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify flower species with the multinomial logistic model that has the best cross-validated macro F1.

    Stores training feature statistics, each candidate's cross-validation scores, the best model, the confusion matrix
    and classification report for the validation and test splits, and the misclassified validation rows.
    """
    store = Store.for_job(spark, "flower_species_study", data_dir, output_dir)
    flowers = read_table(spark, data_dir, "flowers").filter(
        isnotnull("species") & all_finite(FLOWER_MEASUREMENT_COLUMNS)
    )
    flowers = random_split(
        flowers, "row_id", {"test": 0.2, "val": 0.25}, SEED, stratify="species"
    )
    label_encoder = Categories.fit(_filter_train_rows(flowers), ["species"])
    featurizer = Featurizer.fit(_filter_train_rows(flowers), FLOWER_MEASUREMENT_COLUMNS)
    features_df = featurizer.transform(flowers).withColumn(
        "label", label_encoder.code("species")
    )
    class_names = label_encoder.levels["species"]

    candidates = [Logistic(len(class_names), **params) for params in FLOWER_GRID]
    train_df, fitted = _cross_validate(
        _filter_train_rows(features_df), "row_id", "label", candidates, FOLDS
    )
    cv_scores = store.write("grid", _summarize_train_val_macro_f1(train_df, fitted))
    best_index = (
        cv_scores.filter("side = 'held_out'")
        .orderBy(F.round("mean_score", 12).desc(), "candidate")
        .first()
        .candidate
    )
    model = fitted[best_index].model
    store.save(
        "model",
        {
            "settings": candidates[best_index],
            "preparation": featurizer,
            "classes": class_names,
            "model": model,
        },
    )

    scored_df = checkpoint(
        with_predicted_class(features_df, class_probabilities(model), class_names)
    )
    eval_df = scored_df.filter("split != 'train'")
    misclassified_df = metrics.misclassified(
        scored_df.filter("split = 'val'"), "species", "prediction"
    )
    store.write_all(
        train_statistics=compute_feature_stats(
            _filter_train_rows(flowers), FLOWER_MEASUREMENT_COLUMNS, ["species"]
        ),
        confusion_matrix=metrics.confusion_counts(
            eval_df, "species", "prediction", ["split"]
        ),
        report=metrics.class_report(eval_df, "species", "prediction", ["split"]),
        misclassified=misclassified_df.select(
            "row_id",
            *FLOWER_MEASUREMENT_COLUMNS,
            "species",
            "prediction",
            "probability",
        ),
        misclassified_count=misclassified_df.agg(count("*").alias("n_wrong")),
    )
    return scored_df.select("row_id", "split", "species", "prediction", "probability")


@job
def phone_price_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict phone price classes from scaled numeric and one-hot encoded features with an L2 multinomial model.

    Stores the model, its cross-validated accuracy, micro F1 and one-vs-rest ROC AUC, and the test report.
    """
    store = Store.for_job(spark, "phone_price_study", data_dir, output_dir)
    phones = read_table(spark, data_dir, "phone_specs").filter(
        col("price_range").between(0, len(PRICE_CLASSES) - 1)
    )
    numeric_columns = [
        name
        for name in phones.columns
        if name not in ("id", "price_range", *PHONE_CATEGORICAL_COLUMNS)
    ]
    phones = random_split(phones, "id", {"test": 0.5}, SEED)
    featurizer = Featurizer.fit(
        _filter_train_rows(phones), numeric_columns, PHONE_CATEGORICAL_COLUMNS
    )
    features_df = featurizer.transform(phones)
    train_df, fitted = _cross_validate(
        _filter_train_rows(features_df),
        "id",
        "price_range",
        [Logistic(len(PRICE_CLASSES))],
        FOLDS,
    )
    store.save(
        "model",
        {"preparation": featurizer, "classes": PRICE_CLASSES, "model": fitted[0].model},
    )

    out_of_fold_df = checkpoint(
        _predict_held_out_classes(train_df, fitted, "price_range")
    )
    auc = (
        metrics.one_vs_rest_auc(out_of_fold_df, "price_range", "output", ["fold"])
        .select("fold", "macro_auc")
        .distinct()
    )
    fold_scores = metrics.classification_scores(
        out_of_fold_df, "price_range", "prediction", ["fold"]
    ).join(auc, "fold")
    scored_df = with_predicted_class(features_df, class_probabilities(fitted[0].model))
    scored_df = checkpoint(
        scored_df.select("id", "split", "price_range", "prediction", "probability")
    )
    decoded_df = scored_df.withColumns(
        {
            name: column_name_at(PRICE_CLASSES, name)
            for name in ("price_range", "prediction")
        }
    )
    store.write_all(
        fold_scores=metrics.summarize_folds(
            fold_scores, ["accuracy", "micro_f1", "macro_auc"]
        ),
        test_report=metrics.class_report(
            decoded_df.filter("split = 'test'"), "price_range", "prediction"
        ),
    )
    return scored_df


@job
def phone_price_l1_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a sparse L1 multinomial model on all labelled phones and export predicted price classes for the rest.

    Stores the model and its five-fold cross-validation accuracy.
    """
    store = Store.for_job(spark, "phone_price_l1_submission", data_dir, output_dir)
    phones = read_table(spark, data_dir, "phone_specs")
    is_labelled = coalesce(
        col("price_range").between(0, len(PRICE_CLASSES) - 1), lit(False)
    )
    featurizer = Featurizer.fit_by_role(
        phones.filter(is_labelled), exclude=["id", "price_range"]
    )
    features_df = featurizer.transform(phones)
    train_df, fitted = _cross_validate(
        features_df.filter(is_labelled),
        "id",
        "price_range",
        [Logistic(len(PRICE_CLASSES), "l1")],
        5,
    )
    store.save("model", {"preparation": featurizer, "model": fitted[0].model})
    store.write(
        "fold_scores", _summarize_fold_accuracy(train_df, fitted, "price_range")
    )

    scored_df = with_predicted_class(
        features_df.filter(~is_labelled), class_probabilities(fitted[0].model)
    )
    scored_df = store.write(
        "predictions",
        scored_df.select("id", col("prediction").alias("pred_target"), "probability"),
    )
    store.export("submission", scored_df.drop("probability"))
    return scored_df


@job
def machine_code_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict machine failure using only the sensor levels, treated as unordered categorical features.

    Stores the model, its cross-validated accuracy, the test rows with true and predicted class, and the test accuracy.
    """
    store = Store.for_job(spark, "machine_code_logistic", data_dir, output_dir)
    readings = checkpoint(
        load_labelled_readings(spark, data_dir, MACHINE_CATEGORICAL_COLUMNS)
    )
    readings = random_split(readings, "reading_id", {"test": 0.5}, seed=0)
    featurizer = Featurizer.fit(
        _filter_train_rows(readings), categorical=MACHINE_CATEGORICAL_COLUMNS
    )
    features_df = featurizer.transform(readings)
    train_df, fitted = _cross_validate(
        _filter_train_rows(features_df), "reading_id", "failed", [Logistic()], FOLDS
    )
    store.save("model", {"preparation": featurizer, "model": fitted[0].model})

    scored_df = features_df.withColumn(
        "probability", fitted[0].model.positive_probability()
    ).drop("features")
    scored_df = checkpoint(
        scored_df.withColumn("prediction", (col("probability") > 0.5).cast("int"))
    )
    test_df = scored_df.filter("split = 'test'")
    store.write_all(
        fold_scores=_summarize_fold_accuracy(train_df, fitted, "failed"),
        test_rows=test_df,
        test_scores=metrics.classification_scores(test_df, "failed", "prediction"),
    )
    return scored_df.select(
        "reading_id", "split", "failed", "probability", "prediction"
    )


def _filter_train_rows(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train'")


def _cross_validate(
    train_df: DataFrame,
    key: str,
    label: str,
    candidates: Sequence[Logistic],
    n_folds: int,
) -> tuple[DataFrame, list[FittedCandidate]]:
    """Assign stratified folds and fit each candidate on all rows and with each fold held out.

    Returns the training rows with their fold assignments, and the fitted candidates.
    """
    train_df = checkpoint(
        with_stratified_folds(
            train_df.select(key, label, "features"), key, n_folds, FOLD_SEED, [label]
        )
    )
    with TrainingSet(train_df, key, label=label, fold="fold") as training_set:
        return train_df, fit_with_folds(training_set, candidates, n_folds)


def _predict_held_out_classes(
    train_df: DataFrame, fitted: list[FittedCandidate], label: str
) -> DataFrame:
    return predict_out_of_fold(train_df, fitted, ["fold", label]).withColumn(
        "prediction", argmax("output")
    )


def _summarize_fold_accuracy(
    train_df: DataFrame, fitted: list[FittedCandidate], label: str
) -> DataFrame:
    fold_scores = metrics.classification_scores(
        _predict_held_out_classes(train_df, fitted, label),
        label,
        "prediction",
        ["fold"],
    )
    return metrics.summarize_folds(fold_scores, ["accuracy"])


def _summarize_train_val_macro_f1(
    train_df: DataFrame, fitted: list[FittedCandidate]
) -> DataFrame:
    """Summarize training and validation macro F1 across folds for each candidate in ``FLOWER_GRID``."""
    fold_models = [model for candidate in fitted for model in candidate.by_fold]
    outputs = predictions(train_df, fold_models, ["fold", "label"]).withColumnRenamed(
        "candidate", "model"
    )
    held_out_fold = col("model") % FOLDS
    scored_df = outputs.select(
        floor(col("model") / FOLDS).cast("int").alias("candidate"),
        held_out_fold.alias("left_out"),
        when(col("fold") == held_out_fold, "held_out").otherwise("train").alias("side"),
        "label",
        argmax("output").alias("prediction"),
    )
    fold_scores = metrics.classification_scores(
        scored_df, "label", "prediction", ["candidate", "side", "left_out"]
    )
    param_columns = {
        name: lit([params[name] for params in FLOWER_GRID])[col("candidate")]
        for name in FLOWER_GRID[0]
    }
    return metrics.summarize_folds(
        fold_scores, ["macro_f1"], ["candidate", "side"]
    ).withColumns(param_columns)

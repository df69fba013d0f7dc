"""Loan status prediction with four tuned tree model families and a blend of the three boosted models.

Each model is saved under a fingerprint of the labelled rows and its settings. A rerun or restart tunes only the
models that have not been saved yet, and new unlabelled rows never trigger tuning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitframe.catalog import job
from fitframe.models.scoring import predicted_value
from fitframe.models.trees.binned import BinnedSet
from fitframe.models.trees.ensembles import Booster, Forest
from fitframe.models.trees.growth import TreeParams
from fitframe.models.trees.nodes import TreeEnsemble
from fitframe.operators.metrics import binary_auc
from fitframe.operators.selection import (
    Choice,
    FittedCandidate,
    Integer,
    LogUniform,
    Uniform,
    predict_out_of_fold,
)
from fitframe.operators.splits import with_stratified_folds
from fitframe.plans.budget import QUICK_BUDGET, Budget
from fitframe.plans.datasets import FOLD_SEED
from fitframe.plans.loan_features import LoanFeatures
from fitframe.plans.tuning import Family
from fitframe.runtime.frames import checkpoint
from fitframe.runtime.session import run_concurrently
from fitframe.sources.store import Store, fingerprint

FOLDS = 5
BOOSTER_SPACE = {
    "trees": Integer(100, 1000),
    "depth": Integer(2, 15),
    "rate": LogUniform(0.001, 0.3),
    "row_share": Uniform(0.5, 1.0),
    "column_share": Uniform(0.5, 1.0),
    "min_gain": LogUniform(1e-8, 10.0),
    "min_child_weight": LogUniform(0.001, 10.0),
    "l1": LogUniform(0.001, 10.0),
    "l2": LogUniform(0.001, 10.0),
}
FOREST_SPACE = {
    "trees": Integer(100, 1000),
    "depth": Integer(1, 100),
    "features": Choice(["sqrt", "log2"]),
    "min_split": Integer(2, 10),
    "min_leaf": Integer(1, 4),
}
SYMMETRIC_SPACE = {
    "trees": Integer(100, 2000),
    "depth": Integer(4, 15),
    "rate": LogUniform(0.001, 0.3),
    "row_share": Uniform(0.5, 1.0),
    "thresholds": Integer(32, 255),
    "class_weight": Choice(["max_ratio", "sqrt_ratio"]),
    "l2": LogUniform(0.001, 10.0),
}
MODEL_FAMILIES = {
    "forest": Family(Forest(class_weight="balanced"), FOREST_SPACE, trials=500),
    "boost": Family(
        Booster(loss="log"),
        BOOSTER_SPACE | {"positive_weight": Uniform(1.0, 10.0)},
        trials=500,
    ),
    "dart": Family(Booster(loss="log", drop_rate=0.1), BOOSTER_SPACE, trials=500),
    "symmetric": Family(
        Booster(loss="log", shape=TreeParams(symmetric=True)),
        SYMMETRIC_SPACE,
        trials=500,
    ),
}
BLENDED_FAMILIES = ["boost", "dart", "symmetric"]


@job
def loan_forest_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = QUICK_BUDGET,
) -> DataFrame:
    """Tune, save and apply a class-weighted random forest, and export probabilities for the unlabelled rows."""
    return _submission("forest", LoanFeatures(spark, data_dir, output_dir), budget)


@job
def loan_boost_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = QUICK_BUDGET,
) -> DataFrame:
    """Tune, save and apply regularized gradient-boosted trees, and export probabilities for the unlabelled rows."""
    return _submission("boost", LoanFeatures(spark, data_dir, output_dir), budget)


@job
def loan_dart_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = QUICK_BUDGET,
) -> DataFrame:
    """Tune, save and apply boosted trees with dropout (DART), and export probabilities for the unlabelled rows."""
    return _submission("dart", LoanFeatures(spark, data_dir, output_dir), budget)


@job
def loan_symmetric_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = QUICK_BUDGET,
) -> DataFrame:
    """Tune, save and apply boosted symmetric trees, and export probabilities for the unlabelled rows."""
    return _submission("symmetric", LoanFeatures(spark, data_dir, output_dir), budget)


@job
def loan_blend_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = QUICK_BUDGET,
) -> DataFrame:
    """Run the full pipeline from raw applications, and export the three tuned boosters' mean probability as CSV."""
    features = LoanFeatures(spark, data_dir, output_dir)
    models = _load_or_train_models(BLENDED_FAMILIES, features, budget)
    prob_cols = {
        f"p_{name}": predicted_value(model)
        for name, model in zip(BLENDED_FAMILIES, models)
    }
    blended = features.table.withColumns(prob_cols).withColumn(
        "probability", sum(map(col, prob_cols)) / len(prob_cols)
    )
    return _publish_predictions("blend", blended, features.store.child("blend"))


def _submission(name: str, features: LoanFeatures, budget: Budget) -> DataFrame:
    (model,) = _load_or_train_models([name], features, budget)
    return _publish_predictions(
        name,
        features.table.withColumn("probability", predicted_value(model)),
        features.store.child(name),
    )


def _load_or_train_models(
    names: Sequence[str], features: LoanFeatures, budget: Budget
) -> list[TreeEnsemble]:
    """Load each family's saved model, first tuning any missing models concurrently on the same training folds."""
    stores = {name: features.store.child(name) for name in names}
    tags = {
        name: fingerprint(features.training_tag, MODEL_FAMILIES[name], budget)
        for name in names
    }

    def tune_and_save(name: str, train: DataFrame) -> None:
        with BinnedSet(train, "id", label="loan_status", fold="fold") as binned:
            result = MODEL_FAMILIES[name].tune(
                binned, budget, partial(_compute_fold_auc, train), FOLDS
            )
        stores[name].write("trials", result.trial_table(train.sparkSession))
        metadata = {"budget": budget, "best_trial": result.trials[result.best]}
        stores[name].save(
            "model",
            metadata | {"preparation": features.featurizer, "model": result.model},
            tags[name],
        )

    if untrained := [
        name for name in names if not stores[name].versions("model", tags[name])
    ]:
        train = features.table.filter("split = 'train'")
        train = checkpoint(
            with_stratified_folds(train, "id", FOLDS, FOLD_SEED, ["loan_status"])
        )
        run_concurrently(
            train.sparkSession,
            *[partial(tune_and_save, name, train) for name in untrained],
        )
    return [stores[name].load("model", tags[name])["model"] for name in names]


def _compute_fold_auc(train: DataFrame, fitted: list[FittedCandidate]) -> DataFrame:
    oof_predictions = predict_out_of_fold(train, fitted, ["fold", "loan_status"])
    scores = binary_auc(
        oof_predictions,
        col("loan_status") == 1,
        col("output")[0],
        ["candidate", "fold"],
    )
    return scores.withColumnRenamed("auc", "score")


def _publish_predictions(name: str, scored: DataFrame, store: Store) -> DataFrame:
    """Write the predictions and the training and validation ROC AUC, and export probabilities for unlabelled rows."""
    predictions = store.write("predictions", scored.drop("features"))
    labelled = predictions.filter("split != 'test'")
    unlabelled = predictions.filter("split = 'test'")
    run_concurrently(
        store.spark,
        lambda: store.write(
            "auc",
            binary_auc(labelled, col("loan_status") == 1, "probability", ["split"]),
        ),
        lambda: store.export(
            f"submission_{name}",
            unlabelled.select("id", col("probability").alias("loan_status")),
        ),
    )
    return predictions

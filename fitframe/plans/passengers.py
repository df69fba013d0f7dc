"""Passenger survival prediction with KNN imputation and a logistic regression grid search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnull, when

from fitframe.catalog import job
from fitframe.functions.columns import all_finite, assemble_features, at_most_indicator
from fitframe.models.logistic import Logistic, LogisticModel
from fitframe.operators.features import Categories, Scaler
from fitframe.operators.metrics import classification_scores, log_loss
from fitframe.operators.profile import profile_nulls
from fitframe.operators.selection import fit_with_folds, grid, predictions
from fitframe.operators.similarity import knn_impute
from fitframe.operators.splits import random_split
from fitframe.plans.datasets import SEED, has_binary_label
from fitframe.runtime.frames import checkpoint, create_small_dataframe
from fitframe.runtime.training import TrainingSet
from fitframe.sources.store import Store, compute_input_fingerprint
from fitframe.sources.tables import read_table

CANDIDATES = [
    Logistic(**params)
    for params in grid(
        penalty=["l1", "l2"],
        c=[0.25, 0.5, 1.0, 2.0, 4.0, 5.0, 6.0, 7.0, 8.0],
        class_weight=["none", "balanced"],
    )
]
# Each flag is 1 where the column is at most the threshold.
FLAG_THRESHOLDS = {
    "young": ("age_z", -1),
    "few_sibsp": ("sibsp", 2),
    "few_parch": ("parch", 3),
}
IMPUTED_COLUMNS = ["age", "fare"]


@job
def passenger_prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split passengers into train/val/test, KNN-impute age and fare from the training rows, scale them and add flags.

    Labelled passengers without a port are dropped, and unlabelled passengers go to the ``submit`` split. Stores the
    full feature table partitioned by split, the missing value counts per column and the dropped rows.
    """
    prepared_df = _load_or_build_features(
        spark, data_dir, Store.for_job(spark, "passengers", data_dir, output_dir)
    )
    return prepared_df.select(
        "passenger_id", "split", "age", "fare", "age_z", "fare_z", *FLAG_THRESHOLDS
    )


@job
def passenger_survival_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict survival using the L2 logistic model with the lowest validation loss.

    Exports predictions for the unlabelled passengers. Stores every candidate's losses, the best model, and its loss
    and accuracy per split.
    """
    store = Store.for_job(spark, "passengers", data_dir, output_dir)
    prepared_df = _load_or_build_features(spark, data_dir, store)
    feature_columns = [
        name
        for name in prepared_df.columns
        if name not in ("passenger_id", "split", "survived", *IMPUTED_COLUMNS)
    ]
    features_df = prepared_df.withColumn("features", assemble_features(feature_columns))
    models, losses = _fit_grid(features_df)
    best_index = min(
        (index for index, config in enumerate(CANDIDATES) if config.penalty == "l2"),
        key=lambda index: losses[index][1],
    )
    store.save(
        "model",
        {
            "settings": CANDIDATES[best_index],
            "features": feature_columns,
            "model": models[best_index],
        },
    )

    scored_df = features_df.withColumn(
        "probability", models[best_index].positive_probability()
    ).select(
        "passenger_id",
        "split",
        "survived",
        "probability",
        (col("probability") > 0.5).cast("int").alias("prediction"),
    )
    scored_df = store.write("predictions", scored_df)
    loss = log_loss(
        when(col("survived") == 1, col("probability")).otherwise(1 - col("probability"))
    )
    store.write_all(
        grid=_build_grid_results(
            spark, losses, [index == best_index for index in range(len(losses))]
        ),
        scores=classification_scores(
            scored_df.filter("split != 'submit'"),
            "survived",
            "prediction",
            ["split"],
            loss,
        ),
    )
    unlabelled_df = scored_df.filter("split = 'submit'")
    store.export(
        "submission",
        unlabelled_df.select("passenger_id", "prediction").toDF(
            "PassengerId", "Survived"
        ),
    )
    return scored_df


@job
def holdout_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 36 logistic models on complete passenger records and return their train and validation loss, flagging the best.

    Stores the results and the best model, taking the first in case of a tie.
    """
    store = Store.for_job(spark, "holdout_grid_search", data_dir, output_dir)
    complete_df = read_table(spark, data_dir, "passengers").filter(
        has_binary_label("survived") & all_finite(IMPUTED_COLUMNS)
    )
    split_df = random_split(
        complete_df.withColumn("male", _is_male()), "passenger_id", {"val": 0.25}, SEED
    )
    scaler = Scaler.fit(
        split_df.filter("split = 'train'"),
        ["pclass", "male", "age", "sibsp", "parch", "fare"],
    )
    models, losses = _fit_grid(split_df.withColumn("features", scaler.vector()))
    is_best = [val_loss == min(loss for _, loss in losses) for _, val_loss in losses]
    best_index = is_best.index(True)
    store.save(
        "model",
        {
            "settings": CANDIDATES[best_index],
            "scaler": scaler,
            "model": models[best_index],
        },
    )
    return store.write("results", _build_grid_results(spark, losses, is_best))


def _is_male() -> Column:
    return (col("sex") == "male").cast("int")


def _load_or_build_features(
    spark: SparkSession, data_dir: str, store: Store
) -> DataFrame:
    raw_df = read_table(spark, data_dir, "passengers")

    def build_features() -> DataFrame:
        is_labelled = has_binary_label("survived")
        should_drop = is_labelled & isnull("embarked")
        store.write_all(
            missing_values=profile_nulls(raw_df), dropped=raw_df.filter(should_drop)
        )
        valid_df = raw_df.filter(~should_drop)
        split_df = random_split(
            valid_df,
            "passenger_id",
            {"test": 0.25, "val": 0.25},
            SEED,
            "survived",
            is_labelled,
            "submit",
        )
        port_encoder = Categories.fit(split_df.filter("split = 'train'"), ["embarked"])
        indicators = port_encoder.indicators("embarked", drop_first=True).values()
        port_columns = {
            f"port_{code}": indicator
            for code, indicator in enumerate(indicators, start=1)
        }
        knn_columns = ["pclass", "male", "age", "sibsp", "parch", "fare", *port_columns]
        split_df = split_df.withColumns({"male": _is_male(), **port_columns}).select(
            "passenger_id", "split", "survived", *knn_columns
        )

        imputed_df = checkpoint(
            knn_impute(
                split_df,
                split_df.filter("split = 'train'"),
                "passenger_id",
                knn_columns,
                IMPUTED_COLUMNS,
            )
        )
        scaler = Scaler.fit(imputed_df.filter("split = 'train'"), IMPUTED_COLUMNS)
        store.save("preparation", {"ports": port_encoder, "scaler": scaler})
        scaled_df = imputed_df.withColumns(
            {f"{name}_z": scaler.scaled(name) for name in IMPUTED_COLUMNS}
        )
        return scaled_df.withColumns(
            {flag: at_most_indicator(*rule) for flag, rule in FLAG_THRESHOLDS.items()}
        )

    return store.read_or_build(
        "features",
        compute_input_fingerprint(spark, data_dir, "passengers"),
        build_features,
        ["split"],
    )


def _fit_grid(df: DataFrame) -> tuple[list[LogisticModel], list[tuple[float, float]]]:
    """Fit all ``CANDIDATES`` on the train split; return the models and their unweighted train and validation log losses."""
    with TrainingSet(
        df.filter("split = 'train'"), "passenger_id", label="survived"
    ) as training_set:
        models = [
            candidate.model for candidate in fit_with_folds(training_set, CANDIDATES)
        ]
    outputs = predictions(
        df.filter("split in ('train', 'val')"), models, ["split", "survived"]
    )
    loss = log_loss(col("output")[col("survived")])
    mean_losses = (
        outputs.groupBy("candidate").pivot("split", ["train", "val"]).agg(avg(loss))
    )
    return models, [
        (train_loss, val_loss)
        for _, train_loss, val_loss in sorted(mean_losses.collect())
    ]


def _build_grid_results(
    spark: SparkSession, losses: list[tuple[float, float]], is_best: list[bool]
) -> DataFrame:
    rows = [
        (config.penalty, config.c, config.class_weight, *loss_pair, best)
        for config, loss_pair, best in zip(CANDIDATES, losses, is_best)
    ]
    schema = "penalty string, c double, class_weight string, train_loss double, val_loss double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)

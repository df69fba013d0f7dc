"""Training and inference jobs for small neural networks on the flower measurements."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
)

from fitframe.catalog import job
from fitframe.functions import arrays
from fitframe.functions.columns import all_finite, assemble_features
from fitframe.models.perceptron import OPTIMIZERS, Network, Perceptron
from fitframe.models.scoring import (
    build_prediction_grid,
    predicted_value,
    with_predicted_class,
)
from fitframe.operators.features import Categories, Scaler
from fitframe.operators.metrics import misclassified
from fitframe.operators.reshape import column_name_at, is_complete
from fitframe.operators.selection import fit_with_folds, predictions
from fitframe.plans.budget import FULL_BUDGET, Budget
from fitframe.runtime.frames import checkpoint, create_small_dataframe
from fitframe.runtime.training import TrainingSet
from fitframe.sources.store import Store
from fitframe.sources.tables import read_table
from fitframe.sources.tensors import load_tensors

BASIC_CLASSIFIER = Perceptron(hidden=(5,), epochs=1000, rate=0.1)
BASIC_REGRESSOR = Perceptron(hidden=(10,), epochs=2000, rate=0.005)
BATCHED_CLASSIFIER = Perceptron(
    (5,), epochs=200, initialization="xavier", batches=10, dropout=0.1, decay=0.05
)
BATCHED_REGRESSOR = Perceptron(
    (10,), epochs=50, initialization="he", batches=10, dropout=0.05, decay=0.3
)
# These networks are so small that task startup overhead exceeds the compute time for this many rows.
MIN_TASK_ROWS = 20_000

PETALS = ["petal_length", "petal_width"]
SEPALS = ["sepal_length", "sepal_width"]
PRETRAINED_CLASSES = ["alborina", "meravel", "zanthera"]
PRETRAINED_SHAPES = {"w1": (5, 2), "b1": (5,), "w2": (3, 5), "b2": (3,)}


@job
def mlp_classifier_basic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
) -> DataFrame:
    """Train a species classifier on petal measurements with full-batch gradient descent and score each flower.

    Stores the network and its loss per step.
    """
    store = Store.for_job(spark, "mlp_classifier_basic", data_dir, output_dir)
    config = budget.shorten_descent(BASIC_CLASSIFIER)
    return _classify_species(data_dir, store, [config]).drop("optimizer")


@job
def mlp_classifier_optimizers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
) -> DataFrame:
    """Train the species classifier with each of three optimizers, using mini-batches, dropout and learning rate decay.

    Scores each flower with each network, and stores the networks and their loss per epoch.
    """
    store = Store.for_job(spark, "mlp_classifier_optimizers", data_dir, output_dir)
    return _classify_species(
        data_dir,
        store,
        _build_optimizer_variants(budget.limit_epochs(BATCHED_CLASSIFIER)),
    )


@job
def mlp_regressor_basic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
) -> DataFrame:
    """Train a network with full-batch gradient descent to predict petal length from petal width, and score each flower.

    Stores the network and its loss per step.
    """
    store = Store.for_job(spark, "mlp_regressor_basic", data_dir, output_dir)
    config = budget.shorten_descent(BASIC_REGRESSOR)
    return _regress_petal_length(data_dir, store, [config]).drop("optimizer")


@job
def mlp_regressor_optimizers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
) -> DataFrame:
    """Train the petal-length regressor with each of three optimizers, using mini-batches, dropout and learning rate decay.

    Scores each flower with each network, and stores the networks and their loss per epoch.
    """
    store = Store.for_job(spark, "mlp_regressor_optimizers", data_dir, output_dir)
    return _regress_petal_length(
        data_dir,
        store,
        _build_optimizer_variants(budget.limit_epochs(BATCHED_REGRESSOR)),
    )


@job
def mlp_regression_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
) -> DataFrame:
    """Train the petal-length regressor with Adam and return its fitted curve over the range of petal widths."""
    store = Store.for_job(spark, "mlp_regression_curve", data_dir, output_dir)
    _regress_petal_length(
        data_dir,
        store,
        [replace(budget.limit_epochs(BATCHED_REGRESSOR), optimizer="adam")],
    )
    artifact = store.load("networks")
    grid_df = build_prediction_grid(
        read_table(spark, data_dir, "flowers"), {"i": "petal_width"}
    )
    return grid_df.withColumn(
        "prediction",
        predicted_value(artifact["networks"]["adam"], artifact["scaler"].vector()),
    )


@job
def mlp_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every flower with the pretrained sepal classifier, returning nulls where a sepal measurement is missing."""
    flowers = read_table(spark, data_dir, "flowers")
    has_features = is_complete(flowers, SEPALS)
    probability_columns = [
        col("probabilities")[index].alias(f"p_{name}")
        for index, name in enumerate(PRETRAINED_CLASSES)
    ]
    scored_df = _predict_with_pretrained(
        spark, data_dir, flowers.filter(has_features)
    ).select("row_id", *probability_columns, "prediction")
    return scored_df.unionByName(
        flowers.filter(~has_features).select("row_id"), allowMissingColumns=True
    )


@job
def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows misclassified by the pretrained sepal classifier, with their total count, for error analysis."""
    flowers = read_table(spark, data_dir, "flowers").filter(
        isnotnull("species") & all_finite(SEPALS)
    )
    misclassified_df = misclassified(
        _predict_with_pretrained(spark, data_dir, flowers), "species", "prediction"
    )
    misclassified_df = checkpoint(
        misclassified_df.select(
            "row_id", *SEPALS, "species", "prediction", "probability"
        )
    )
    return misclassified_df.withColumn(
        "n_wrong", lit(misclassified_df.count()).cast("long")
    )


@job
def prediction_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a dense grid around the observed sepal range with the pretrained classifier to show its decision regions."""
    grid_df = build_prediction_grid(
        read_table(spark, data_dir, "flowers"),
        {"i": "sepal_length", "j": "sepal_width"},
    )
    return _predict_with_pretrained(spark, data_dir, grid_df).drop("probabilities")


@job
def layer_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's activations, softmax probability and argmax flag, treating embeddings as pre-activations."""
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        arrays.all_elements_finite("embedding")
    )
    scores = embeddings.select(
        "vec_id", col("embedding").cast("array<double>").alias("score")
    )
    score_softmax_pairs = arrays_zip("score", arrays.softmax("score").alias("softmax"))
    units = scores.withColumn("top", arrays.argmax("score")).select(
        "*", posexplode(score_softmax_pairs).alias("unit", "pair")
    )
    return units.select(
        "vec_id",
        "unit",
        *[
            activation(col("pair.score")).alias(name)
            for name, activation in arrays.ACTIVATIONS.items()
        ],
        "pair.softmax",
        (col("unit") == col("top")).alias("is_top"),
    )


@job
def logits_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cross-entropy loss, overall and per label, treating each embedding as logits.

    Rows with non-finite logits or a label that is not a valid class index are counted as skipped.
    """
    losses = read_table(spark, data_dir, "embeddings").withColumn(
        "loss", arrays.cross_entropy("embedding", "label")
    )
    label_totals = losses.groupBy("label").agg(count("*"), count("loss"), F.sum("loss"))
    label_totals = checkpoint(label_totals.toDF("label", "n_rows", "n_valid", "total"))
    agg_exprs = [
        expr("coalesce(sum(n_valid), 0) as n_targets"),
        expr("coalesce(sum(n_rows - n_valid), 0) as n_skipped"),
        expr("try_divide(sum(total), sum(n_valid)) as loss"),
    ]
    per_label_df = (
        label_totals.filter("label is not null")
        .groupBy(col("label").cast("string").alias("target"))
        .agg(*agg_exprs)
    )
    return label_totals.agg(lit("all").alias("target"), *agg_exprs).unionByName(
        per_label_df
    )


def _build_optimizer_variants(config: Perceptron) -> list[Perceptron]:
    return [replace(config, optimizer=optimizer) for optimizer in OPTIMIZERS]


def _classify_species(
    data_dir: str, store: Store, variants: Sequence[Perceptron]
) -> DataFrame:
    flowers = read_table(store.spark, data_dir, "flowers").filter(
        isnotnull("species") & all_finite(PETALS)
    )
    label_encoder = store.save("classes", Categories.fit(flowers, ["species"]))
    class_names = label_encoder.levels["species"]
    variants = [replace(config, n_classes=len(class_names)) for config in variants]
    outputs = _train_and_predict(
        store, flowers, PETALS, "species", label_encoder.code("species"), variants
    )
    return with_predicted_class(outputs, "output", class_names).drop(
        "output", "probabilities"
    )


def _regress_petal_length(
    data_dir: str, store: Store, variants: Sequence[Perceptron]
) -> DataFrame:
    flowers = read_table(store.spark, data_dir, "flowers").filter(all_finite(PETALS))
    outputs = _train_and_predict(
        store, flowers, ["petal_width"], "petal_length", col("petal_length"), variants
    )
    return outputs.withColumn("prediction", col("output")[0]).drop("output")


def _train_and_predict(
    store: Store,
    flowers: DataFrame,
    feature_columns: list[str],
    target: str,
    label: Column,
    variants: Sequence[Perceptron],
) -> DataFrame:
    """Train the variants in shared scans and store them; return ``(optimizer, row_id, target, output)``."""
    scaler = Scaler.fit(flowers, feature_columns)
    features_df = flowers.withColumn("features", scaler.vector())
    with TrainingSet(
        features_df, "row_id", min_task_rows=MIN_TASK_ROWS, label=label
    ) as training_set:
        models = [
            candidate.model for candidate in fit_with_folds(training_set, variants)
        ]
    optimizer_names = [config.optimizer for config in variants]
    store.save(
        "networks",
        {
            "scaler": scaler,
            "settings": variants,
            "networks": dict(zip(optimizer_names, models)),
        },
    )
    losses = [
        (name, *epoch_loss)
        for name, model in zip(optimizer_names, models)
        for epoch_loss in enumerate(model.losses)
    ]
    store.write(
        "losses",
        create_small_dataframe(
            store.spark, losses, "optimizer string, epoch int, loss double"
        ),
    )
    outputs = predictions(features_df, models, ["row_id", target])
    return outputs.select(
        column_name_at(optimizer_names, "candidate").alias("optimizer"),
        "row_id",
        target,
        "output",
    )


def _predict_with_pretrained(
    spark: SparkSession, data_dir: str, df: DataFrame
) -> DataFrame:
    tensors = load_tensors(
        read_table(spark, data_dir, "network_weights"), "flower_mlp", PRETRAINED_SHAPES
    )
    network = Network(
        [tensors["w1"], tensors["w2"]], [tensors["b1"], tensors["b2"]], classifier=True
    )
    scored_df = network.with_scores(df, assemble_features(SEPALS))
    return with_predicted_class(
        scored_df, arrays.softmax("scores"), PRETRAINED_CLASSES
    ).drop("scores")

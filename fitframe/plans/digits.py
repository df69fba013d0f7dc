"""Handwritten digit jobs: image validation, PCA projection, and scoring and evaluation of pretrained classifiers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    lit,
    transform,
    when,
)

from fitframe.catalog import job
from fitframe.functions.arrays import affine_transform, one_hot
from fitframe.models.logistic import LogisticModel
from fitframe.models.pca import PrincipalAxes
from fitframe.models.pretrained import ConvNet
from fitframe.models.scoring import class_probabilities, with_predicted_class
from fitframe.operators import metrics
from fitframe.runtime.frames import spread
from fitframe.runtime.session import run_concurrently
from fitframe.sources.store import Store
from fitframe.sources.tables import read_table
from fitframe.sources.tensors import load_tensors

IMAGE_SCHEMA = "image_id bigint, image_set string, digit int, pixels array<smallint>"
IMAGE_SHAPE = (28, 28, 1)
N_PIXELS = math.prod(IMAGE_SHAPE)
WHITE = 255
N_DIGITS = 10
LINEAR_SHAPES = {"w": (N_DIGITS, N_PIXELS), "b": (N_DIGITS,)}
CONVNET_SHAPES = {
    "conv1_w": (5, 5, 1, 20),
    "conv1_b": (20,),
    "conv2_w": (3, 3, 20, 50),
    "conv2_b": (50,),
    "dense1_w": (200, 1250),
    "dense1_b": (200,),
    "dense2_w": (N_DIGITS, 200),
    "dense2_b": (N_DIGITS,),
    "gamma": (3,),
    "beta": (3,),
}


def image_validation_error() -> Column:
    """Return ``bad_shape`` or ``bad_pixel`` for an image that cannot be scored, and null for a valid image."""
    # When the search value is absent, array_contains returns null if the array contains a null.
    has_null = array_contains("pixels", lit(-1).cast("smallint")).isNull()
    has_invalid_pixel = (
        has_null | (array_min("pixels") < 0) | (array_max("pixels") > WHITE)
    )
    return when(~array_size("pixels").eqNullSafe(N_PIXELS), "bad_shape").when(
        has_invalid_pixel, "bad_pixel"
    )


def load_linear_classifier(spark: SparkSession, data_dir: str) -> LogisticModel:
    """Load the pretrained linear digit classifier, rescaling its weights to accept raw pixel values."""
    tensors = load_tensors(
        read_table(spark, data_dir, "network_weights"), "digit_linear", LINEAR_SHAPES
    )
    return LogisticModel(tensors["w"] / WHITE, tensors["b"])


@job
def digit_tensor_prep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid labelled images as normalized tensors with one-hot labels, partitioned by image set.

    All other images are quarantined. Returns each image's validation status, plus tensor checksums for valid images.
    """
    store = Store.for_job(spark, "digit_tensor_prep", data_dir, output_dir)
    status = coalesce(
        image_validation_error(), when(_has_label(), "ok"), lit("bad_label")
    )
    images = read_table(spark, data_dir, "digit_images")
    valid_images = spread(images.filter(status == "ok")).withColumn(
        "one_hot", one_hot("digit", N_DIGITS)
    )
    # The partitioned write needs rows sorted by image set. Sort first, as raw pixels are half the size of floats.
    tensors = valid_images.sortWithinPartitions("image_set").select(
        "image_id",
        "image_set",
        transform("pixels", lambda pixel: (pixel / WHITE).cast("float")).alias(
            "tensor"
        ),
        lit(list(IMAGE_SHAPE)).alias("shape"),
        "one_hot",
    )
    _, rejected = run_concurrently(
        spark,
        lambda: store.write("tensors", tensors, ["image_set"]),
        lambda: store.write(
            "quarantine", images.withColumn("status", status).filter("status != 'ok'")
        ),
    )
    row_idx, col_idx, _ = np.indices(IMAGE_SHAPE).reshape(3, N_PIXELS)
    sums = affine_transform(
        "pixels",
        np.array([np.full(N_PIXELS, 1 / N_PIXELS), row_idx, col_idx]) / WHITE,
        np.zeros(3),
    )
    checksums = [
        sums[index].alias(name)
        for index, name in enumerate(["mean_value", "row_moment", "column_moment"])
    ]
    label = array_join(col("one_hot").cast("array<string>"), "").alias("one_hot")
    accepted = valid_images.select(
        "image_id", "image_set", lit("ok").alias("status"), *checksums, label
    )
    return accepted.unionByName(
        rejected.select("image_id", "image_set", "status"), allowMissingColumns=True
    )


@job
def digit_convnet_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every valid image with the pretrained convolutional network.

    Writes the predictions, the quarantined images, and accuracy and F1 per image set.
    """
    store = Store.for_job(spark, "digit_convnet_score", data_dir, output_dir)
    tensors = load_tensors(
        read_table(spark, data_dir, "network_weights"), "convnet", CONVNET_SHAPES
    )
    network = ConvNet(**tensors, image_shape=IMAGE_SHAPE, input_scale=1 / WHITE)
    scored = with_predicted_class(
        _load_valid_images(spark, data_dir), class_probabilities(network, "pixels")
    )
    scored = store.write(
        "predictions",
        scored.select("image_id", "image_set", "digit", "prediction", "probability"),
    )
    images = read_table(spark, data_dir, "digit_images")
    store.write_all(
        quarantine=images.withColumn("status", image_validation_error()).filter(
            "status is not null"
        ),
        scores=metrics.classification_scores(
            scored.filter(_has_label()), "digit", "prediction", ["image_set"]
        ),
    )
    return scored.drop("image_set")


@job
def pca_projection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project valid images onto the first two principal components, and save the means, components and variances."""
    store = Store.for_job(spark, "pca_projection", data_dir, output_dir)
    images = _load_valid_images(spark, data_dir)
    pca = store.save("axes", PrincipalAxes.fit(images, "pixels", scale=1 / WHITE))
    return images.withColumns(pca.scores("pixels")).select(
        "image_id", "digit", "pc1", "pc2"
    )


@job
def classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the pretrained linear classifier per image set: accuracy, macro and micro F1, and log loss."""
    loss = metrics.log_loss(col("probabilities")[col("digit")])
    scores = metrics.classification_scores(
        _score_labelled_images(spark, data_dir),
        "digit",
        "prediction",
        ["image_set"],
        loss,
    )
    return scores.withColumnRenamed("n_rows", "n_images")


@job
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained linear classifier's confusion matrix per image set, including zero counts."""
    counts = metrics.confusion_counts(
        _score_labelled_images(spark, data_dir), "digit", "prediction", ["image_set"]
    )
    return counts.withColumnRenamed("n_rows", "n_images")


@job
def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pretrained linear classifier's precision, recall, F1 and support per digit, and their averages."""
    return metrics.class_report(
        _score_labelled_images(spark, data_dir), "digit", "prediction", ["image_set"]
    )


@job
def roc_auc_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained linear classifier's exact one-vs-rest ROC AUC per digit, and the mean per image set."""
    scores = metrics.one_vs_rest_auc(
        _score_labelled_images(spark, data_dir), "digit", "probabilities", ["image_set"]
    )
    return scores.withColumnRenamed("class", "digit")


@job
def adjusted_rand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index between predicted and true digits per image set."""
    scores = metrics.adjusted_rand_index(
        _score_labelled_images(spark, data_dir), "digit", "prediction", ["image_set"]
    )
    return scores.withColumnRenamed("n_rows", "n_images")


def _has_label() -> Column:
    return col("digit").between(0, N_DIGITS - 1)


def _load_valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "digit_images")).filter(
        image_validation_error().isNull()
    )


def _score_labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid labelled images with the linear classifier's class probabilities and prediction."""
    images = read_table(spark, data_dir, "digit_images").filter(
        _has_label() & image_validation_error().isNull()
    )
    return with_predicted_class(
        images, class_probabilities(load_linear_classifier(spark, data_dir), "pixels")
    )

"""Jobs for data splits, cross-validation folds, mini-batches, bootstrap samples and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from fitframe.catalog import job
from fitframe.operators.features import with_class_weights
from fitframe.operators.splits import (
    bootstrap,
    assign_epoch_batches,
    random_split,
    with_stratified_folds,
    with_consecutive_folds,
)
from fitframe.plans.datasets import FOLD_SEED, SEED, load_labelled_loans
from fitframe.runtime.frames import checkpoint
from fitframe.sources.tables import read_table


@job
def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flowers 60/20/20, stratified by species, and return the class distribution of each split."""
    flowers = read_table(spark, data_dir, "flowers").filter("species is not null")
    split_df = random_split(
        flowers, "row_id", {"test": 0.2, "val": 0.25}, SEED, stratify="species"
    )
    counts = split_df.groupBy("split", "species").agg(count("*").alias("n_rows"))
    return counts.withColumn(
        "share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split"))
    )


@job
def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled loan application to one of 5 stratified folds and one of 10 consecutive folds."""
    labels = load_labelled_loans(spark, data_dir).select("id", "loan_status")
    plain_folds_df = with_consecutive_folds(
        labels, "id", 10, FOLD_SEED, name="plain_fold"
    )
    folds_df = with_stratified_folds(
        plain_folds_df, "id", 5, FOLD_SEED, ["loan_status"], name="stratified_fold"
    )
    return folds_df.select("id", "loan_status", "stratified_fold", "plain_fold")


@job
def minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the training images for each of three epochs and assign mini-batches by size (128) and by count (10)."""
    images = (
        read_table(spark, data_dir, "digit_images")
        .filter("image_set = 'train'")
        .select("image_id")
    )
    batches = assign_epoch_batches(
        images, "image_id", epochs=3, batch_size=128, batch_count=10
    )
    return batches.select(
        "epoch", "image_id", "row_no", "batch_by_size", "batch_by_count"
    )


@job
def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add three standard class weights to each labelled loan application to offset class imbalance."""
    labels = load_labelled_loans(spark, data_dir).select("id", "loan_status")
    return with_class_weights(
        labels, "loan_status", ["balanced", "max_ratio", "sqrt_ratio"]
    )


@job
def bootstrap_samples(
    spark: SparkSession, data_dir: str, trees: int = 100
) -> DataFrame:
    """Draw one bootstrap sample of the labelled applications per tree, with class weights balanced per sample."""
    labels = load_labelled_loans(spark, data_dir).select("id", "loan_status")
    samples = checkpoint(
        bootstrap(labels, "id", trees, SEED).withColumnRenamed("sample", "tree")
    )
    counts = samples.groupBy("tree", "loan_status").agg(F.sum("n_draws").alias("n"))
    window = Window.partitionBy("tree")
    class_weight = F.sum("n").over(window) / (count("*").over(window) * col("n"))
    # Safe to broadcast: there are at most two rows per tree.
    weighted = samples.join(
        broadcast(counts.withColumn("class_weight", class_weight)),
        ["tree", "loan_status"],
    )
    weight = (col("n_draws") * col("class_weight")).alias("weight")
    return weighted.select(
        "tree", "id", "loan_status", "n_draws", "class_weight", weight
    )

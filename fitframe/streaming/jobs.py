"""Incremental jobs. Each call processes the files that arrived since the last call with the same ``output_dir``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    isnull,
    stddev_samp,
    to_date,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from fitframe.catalog import job
from fitframe.functions.columns import all_finite
from fitframe.models.scoring import class_probabilities, with_predicted_class
from fitframe.plans.digits import (
    IMAGE_SCHEMA,
    image_validation_error,
    load_linear_classifier,
)
from fitframe.runtime.frames import checkpoint, collect_at_most
from fitframe.runtime.session import get_shared_dir
from fitframe.sources.store import Store
from fitframe.sources.tables import stream_table
from fitframe.streaming.sinks import AppendTable, UpsertTable, run_available_now

WINDOW_SCHEMA = "id string, p_num string, bg_0_00 double, bg_plus_1_00 double"
READING_SCHEMA = """
    reading_id bigint, machine_id bigint, read_at timestamp_ntz, footfall int, temp_mode int, aq int, uss int, cs int,
    voc int, rp int, ip int, temperature int, failed int
"""
MIN_WINDOWS = 3
MAX_DAYS_PER_BATCH = 100_000


@job
def stream_digit_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each new digit image exactly once with the saved linear classifier, and quarantine invalid images."""
    store = _open_store(spark, "stream_digit_scoring", output_dir)
    images_df = stream_table(
        spark, data_dir, "digit_images", IMAGE_SCHEMA, files_per_batch
    )
    images_df = images_df.withColumn("status", image_validation_error())
    probabilities = class_probabilities(
        load_linear_classifier(spark, data_dir), "pixels"
    )
    scored_df = with_predicted_class(images_df.filter("status is null"), probabilities)
    predictions = AppendTable(
        store, "predictions", scored_df.select("image_id", "prediction", "probability")
    )
    quarantine = AppendTable(
        store, "quarantine", images_df.filter("status is not null")
    )
    run_available_now(
        store, predictions=predictions.writer(), quarantine=quarantine.writer()
    )
    return predictions.read()


@job
def stream_forecast_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each participant's least-squares regression of one-hour-ahead glucose on current glucose, and its MSE.

    The state holds only a few running moments per participant, so earlier windows are never reread.
    """
    store = _open_store(spark, "stream_forecast_refit", output_dir)
    x, y = "bg_0_00", "bg_plus_1_00"
    windows_df = stream_table(
        spark, data_dir, "glucose_windows", WINDOW_SCHEMA, files_per_batch
    ).filter(all_finite([x, y]))
    can_fit = (count("*") >= MIN_WINDOWS) & (F.min(x) < F.max(x))
    slope = when(can_fit, try_divide(covar_pop(x, y), var_pop(x)))
    residual_variance = var_pop(y) - slope * covar_pop(x, y)
    regressions_df = windows_df.groupBy("p_num").agg(
        count("*").alias("n_windows"),
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        when(residual_variance < 0, 0.0).otherwise(residual_variance).alias("mse"),
    )
    models = UpsertTable(store, "models", regressions_df, ["p_num"])
    run_available_now(store, models=models.writer())
    return models.read()


@job
def stream_sensor_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily temperature statistics and failure rates per machine, and quarantine readings with no timestamp.

    Each reading must count once, even if duplicated or arbitrarily late. That rules out a watermark, so the stream is
    stateless. Readings are appended to a table partitioned by day, and each batch deduplicates and reaggregates the
    affected days and machines. Replaying a batch after a crash only appends duplicates, which do not change the result.
    """
    store = _open_store(spark, "stream_sensor_stats", output_dir)
    keys = ["machine_id", "reading_date"]
    readings_df = stream_table(
        spark, data_dir, "machine_readings", READING_SCHEMA, files_per_batch
    )
    valid_df = readings_df.filter("read_at is not null").withColumn(
        "reading_date", to_date("read_at")
    )
    valid_df, readings_path = (
        valid_df.select("reading_id", *keys, "temperature", "failed"),
        f"{store.folder}/readings",
    )
    aggregations = [
        count("*").alias("n_readings"),
        count_if(isnull("temperature")).alias("n_missing"),
        avg("temperature").alias("mean_temperature"),
        stddev_samp("temperature").alias("std_temperature"),
        avg(when(col("failed").isin(0, 1), col("failed"))).alias("failure_share"),
    ]
    statistics = UpsertTable(
        store, "statistics", valid_df.groupBy(*keys).agg(*aggregations), keys
    )

    def update_statistics(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df.withColumn("day", unix_date("reading_date")))
        batch_df.hint("rebalance", "day").write.partitionBy("day").mode(
            "append"
        ).parquet(readings_path)
        if days := collect_at_most(
            batch_df.select("day").distinct(), MAX_DAYS_PER_BATCH, "days in one batch"
        ):
            stored_df = spark.read.schema(valid_df.schema).parquet(
                *[f"{readings_path}/day={day}" for (day,) in days]
            )
            affected_df = stored_df.join(
                batch_df.select(*keys).distinct(), keys, "semi"
            ).distinct()
            statistics.upsert(affected_df.groupBy(*keys).agg(*aggregations), batch_id)

    quarantine = AppendTable(store, "quarantine", readings_df.filter("read_at is null"))
    run_available_now(
        store,
        statistics=valid_df.writeStream.foreachBatch(update_statistics),
        quarantine=quarantine.writer(),
    )
    return statistics.read()


def _open_store(spark: SparkSession, job_name: str, output_dir: str | None) -> Store:
    """Open the job's store. Without ``output_dir``, use a new path in the shared directory, so nothing is resumed."""
    root = output_dir or f"{get_shared_dir(spark)}/streams/{uuid.uuid4().hex}"
    return Store(spark, f"{root}/{job_name}")

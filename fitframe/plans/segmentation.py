"""K-means and Gaussian mixture clustering jobs, with elbow and BIC curves for choosing the number of clusters.

Each segmentation job assigns every row a ``cluster``, numbered by descending size, and its scores ``pc1`` and ``pc2``
on the first two principal components for visualization.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, isnotnull, lit, posexplode

from fitframe.catalog import job
from fitframe.functions.columns import (
    all_finite,
    assemble_features,
    double_array_literal,
    is_finite,
)
from fitframe.models.clustering import (
    KMeansModel,
    ClusterFit,
    GaussianMixture,
    KMeans,
    mixture_parameters,
    refine_models,
    sweep,
    oversample_by_distance,
)
from fitframe.models.pca import PrincipalAxes
from fitframe.models.power import fit_power_transforms, apply_power_transforms
from fitframe.operators.features import Categories, Scaler
from fitframe.operators.metrics import with_gradient
from fitframe.operators.profile import profile_nulls
from fitframe.operators.reshape import column_name_at
from fitframe.plans.datasets import (
    CARD_NUMERIC_COLUMNS,
    FLOWER_MEASUREMENT_COLUMNS,
    load_complete_cards,
)
from fitframe.runtime.frames import checkpoint, create_small_dataframe
from fitframe.runtime.training import TrainingSet
from fitframe.sources.store import Store, fingerprint, compute_input_fingerprint
from fitframe.sources.tables import read_table

K_RANGE = range(1, 10)
# The final model assigns the output labels, so it uses a tighter tolerance than the fits for the elbow curve.
FINAL_KMEANS = KMeans(tolerance=1e-6)
POWER_MIXTURE = GaussianMixture(starts=1, max_iterations=500, tolerance=1e-4)
EMPLOYEE_FEATURES = [
    "satisfaction_level",
    "last_evaluation",
    "projects",
    "monthly_hours",
    "tenure_years",
]


@job
def card_kmeans_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment all card holders into four k-means clusters after mean imputation.

    Stores the null profile, the within-cluster sum of squares (WCSS) for 1 to 9 clusters, and the centres and sizes.
    """
    store = Store.for_job(spark, "card_kmeans_segments", data_dir, output_dir)
    cards = _load_cards_and_report_missing(spark, data_dir, store)
    segments = _segment_with_kmeans(
        store, _impute_and_standardize(store, cards, CARD_NUMERIC_COLUMNS), "cust_id", 4
    )
    return segments.select("cust_id", "cluster", "pc1", "pc2")


@job
def flower_kmeans_restarts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment flowers with complete measurements into three clusters, using the best of ten k-means initializations.

    Stores WCSS and log WCSS for 1 to 9 clusters, and the standardized rows with their cluster labels.
    """
    store = Store.for_job(spark, "flower_kmeans_restarts", data_dir, output_dir)
    flowers = read_table(spark, data_dir, "flowers").filter(
        all_finite(FLOWER_MEASUREMENT_COLUMNS)
    )
    segments = _segment_with_kmeans(
        store,
        _impute_and_standardize(store, flowers, FLOWER_MEASUREMENT_COLUMNS),
        "row_id",
        3,
    )
    scaled_cols = [
        col("features")[index].alias(name)
        for index, name in enumerate(FLOWER_MEASUREMENT_COLUMNS)
    ]
    return store.write(
        "rows", segments.select("row_id", *scaled_cols, "cluster", "pc1", "pc2")
    ).drop(*FLOWER_MEASUREMENT_COLUMNS)


@job
def employee_kmeans_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment employees into four k-means clusters using five numeric features.

    Stores WCSS for 1 to 9 clusters, and the cluster centres and sizes.
    """
    store = Store.for_job(spark, "employee_kmeans_segments", data_dir, output_dir)
    employees = read_table(spark, data_dir, "employee_surveys").select(
        "emp_id", *EMPLOYEE_FEATURES
    )
    employees = checkpoint(
        employees.filter(isnotnull("emp_id") & all_finite(EMPLOYEE_FEATURES)).distinct()
    )
    segments = _segment_with_kmeans(
        store, _impute_and_standardize(store, employees, EMPLOYEE_FEATURES), "emp_id", 4
    )
    return segments.select("emp_id", "cluster", "pc1", "pc2")


@job
def card_mixture_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment card holders with complete records using a three-component Gaussian mixture.

    Stores the null profile, BIC and its gradient for 2 to 9 components, and the fitted model.
    """
    store = Store.for_job(spark, "card_mixture_segments", data_dir, output_dir)
    cards = _load_cards_and_report_missing(spark, data_dir, store).filter(
        all_finite(CARD_NUMERIC_COLUMNS)
    )
    segments = _segment_with_gmm(
        store,
        _impute_and_standardize(store, cards, CARD_NUMERIC_COLUMNS),
        "cust_id",
        3,
        range(2, 10),
    )
    return segments.select("cust_id", "cluster", "pc1", "pc2")


@job
def passenger_mixture_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment passengers by label-encoded sex, age and fare using a two-component Gaussian mixture.

    Stores the category encoding, BIC and its gradient for 1 to 9 components, and the fitted model.
    """
    store = Store.for_job(spark, "passenger_mixture_segments", data_dir, output_dir)
    passengers = read_table(spark, data_dir, "passengers").filter(
        all_finite(["age", "fare"])
    )
    encoder = store.save("codes", Categories.fit(passengers, ["sex"]))
    df = _impute_and_standardize(
        store,
        passengers.withColumn("sex_code", encoder.code("sex")),
        ["sex_code", "age", "fare"],
    )
    segments = _segment_with_gmm(store, df, "passenger_id", 2, K_RANGE)
    return segments.select("passenger_id", "sex_code", "cluster", "pc1", "pc2")


@job
def card_power_mixture_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Power-transform the skewed card columns, fit a seven-component Gaussian mixture, and export the cluster labels.

    Stores the null profile, BIC for 2 to 14 components as CSV, and its gradient. The sweep is
    expensive, so its saved result is reused when the input is unchanged.
    """
    store = Store.for_job(spark, "card_power_mixture_submission", data_dir, output_dir)
    cards = _load_cards_and_report_missing(spark, data_dir, store).filter(
        all_finite(CARD_NUMERIC_COLUMNS)
    )
    cache_key = fingerprint(
        compute_input_fingerprint(spark, data_dir, "card_accounts"), POWER_MIXTURE
    )
    transforms = store.load_or_fit(
        "powers",
        cache_key,
        lambda: fit_power_transforms(cards, "cust_id", CARD_NUMERIC_COLUMNS),
    )
    df = checkpoint(
        cards.select("cust_id", apply_power_transforms(transforms).alias("features"))
    )

    def run_sweep() -> dict:
        with TrainingSet(df, "cust_id") as data:
            fits = sweep(data, POWER_MIXTURE, range(2, 15))
            store.export(
                "bic",
                _build_bic_table(spark, data, fits).select(
                    col("k").alias("n_components"), "bic"
                ),
                cache_key,
            )
            return {"fit": fits[7], "axes": _fit_pca(data)}

    sweep_result = store.load_or_fit("sweep", cache_key, run_sweep)
    store.write(
        "bic_gradient",
        with_gradient(store.read_export("bic", cache_key), "n_components", "bic"),
    )
    segments = _assign_clusters(
        store, df, "cust_id", sweep_result["fit"], sweep_result["axes"]
    ).drop("features")
    store.export(
        "submission", segments.select("cust_id", "cluster").toDF("id", "Predicted")
    )
    return segments


@job
def elbow_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the card holders' within-cluster sum of squares for 1 to 9 k-means clusters, and store all centres."""
    store = Store.for_job(spark, "elbow_curve", data_dir, output_dir)
    df = _impute_and_standardize(
        store, read_table(spark, data_dir, "card_accounts"), CARD_NUMERIC_COLUMNS
    )
    with TrainingSet(df, "cust_id") as data:
        fits = _sweep_kmeans(data)
    centres = [
        (k, cluster, mean)
        for k, fit in fits.items()
        for cluster, mean in enumerate(fit.model.means)
    ]
    store.write(
        "centres",
        create_small_dataframe(
            spark, centres, "k int, cluster int, centre array<double>"
        ),
    )
    return _build_elbow_table(spark, data, fits)


@job
def bic_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return BIC and its gradient for Gaussian mixtures of 1 to 9 components, fitted on the complete card accounts.

    Stores every model and exports the sweep as CSV. The result is read back from that export.
    """
    store = Store.for_job(spark, "bic_curve", data_dir, output_dir)
    with TrainingSet(
        _impute_and_standardize(
            store, load_complete_cards(spark, data_dir), CARD_NUMERIC_COLUMNS
        ),
        "cust_id",
    ) as data:
        fits = sweep(data, GaussianMixture(), K_RANGE)
    store.save("mixtures", [fit.model for fit in fits.values()])
    return with_gradient(
        store.export("sweep", _build_bic_table(spark, data, fits)), "k", "bic"
    )


@job
def power_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a Yeo-Johnson transform to make each card column roughly Gaussian, and return one row per finite value.

    Stores the fitted power, mean and standard deviation of each column.
    """
    store = Store.for_job(spark, "power_transform", data_dir, output_dir)
    cards = read_table(spark, data_dir, "card_accounts")
    transforms = store.save(
        "transforms", fit_power_transforms(cards, "cust_id", CARD_NUMERIC_COLUMNS)
    )
    params = [
        (name, transform.power, transform.mean, transform.deviation)
        for name, transform in transforms.items()
    ]
    schema = "feature string, fitted_power double, mean_value double, deviation double"
    store.write("parameters", create_small_dataframe(spark, params, schema))
    arrays_df = cards.select(
        "cust_id",
        assemble_features(CARD_NUMERIC_COLUMNS).alias("raw_value"),
        apply_power_transforms(transforms).alias("new"),
    )
    exploded_df = arrays_df.select(
        "cust_id", posexplode(arrays_zip("raw_value", "new")).alias("position", "cell")
    )
    return exploded_df.filter(is_finite(col("cell.raw_value"))).select(
        "cust_id",
        column_name_at(CARD_NUMERIC_COLUMNS).alias("feature"),
        "cell.raw_value",
        double_array_literal(transform.power for transform in transforms.values())[
            col("position")
        ].alias("fitted_power"),
        col("cell.new").alias("transformed"),
    )


def _load_cards_and_report_missing(
    spark: SparkSession, data_dir: str, store: Store
) -> DataFrame:
    cards = read_table(spark, data_dir, "card_accounts")
    store.write("missing_values", profile_nulls(cards))
    return cards


def _impute_and_standardize(
    store: Store, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the mean-imputed, standardized columns as ``features``, and store the fitted scaler."""
    return df.withColumn(
        "features",
        store.save("scaler", Scaler.fit(df, columns, fill_first=True)).vector(),
    )


def _fit_pca(data: TrainingSet) -> PrincipalAxes:
    return data.fit(PrincipalAxes.learner(data.n_features))


def _segment_with_kmeans(store: Store, df: DataFrame, key: str, k: int) -> DataFrame:
    with TrainingSet(df, key) as data:
        fits = _sweep_kmeans(data)
        final_fit = data.fit(refine_models(data, FINAL_KMEANS, {k: fits[k].model}))[k]
        pca = _fit_pca(data)
    store.write("elbow_curve", _build_elbow_table(store.spark, data, fits))
    return _assign_clusters(store, df, key, final_fit, pca)


def _segment_with_gmm(
    store: Store, df: DataFrame, key: str, k: int, k_values: Sequence[int]
) -> DataFrame:
    with TrainingSet(df, key) as data:
        fits = sweep(data, GaussianMixture(), k_values)
        pca = _fit_pca(data)
    store.write(
        "bic_curve",
        with_gradient(_build_bic_table(store.spark, data, fits), "k", "bic"),
    )
    return _assign_clusters(store, df, key, fits[k], pca)


def _sweep_kmeans(data: TrainingSet) -> dict[int, ClusterFit]:
    """Fit k-means for each k. If the loss increases with k, refit from the k - 1 centres plus a distant point."""
    estimator = KMeans()
    fits = sweep(data, estimator, K_RANGE)
    for k in K_RANGE[1:]:
        if fits[k].loss > fits[k - 1].loss:
            initial_model = KMeansModel(
                data.fit(
                    oversample_by_distance(fits[k - 1].model.means, 1, estimator.seed)
                )
            )
            fits |= data.fit(refine_models(data, estimator, {k: initial_model}))
    return fits


def _assign_clusters(
    store: Store, df: DataFrame, key: str, fit: ClusterFit, pca: PrincipalAxes
) -> DataFrame:
    """Renumber the clusters by descending size (ties by lowest key), store the reordered model, and label the rows."""
    labelled = df.withColumn("cluster", fit.model.label())
    cluster_stats = (
        labelled.groupBy("cluster")
        .agg(count("*").alias("size"), F.min(key).alias("first_key"))
        .collect()
    )
    sizes = {
        row.cluster: row.size
        for row in sorted(cluster_stats, key=lambda row: (-row.size, row.first_key))
    }
    order = [
        *sizes,
        *[cluster for cluster in range(len(fit.model.means)) if cluster not in sizes],
    ]
    model = store.save("model", {"clusters": fit.model.reordered(order), "axes": pca})[
        "clusters"
    ]
    clusters = [
        (new_id, sizes.get(old_id, 0), model.means[new_id])
        for new_id, old_id in enumerate(order)
    ]
    store.write(
        "clusters",
        create_small_dataframe(
            store.spark, clusters, "cluster int, n_rows bigint, centre array<double>"
        ),
    )
    new_cluster_id = lit(np.argsort(order).tolist())[col("cluster")]
    return labelled.withColumns({"cluster": new_cluster_id, **pca.scores("features")})


def _build_elbow_table(
    spark: SparkSession, data: TrainingSet, fits: dict[int, ClusterFit]
) -> DataFrame:
    rows = [
        (k, data.n_rows, fit.loss, math.log(fit.loss) if fit.loss else None)
        for k, fit in fits.items()
    ]
    return create_small_dataframe(
        spark, rows, "k int, n_rows bigint, wcss double, log_wcss double"
    )


def _build_bic_table(
    spark: SparkSession, data: TrainingSet, fits: dict[int, ClusterFit]
) -> DataFrame:
    rows = []
    for k, fit in fits.items():
        n_parameters = mixture_parameters(k, data.n_features)
        rows.append(
            (
                k,
                data.n_rows,
                n_parameters,
                -fit.loss,
                2 * fit.loss + n_parameters * math.log(data.n_rows),
            )
        )
    return create_small_dataframe(
        spark,
        rows,
        "k int, n_rows bigint, n_parameters int, log_likelihood double, bic double",
    )

"""Feature engineering and nearest-neighbor search for loan applications."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from fitframe.catalog import job
from fitframe.operators.features import Featurizer
from fitframe.operators.reshape import column_name_at
from fitframe.operators.similarity import (
    compute_pairwise_distances,
    build_gower_points,
    knn_self_join,
)
from fitframe.operators.splits import random_split, sample_rows
from fitframe.plans.datasets import (
    LOAN_CATEGORICAL_COLUMNS,
    LOAN_NUMERIC_COLUMNS,
    SEED,
    has_binary_label,
    load_labelled_loans,
    loans,
)
from fitframe.runtime.frames import spread
from fitframe.sources.store import (
    Store,
    compute_content_fingerprint,
    compute_input_fingerprint,
)

VAL_FRACTION = 0.3
MAP_SAMPLE_ROWS, MAP_NEIGHBORS = 2000, 500
NEIGHBOR_COLUMNS = ["id", "neighbor_rank", "neighbor_id", "distance"]


def split_applications(applications: DataFrame) -> DataFrame:
    """Add a ``split`` column: a stratified ``train``/``val`` split for labelled rows, and ``test`` for the rest."""
    return random_split(
        applications,
        "id",
        {"val": VAL_FRACTION},
        SEED,
        "loan_status",
        has_binary_label("loan_status"),
    )


def fit_loan_featurizer(applications: DataFrame) -> Featurizer:
    """Fit numeric scaling and categorical encoding on the training split."""
    return Featurizer.fit_by_role(
        applications.filter("split = 'train'"), ["id", "loan_status", "split"]
    )


class LoanFeatures:
    """The persisted feature stage of the loan pipeline, rebuilt only when the input files change."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str | None):
        self.store = Store.for_job(spark, "loans", data_dir, output_dir)
        self._applications = loans(spark, data_dir)
        self._tag = compute_input_fingerprint(
            spark, data_dir, "loan_applications", "train", "test"
        )
        self.sparse = self.store.read_or_build(
            "features", self._tag, self._prepare, partition_by=["split"]
        )
        self.featurizer: Featurizer = self.store.load("preparation", self._tag)

    @property
    def table(self) -> DataFrame:
        """The ``id``, ``split``, ``loan_status`` and dense ``features`` of every application."""
        return self.sparse.withColumn("features", self.featurizer.densified("features"))

    @cached_property
    def training_tag(self) -> str:
        """The fingerprint of the labelled rows. Models depend only on these, so new unlabelled rows cause no refit."""
        return compute_content_fingerprint(
            self._applications.filter(has_binary_label("loan_status"))
        )

    def _prepare(self) -> DataFrame:
        applications = split_applications(self._applications)
        featurizer = self.store.save(
            "preparation", fit_loan_featurizer(applications), self._tag
        )
        self.store.write(
            "unseen_categories", featurizer.categories.unseen(self._applications)
        )
        return spread(applications).select(
            "id", "split", "loan_status", featurizer.sparse_vector().alias("features")
        )


@job
def loan_prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a stratified split, then standardize numeric columns and one-hot encode string columns.

    The featurizer is fitted on the training split. Saves a sparse feature vector per application, the featurizer and
    the categories unseen in training. Returns the vectors in long format, omitting zeros in the one-hot features.
    """
    features = LoanFeatures(spark, data_dir, output_dir)
    exploded = features.sparse.select(
        "id", "split", inline("features")
    ).withColumnRenamed("value", "feature_value")
    return exploded.select(
        "id",
        column_name_at(features.featurizer.names).alias("feature"),
        "split",
        "feature_value",
    )


@job
def loan_map_neighbors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample 2,000 labelled applications and build their 500-nearest-neighbor graph for a 2-D embedding."""
    points = _sample_gower_points(
        data_dir, Store.for_job(spark, "loan_map_neighbors", data_dir, output_dir)
    )
    return knn_self_join(points, MAP_NEIGHBORS).toDF(*NEIGHBOR_COLUMNS)


@job
def loan_gower_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample 2,000 labelled applications and compute their pairwise Gower distances for a 2-D embedding.

    Writes the sample and the 500 nearest neighbors of each sampled row.
    """
    store = Store.for_job(spark, "loan_gower_sample", data_dir, output_dir)
    points = _sample_gower_points(data_dir, store)
    store.write(
        "neighbors", knn_self_join(points, MAP_NEIGHBORS).toDF(*NEIGHBOR_COLUMNS)
    )
    return compute_pairwise_distances(points).toDF("id_a", "id_b", "distance")


@job
def gower_neighbors(
    spark: SparkSession, data_dir: str, k: int = 10, slack: float = 0.0
) -> DataFrame:
    """Find each application's ``k`` nearest neighbors by Gower distance, excluding the application itself.

    The search is exact unless ``slack`` is positive; see ``neighbors.knn_join``.
    """
    points = build_gower_points(
        loans(spark, data_dir), "id", LOAN_NUMERIC_COLUMNS, LOAN_CATEGORICAL_COLUMNS
    )
    return knn_self_join(points, k, slack=slack).toDF(*NEIGHBOR_COLUMNS)


def _sample_gower_points(data_dir: str, store: Store) -> DataFrame:
    sample = store.write(
        "sample",
        sample_rows(
            load_labelled_loans(store.spark, data_dir), "id", MAP_SAMPLE_ROWS, "sample"
        ),
    )
    return build_gower_points(
        sample, "id", LOAN_NUMERIC_COLUMNS, LOAN_CATEGORICAL_COLUMNS
    )

"""Batch scoring of new loan applications with a random forest that is trained once and saved with its featurizer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from fitframe.catalog import job
from fitframe.models.scoring import predicted_value
from fitframe.models.trees.binned import BinnedSet
from fitframe.models.trees.ensembles import BALANCED_PER_SAMPLE, Forest
from fitframe.models.trees.nodes import TreeEnsemble
from fitframe.operators.features import Featurizer
from fitframe.plans.budget import FULL_BUDGET, Budget
from fitframe.plans.datasets import LOAN_COLUMN_TYPES, load_labelled_loans, loans
from fitframe.plans.loan_features import fit_loan_featurizer, split_applications
from fitframe.runtime.frames import spread
from fitframe.sources.csv import read_declared_columns
from fitframe.sources.store import Store, compute_content_fingerprint, fingerprint

FOREST = Forest(trees=100, class_weight=BALANCED_PER_SAMPLE)
JOB_FOLDER = "loan_stored_model_scoring"


@dataclass(frozen=True)
class StoredLoanModel:
    """A trained random forest with its fitted featurizer and training hyperparameters."""

    settings: Forest
    preparation: Featurizer
    forest: TreeEnsemble

    def score(self, applications: DataFrame, stop_on_unseen: bool = False) -> DataFrame:
        """Add comma-separated ``unseen_columns`` and the predicted ``probability`` that ``loan_status`` is 1.

        Categories unseen in training are encoded as all zeros, or raise an error if ``stop_on_unseen`` is set.
        """
        if stop_on_unseen:
            self.preparation.categories.require_seen(applications)
        unseen_columns = array_join(self.preparation.categories.unseen_columns(), ",")
        probability = predicted_value(self.forest, self.preparation.vector())
        return spread(applications).withColumns(
            {"unseen_columns": unseen_columns, "probability": probability}
        )


@job
def loan_stored_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    stop_on_unseen: bool = False,
) -> DataFrame:
    """Score the validation and unlabelled applications with the saved forest, and flag unseen categories.

    Trains only if no saved model matches the labelled rows and settings. Exports probabilities for unlabelled rows.
    """
    store = Store.for_job(spark, JOB_FOLDER, data_dir, output_dir)
    applications = split_applications(loans(spark, data_dir))
    settings = budget.limit_trees(FOREST)
    tag = fingerprint(
        compute_content_fingerprint(load_labelled_loans(spark, data_dir)), settings
    )
    if not store.versions("model", tag):
        store.save("model", _fit_loan_model(applications, settings), tag)
    scored = store.load("model", tag).score(
        applications.filter("split != 'train'"), stop_on_unseen
    )
    scored = store.write(
        "scores",
        scored.select("id", "split", "loan_status", "unseen_columns", "probability"),
    )
    _export_submission(store, scored.filter("split = 'test'"))
    return scored


def score_loan_file(
    spark: SparkSession, path: str, output_dir: str, stop_on_unseen: bool = False
) -> DataFrame:
    """Score CSV files with the latest model in ``output_dir`` and export the predictions. No training data is read."""
    store = Store(spark, f"{output_dir}/{JOB_FOLDER}")
    column_types = {
        name: data_type
        for name, data_type in LOAN_COLUMN_TYPES.items()
        if name != "loan_status"
    }
    scored = store.load("model").score(
        read_declared_columns(spark, path, column_types), stop_on_unseen
    )
    scored = store.write(
        "file_scores", scored.select("id", "unseen_columns", "probability")
    )
    _export_submission(store, scored)
    return scored


def _fit_loan_model(applications: DataFrame, settings: Forest) -> StoredLoanModel:
    featurizer = fit_loan_featurizer(applications)
    with BinnedSet(
        applications.filter("split = 'train'"),
        "id",
        featurizer.vector(),
        label="loan_status",
    ) as binned:
        return StoredLoanModel(
            settings, featurizer, binned.fit(settings.learner(binned))
        )


def _export_submission(store: Store, scored: DataFrame) -> None:
    store.export(
        "submission", scored.select("id", col("probability").alias("loan_status"))
    )

"""Tests for scoring new loan applications with stored models and encoding high-cardinality columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from fitframe.operators.features import Featurizer
from fitframe.plans import loan_features, loan_models, loan_scoring
from fitframe.plans.budget import Budget
from fitframe.plans.datasets import LOAN_CATEGORICAL_COLUMNS, loans
from fitframe.sources.store import Store
from tests.support import auc, fetch, load

MINIMAL_BUDGET = Budget(
    trials=1, forest_trees=3, forest_depth=3, boosted_trees=2, boosted_depth=2
)


def read_applications(data_dir):
    return pq.read_table(f"{data_dir}/loan_applications.parquet").to_pandas(
        integer_object_nulls=True
    )


def test_stored_forest_scores_new_rows_and_standalone_file(spark, small, tmp_path):
    result = fetch(
        loan_scoring.loan_stored_model_scoring(spark, small, str(tmp_path)), "id"
    )
    applications = read_applications(small).set_index("id")
    val = result[result.split == "val"]
    new = applications.loc[result.index]
    train = applications.drop(result.index)
    assert (
        auc(val.loan_status, val.probability) >= 0.78
        and result.probability.between(0, 1).all()
    )
    unseen = pd.DataFrame(
        {
            name: new[name].notna() & ~new[name].isin(train[name])
            for name in LOAN_CATEGORICAL_COLUMNS
        }
    )
    assert list(result.unseen_columns) == [
        ",".join(unseen.columns[mask]) for mask in unseen.to_numpy()
    ]

    csv_rows = new[result.unseen_columns == ""].drop(columns="loan_status").head(20)
    csv_rows.loc[csv_rows.index[0], ["home", "grade"]] = "HOUSEBOAT", "Z"
    csv_rows[csv_rows.columns[::-1]].to_csv(tmp_path / "new.csv")
    scored = fetch(
        loan_scoring.score_loan_file(spark, f"{tmp_path}/new.csv", str(tmp_path)), "id"
    )
    assert list(scored.unseen_columns) == ["home,grade", *[""] * 19]
    assert list(scored.probability[1:]) == list(result.probability[csv_rows.index[1:]])
    with pytest.raises(ValueError, match="grade has the unseen category 'Z'"):
        loan_scoring.score_loan_file(
            spark, f"{tmp_path}/new.csv", str(tmp_path), stop_on_unseen=True
        )


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (loan_scoring.loan_stored_model_scoring, loan_scoring.JOB_FOLDER),
        (loan_models.loan_boost_submission, "loans/boost"),
    ],
)
def test_changing_test_file_does_not_trigger_refit(spark, tiny, tmp_path, job, folder):
    applications = read_applications(tiny)
    results = []
    applications.dropna(subset="loan_status").to_csv(
        tmp_path / "train.csv", index=False
    )
    for n_rows in (5, 9):
        unlabelled = applications[applications.loan_status.isna()].head(n_rows)
        unlabelled.drop(columns="loan_status").to_csv(
            tmp_path / "test.csv", index=False
        )
        results.append(
            fetch(job(spark, str(tmp_path), f"{tmp_path}/output", MINIMAL_BUDGET), "id")
        )
    assert len(results[1]) == len(results[0]) + 4 and results[1].loc[
        results[0].index
    ].equals(results[0])
    assert len(Store(spark, f"{tmp_path}/output/{folder}").versions("model")) == 1


def test_feature_array_size_is_constant_with_high_cardinality_column(
    spark, small, tmp_path
):
    applications = pd.concat([load(small, "loan_applications")] * 22, ignore_index=True)
    applications = applications.assign(
        id=applications.index, intent=[f"reason {n}" for n in applications.index]
    )
    applications.astype({"loan_status": "Int32"}).to_parquet(
        tmp_path / "loan_applications.parquet"
    )
    features_df = loan_features.loan_prepare_features(
        spark, str(tmp_path), f"{tmp_path}/output"
    )
    intents = fetch(features_df.where("feature like 'intent=%'"), "id")
    assert len(intents) > 20_000 and list(intents.feature) == [
        f"intent=reason {n}" for n in intents.index
    ]
    assert (
        Store(spark, f"{tmp_path}/output/loans")
        .read("features")
        .agg(F.max(size("features")))
        .first()[0]
        == 11
    )


def test_sparse_vector_matches_dense_vector(spark, messy):
    df = loans(spark, messy)
    featurizer = Featurizer.fit(
        df.where("id % 2 = 0"), ["age"], ["home", "amount"], ["history_years"]
    )
    vectors = fetch(
        df.select(
            featurizer.vector(), featurizer.densified(featurizer.sparse_vector())
        ).toDF("a", "b")
    )
    np.testing.assert_array_equal(np.stack(vectors.a), np.stack(vectors.b))


def test_neighbor_graph_matches_smallest_pairwise_distances(spark, tiny):
    graph = fetch(loan_features.loan_map_neighbors(spark, tiny), "id", "neighbor_rank")
    pairs = fetch(loan_features.loan_gower_sample(spark, tiny))
    for key, edges in graph.groupby("id"):
        np.testing.assert_allclose(
            edges.distance,
            sorted(pairs.distance[(pairs.id_a == key) | (pairs.id_b == key)]),
        )

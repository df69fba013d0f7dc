"""Tests that check physical query plans for scalability regressions."""

from __future__ import annotations

import re

import pytest

from fitframe.catalog import get_jobs
from fitframe.operators.features import Featurizer
from fitframe.operators.splits import bootstrap, random_split
from fitframe.plans.datasets import loans


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "row_key",
        "roc_auc",
        "value_counts",
        "fold_assignment",
        "minibatches",
        "misclassified_rows",
        "confusion_matrix",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_row_wise_udf(
    spark, tiny, plan_of, name
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BatchEvalPython",
        plan_of(get_jobs()[name](spark, tiny)),
    )


def test_split_and_featurization_plan_is_projection_only(spark, tiny, plan_of):
    split_df = random_split(
        loans(spark, tiny), "id", {"val": 0.3}, seed=1, stratify="grade"
    )
    features_df = Featurizer.fit(split_df, ["age", "income"], ["home"]).transform(
        split_df
    )
    assert not re.search("Exchange|Join|Python|lambda", plan_of(features_df))


def test_wide_table_scan_uses_column_pruning_and_predicate_pushdown(
    spark, tiny, plan_of
):
    plan = plan_of(get_jobs()["regression_metrics"](spark, tiny))
    assert "ReadSchema: struct<p_num:string,bg_0_00:double,bg_plus_1_00:double>" in plan
    assert "PushedFilters: [IsNotNull(bg_0_00), IsNotNull(bg_plus_1_00)]" in plan


@pytest.mark.parametrize(
    "name", ["classifier_scores", "pca_projection", "mlp_regressor_basic"]
)
def test_model_is_applied_once_per_row(spark, tiny, plan_of, name):
    assert plan_of(get_jobs()[name](spark, tiny)).count("<lambda>(") == 1


@pytest.mark.parametrize("name", ["mlp_predict", "prediction_grid", "logits_loss"])
def test_small_model_is_scored_without_python_udfs(spark, tiny, plan_of, name):
    assert not re.search("EvalPython|InArrow", plan_of(get_jobs()[name](spark, tiny)))


def test_bootstrap_uses_sort_merge_join_instead_of_broadcast(spark, plan_of):
    df = spark.range(1000).selectExpr("id", "md5(string(id)) as note")
    assert (
        re.search(r"\w+Join", plan_of(bootstrap(df, "id", 100, seed=1)))[0]
        == "SortMergeJoin"
    )

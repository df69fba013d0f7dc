"""Tests for shared-scan aggregation and model training, using synthetic data with a known signal."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import desc, expr

from fitframe.models import sparse_quadratic
from fitframe.models.linear import CollinearityError, Regression
from fitframe.models.logistic import Logistic
from fitframe.models.moments import Moments
from fitframe.models.perceptron import Perceptron
from fitframe.models.stages import (
    PredictorEstimator,
    FeaturizerEstimator,
    transform_out_of_fold,
)
from fitframe.models.trees import growth
from fitframe.models.trees.binned import BinnedSet
from fitframe.models.trees.edges import ValueCounts
from fitframe.models.trees.ensembles import (
    BALANCED_PER_SAMPLE,
    AdaBoost,
    Booster,
    Forest,
)
from fitframe.models.trees.growth import MAX_MODEL_LEAVES, TreeParams
from fitframe.operators import selection
from fitframe.plans.budget import FULL_BUDGET, QUICK_BUDGET
from fitframe.plans.loan_models import MODEL_FAMILIES
from fitframe.runtime import partials, training
from fitframe.runtime.frames import create_small_dataframe
from fitframe.sources import model_json
from tests.support import fetch

RNG = np.random.default_rng(5)
X = RNG.normal(size=(600, 4)).round(1)
REGRESSION_TARGET = 3 * np.sign(X[:, 0]) + X[:, 1] * X[:, 2] + RNG.normal(size=600)
BINARY_LABELS = (REGRESSION_TARGET + 2 * RNG.normal(size=600) > 1).astype(int)


@pytest.fixture(scope="module")
def table(spark):
    rows = zip(range(600), X, REGRESSION_TARGET, BINARY_LABELS, np.arange(600) % 3)
    return create_small_dataframe(
        spark,
        rows,
        "id long, features array<double>, amount double, flag int, fold int",
    )


def greedy_tree(g, h, depth, l2=0.0, rows=None):
    """Return each row's leaf value from a tree built by exhaustive split search at every node."""
    rows = np.ones(len(X), bool) if rows is None else rows
    splits = (
        [
            rows & (X[:, j] <= value)
            for j in range(4)
            for value in np.unique(X[rows, j])[:-1]
        ]
        if depth
        else []
    )

    def score(mask):
        return g[mask].sum() ** 2 / (h[mask].sum() + l2)

    left = max(splits, key=lambda mask: score(mask) + score(rows & ~mask), default=None)
    if left is None or score(left) + score(rows & ~left) <= score(rows) + 1e-9:
        return rows * -g[rows].sum() / (h[rows].sum() + l2)
    return greedy_tree(g, h, depth - 1, l2, left) + greedy_tree(
        g, h, depth - 1, l2, rows & ~left
    )


@pytest.mark.parametrize(
    ("partitions", "size"), [(5, 8), (5, None), (70, 8), (None, 8)]
)
def test_all_merge_strategies_produce_same_sums(spark, partitions, size):
    def sum_by_parity(block):
        return [
            (parity, (block["id"][block["id"] % 2 == parity].sum(),))
            for parity in (0, 1)
        ]

    requests = [
        partials.AggregationRequest(sum_by_parity, size, finish=finish)
        for finish in (None, lambda shard, sums: -sums[0])
    ]
    results = partials.aggregate(
        spark.range(100, numPartitions=partitions or 3), requests, partitions
    )
    assert results == [{0: (2450,), 1: (2500,)}, {0: -2450, 1: -2500}]


def test_merged_moments_match_mean_imputed_covariance():
    x = np.where(np.random.default_rng(1).random(X.shape) < 0.3, np.nan, X + 1e6)
    x[:100, 0], x[100:200] = np.nan, X[100:200] + 1e6
    merged = Moments.merge(
        [
            Moments.merge([Moments.of(x[:100]), Moments.of(x[100:200])]),
            Moments.of(x[200:]),
        ]
    )
    imputed = np.where(np.isnan(x), np.nanmean(x, axis=0), x)
    assert_allclose(merged.covariance, np.cov(imputed.T, bias=True), atol=1e-8)


def test_only_pcr_and_pls_accept_collinear_features():
    full_rank = Regression(
        Moments.of(np.column_stack([X, REGRESSION_TARGET])), list("abcdy")
    )
    for model in (
        full_rank.on_components(),
        full_rank.partial_least_squares()[0],
        full_rank.descent(0.1, 1e-16)[0],
    ):
        assert_allclose(model.weights, full_rank.least_squares().weights, atol=1e-6)
    x = np.column_stack([X, X[:, 0] - X[:, 1], np.full(600, 0.1)])
    collinear = Regression(
        Moments.of(np.column_stack([x, REGRESSION_TARGET])), list("abcdefy")
    )
    for model in (collinear.on_components(), collinear.partial_least_squares()[0]):
        assert_allclose(
            model.predict(x), full_rank.least_squares().predict(X), atol=1e-9
        )
    with pytest.raises(CollinearityError):
        collinear.least_squares()
    with pytest.raises(RuntimeError, match="within 5 steps"):
        full_rank.descent(max_steps=5)


def test_sparse_solver_raises_at_iteration_limit(monkeypatch):
    problem = np.eye(3), np.array([3.0, -2.0, 1.5]), np.ones(3), np.zeros(3)
    assert_allclose(sparse_quadratic.minimize_sparse_quadratic(*problem), [2, -1, 0.5])
    monkeypatch.setattr(sparse_quadratic, "_MOVES_PER_VARIABLE", 1)
    with pytest.raises(RuntimeError, match="no minimum"):
        sparse_quadratic.minimize_sparse_quadratic(*problem)


def test_regression_trees_match_exact_greedy_reference(table):
    booster = Booster(8, 0.5, TreeParams(depth=3, l2=2.0))
    with BinnedSet(table, "id", label="amount", fold="fold") as data:
        tree, boosted = selection.fit_with_folds(
            data, [Forest.single_tree(TreeParams(depth=4)), booster], folds=1
        )
    ones = np.ones(600)
    train_mask = np.arange(600) % 3 != 0
    assert_allclose(
        tree.model.predict(X), greedy_tree(-REGRESSION_TARGET, ones, 4), atol=1e-5
    )
    assert_allclose(
        tree.by_fold[0].predict(X) * train_mask,
        greedy_tree(-REGRESSION_TARGET, ones, 4, rows=train_mask),
        atol=1e-5,
    )
    margins = np.full(600, REGRESSION_TARGET.mean())
    for _ in range(8):
        margins += 0.5 * greedy_tree(margins - REGRESSION_TARGET, ones, 3, l2=2.0)
    assert_allclose(boosted.model.predict(X), margins, atol=1e-5)


def shared_split_tree(g, h, depth, l2):
    """Return each row's leaf value from a symmetric tree (one split per level) built by exhaustive search."""

    def sum_by_node(nodes):
        return np.bincount(nodes, g), np.bincount(nodes, h) + l2

    leaves = np.zeros(len(X), int)
    for _ in range(depth):
        candidates = [
            2 * leaves + (X[:, j] > value)
            for j in range(4)
            for value in np.unique(X[:, j])[:-1]
        ]
        leaves = max(
            candidates,
            key=lambda nodes: (
                sum_by_node(nodes)[0] ** 2 / sum_by_node(nodes)[1]
            ).sum(),
        )
    return -np.divide(*sum_by_node(leaves))[leaves]


def test_log_loss_boosters_match_exact_greedy_reference(table):
    boosters = [
        Booster(4, 0.5, TreeParams(depth=3, l2=1.5, symmetric=symmetric), "log")
        for symmetric in (False, True)
    ]
    with BinnedSet(table, "id", label="flag") as data:
        fitted = selection.fit_with_folds(data, boosters)
    for result, reference_tree in zip(fitted, (greedy_tree, shared_split_tree)):
        margins = np.full(
            600, np.log(BINARY_LABELS.mean() / (1 - BINARY_LABELS.mean()))
        )
        for _ in range(4):
            p = 1 / (1 + np.exp(-margins))
            margins += 0.5 * reference_tree(p - BINARY_LABELS, p * (1 - p), 3, 1.5)
        assert_allclose(result.model.predict(X), 1 / (1 + np.exp(-margins)), atol=1e-5)


def test_early_stopping_keeps_trees_up_to_best_iteration(table):
    booster = Booster(12, 0.6, TreeParams(depth=2), patience=3)
    with BinnedSet(table, "id", label="amount") as data:
        models = data.train(
            {
                n_trees: replace(booster, trees=n_trees).learner(data)
                for n_trees in (1, 2, 12, 500)
            }
        )
    tree_counts = {n_trees: len(model.trees.roots) for n_trees, model in models.items()}
    assert (tree_counts[1], tree_counts[2]) == (1, 2) and tree_counts[
        12
    ] <= tree_counts[500] < 30
    assert_array_equal(
        models[500].trees.value[: len(models[12].trees.value)], models[12].trees.value
    )


def test_class_weights_are_balanced_per_bootstrap_sample(table):
    forest = Forest(6, TreeParams(min_gain=1e9), class_weight=BALANCED_PER_SAMPLE)
    with BinnedSet(table, "id", label="flag") as data:
        per_sample_fit, global_fit = selection.fit_with_folds(
            data, [forest, replace(forest, class_weight="balanced")]
        )
    assert_allclose(
        per_sample_fit.model.base + 6 * per_sample_fit.model.trees.value, 0.5, atol=1e-6
    )
    assert np.ptp(6 * global_fit.model.trees.value) > 0.01


def test_exceeding_leaf_limit_raises_instead_of_truncating(table, monkeypatch):
    monkeypatch.setattr(growth, "MAX_MODEL_LEAVES", 20)
    with BinnedSet(table, "id", label="amount") as data, pytest.raises(
        ValueError, match="over 20 leaves"
    ):
        data.fit(Forest(3).learner(data))


def test_dominant_value_uses_only_one_bin():
    values = np.concatenate([np.zeros(490_000), RNG.normal(size=10_000)])
    bins = np.searchsorted(
        ValueCounts.merge([ValueCounts.of(values)]).edges(256), values
    )
    assert 250 <= len(set(bins)) <= 256 and (bins == bins[0]).sum() == 490_000
    assert np.sort(np.bincount(bins))[-2] < 2 * 10_000 / 256


def test_bin_edges_use_all_rows_regardless_of_partitioning():
    def compute_edges(values, n_blocks):
        partial_counts = [
            ValueCounts.merge([ValueCounts.of(block)])
            for block in np.array_split(values, n_blocks)
        ]
        return ValueCounts.merge(partial_counts).edges(256)

    assert_array_equal(
        compute_edges(np.append(np.arange(300_000) % 2 * 10.0, [4, np.nan]), 7), [2, 7]
    )
    skewed = RNG.lognormal(0, 3, 300_000) - 5
    assert_array_equal(compute_edges(skewed, 1), compute_edges(np.sort(skewed), 40))


def test_budgeted_trials_vary_and_reflect_applied_limits():
    for family in MODEL_FAMILIES.values():
        sampled = selection.sample_trials(
            QUICK_BUDGET.scale_space(family.base, family.space), QUICK_BUDGET.trials, 42
        )
        trials = [
            QUICK_BUDGET.limit_trees(family.settings(params)) for params in sampled
        ]
        assert (
            len({trial.trees for trial in trials}) > 2
            and len({trial.shape.depth for trial in trials}) > 1
        )
    assert (
        FULL_BUDGET.limit_trees(
            Booster(2000, shape=TreeParams(depth=15, symmetric=True))
        ).shape.depth
        == 11
    )


def test_dart_normalizes_dropped_and_new_tree_weights(table):
    with BinnedSet(table, "id", label="amount") as data:
        model = data.fit(
            Booster(10, 0.5, TreeParams(depth=2), drop_rate=1.0).learner(data)
        )
    # Dropping all previous trees makes the ten trees identical, and their weights sum to that of a single tree.
    expected = REGRESSION_TARGET.mean() + 0.5 * greedy_tree(
        REGRESSION_TARGET.mean() - REGRESSION_TARGET, np.ones(600), 2
    )
    assert_allclose(model.predict(X), expected, atol=1e-5)


def test_adaboost_matches_explicit_reweighting(table):
    with BinnedSet(table, "id", label="flag") as data:
        model = data.fit(AdaBoost(6, 0.8, TreeParams(depth=2)).learner(data))
    y = 2 * BINARY_LABELS - 1
    weights = np.ones(600)
    margins = 0.0
    alpha_sum = 0.0
    for _ in range(6):
        y_pred = np.where(greedy_tree(-y * weights, weights, 2) > 0, 1, -1)
        error = weights[y_pred != y].sum() / weights.sum()
        alpha = 0.8 * np.log((1 - error) / error)
        weights = weights * np.exp(alpha * (y_pred != y))
        margins = margins + alpha * y_pred
        alpha_sum = alpha_sum + alpha
    assert_allclose(
        model.predict(X), 1 / (1 + np.exp(-2 * margins / alpha_sum)), atol=1e-6
    )


def test_tree_params_constrain_tree_growth(table):
    candidates = [
        Booster(1, shape=TreeParams(depth=4, symmetric=True, l2=1.0)),
        Booster(3, shape=TreeParams(depth=3, symmetric=True, l2=1.0, thresholds=1)),
        Forest.single_tree(TreeParams(depth=9, max_leaves=11)),
        Forest.single_tree(TreeParams(depth=9, min_leaf=40)),
        Booster(2, shape=TreeParams(min_gain=1e9)),
        Booster(40, 1.0, TreeParams(depth=4), patience=2),
    ]
    with BinnedSet(table, "id", label="amount") as data:
        (
            symmetric,
            single_threshold,
            leaf_capped,
            large_leaf,
            root_only,
            early_stopped,
        ) = (fit.model for fit in selection.fit_with_folds(data, candidates))
    for level in (slice(2**depth - 1, 2 ** (depth + 1) - 1) for depth in range(4)):
        assert (
            len(
                set(
                    zip(
                        symmetric.trees.feature[level], symmetric.trees.threshold[level]
                    )
                )
            )
            == 1
        )
    splits = {
        split
        for split in zip(
            single_threshold.trees.feature, single_threshold.trees.threshold
        )
        if np.isfinite(split[1])
    }
    assert len(splits) == len(dict(splits)) and len(set(leaf_capped.predict(X))) == 11
    assert np.unique(large_leaf.predict(X), return_counts=True)[1].min() >= 40
    assert len(root_only.trees.left) == 2 and len(early_stopped.trees.roots) < 10
    assert (
        5000
        * FULL_BUDGET.limit_trees(Forest(5000, TreeParams(depth=500))).shape.max_leaves
        <= MAX_MODEL_LEAVES
    )


def test_trees_are_deterministic_under_repartitioning_and_cache_eviction(
    spark, table, monkeypatch
):
    candidates = [
        Forest(5, TreeParams(depth=5), class_weight="balanced"),
        Booster(
            7,
            0.3,
            TreeParams(depth=3, l1=0.1, l2=1.0),
            "log",
            row_share=0.7,
            column_share=0.8,
            drop_rate=0.3,
        ),
    ]

    def fit_and_serialize(rows):
        with BinnedSet(rows, "id", max_bins=16, label="flag") as data:
            return model_json.dumps(
                [fitted.model for fitted in selection.fit_with_folds(data, candidates)]
            )

    def clear_cache_and_aggregate(*args):
        spark.catalog.clearCache()
        return partials.aggregate(*args)

    baseline = fit_and_serialize(table)
    monkeypatch.setattr(training, "VALUES_PER_PARTITION", 300)
    monkeypatch.setattr(training, "_UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(training, "aggregate", clear_cache_and_aggregate)
    monkeypatch.setattr(partials, "MAX_COLLECTED_BYTES", 0)
    assert fit_and_serialize(table.orderBy(desc("id")).repartition(3)) == baseline


@pytest.mark.parametrize(
    ("n_classes", "activation"),
    list(product([None, 2], ["relu", "sigmoid", "tanh", "linear"])),
)
def test_network_gradient_matches_finite_differences(n_classes, activation):
    network = Perceptron(
        (3, 2), n_classes, initialization="he", activation=activation
    ).initial(4)
    args = (
        X[:20],
        BINARY_LABELS[:20],
        [
            np.random.default_rng(0).integers(2, size=(20, units)) * 2.0
            for units in (3, 2)
        ],
    )
    _, gradient = network.loss_and_gradient(*args)
    for derivative, step in zip(gradient, 1e-6 * np.eye(len(gradient))):
        loss_plus, loss_minus = (
            network.moved(delta).loss_and_gradient(*args)[0] for delta in (step, -step)
        )
        assert_allclose(derivative, (loss_plus - loss_minus) / 2e-6, atol=1e-5)


def test_distributed_optimizers_match_local_full_batch_updates(table):
    base = Perceptron(
        (3,), epochs=3, rate=0.1, initialization="xavier", decay=0.5, decay_every=2
    )
    with training.TrainingSet(table, "id", label="amount") as data:
        trained = data.train(
            {
                name: replace(base, optimizer=name).learner(data)
                for name in ("gd", "gd_m", "adam")
            }
        )
    for name, result in trained.items():
        network, first_moment, second_moment = base.initial(4), 0.0, 0.0
        for step, learning_rate in enumerate([0.05, 0.05, 0.025], start=1):
            loss, gradient = (
                value / 600
                for value in network.loss_and_gradient(X, REGRESSION_TARGET, [1.0])
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.999 * second_moment + 0.001 * gradient**2
            adam_update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            network = network.moved(
                -learning_rate
                * {"gd": gradient, "gd_m": first_moment, "adam": adam_update}[name]
            )
            assert_allclose(result.losses[step - 1], loss)
        assert_allclose(result.predict(X), network.predict(X), atol=1e-10)


def test_mini_batch_epoch_reads_each_row_once(table, monkeypatch):
    settings = Perceptron((3,), epochs=2, initialization="he", batches=3, dropout=0.2)
    row_counts = []

    def aggregate_and_count_rows(blocks, requests, *args):
        count_request = partials.AggregationRequest(
            lambda block: [(0, (len(block["row_id"]),))], 8
        )
        *results, count_result = partials.aggregate(
            blocks, [*requests, count_request], *args
        )
        row_counts.append(count_result[0][0])
        return results

    with training.TrainingSet(table, "id", label="amount") as data:
        models_by_seed = data.train(
            {seed: replace(settings, seed=seed).learner(data) for seed in (42, 7)}
        )
        monkeypatch.setattr(training, "aggregate", aggregate_and_count_rows)
        standalone_model = data.fit(settings.learner(data))
    assert (len(row_counts), sum(row_counts)) == (6, 2 * 600)
    assert_allclose(
        standalone_model.predict(X), models_by_seed[42].predict(X), atol=1e-12
    )


@pytest.mark.parametrize("option", ["optimizer", "initialization", "activation"])
def test_unknown_network_options_are_rejected(option):
    with pytest.raises(ValueError, match=f"unknown {option}"):
        Perceptron((3,), **{option: "other"})


def test_batched_search_selects_first_best_candidate_on_tie(table):
    candidates = [Logistic(c=c) for c in (1e-4, 1.0, 1e-3, 1.0)]

    def score_log_likelihood(fitted):
        predictions_df = selection.predict_out_of_fold(table, fitted, ["fold", "flag"])
        return predictions_df.groupBy("candidate", "fold").agg(
            expr("round(avg(ln(output[flag])), 9) as score")
        )

    with training.TrainingSet(table, "id", label="flag", fold="fold") as data:
        result = selection.search(
            data,
            candidates,
            score_log_likelihood,
            3,
            baselines=[Logistic()],
            memory_share=lambda _: 0.1,
        )
    assert result.best == 1 and [len(scores) for scores in result.scores] == [3] * 4
    assert_array_equal(
        result.model.weights, *[baseline.weights for baseline in result.baselines]
    )


def test_sampled_trials_cover_ranges_and_conditional_params():
    subspaces = {
        "a": {"rate": selection.LogUniform(0.01, 100)},
        "b": {"share": selection.Uniform(0, 1)},
    }
    space = {"depth": selection.Integer(1, 4), "kind": selection.Choice(subspaces)}
    trials = selection.sample_trials(space, 40, seed=1)
    assert (
        trials
        == selection.sample_trials(space, 40, seed=1)
        != selection.sample_trials(space, 40, seed=2)
    )
    assert list(np.bincount([trial["depth"] for trial in trials])) == [
        0,
        10,
        10,
        10,
        10,
    ]
    assert all(
        ("rate" in trial, "share" in trial)
        == (trial["kind"] == "a", trial["kind"] == "b")
        for trial in trials
    )
    assert sum(trial.get("rate", 1) < 1 for trial in trials) == 10


def test_pipeline_stages_support_mllib_and_persistence(table, tmp_path):
    df = table.selectExpr(
        "id", "features[0] as x", "string(sign(features[1])) as side", "flag as label"
    )
    featurizer = FeaturizerEstimator(scaled=["x"], categorical=["side"])
    Pipeline(stages=[featurizer, PredictorEstimator(Logistic(c=0.5))]).fit(df).save(
        f"{tmp_path}/model"
    )
    actual = fetch(
        PipelineModel.load(f"{tmp_path}/model")
        .transform(df)
        .select("id", "probabilities"),
        "id",
    )
    mllib_estimator = LogisticRegression(
        regParam=1 / (0.5 * 600), standardization=False, tol=1e-12
    )
    expected = Pipeline(stages=[featurizer, mllib_estimator]).fit(df).transform(df)
    expected = fetch(
        expected.select("id", vector_to_array("probability").alias("probabilities")),
        "id",
    )
    assert_allclose(
        np.stack(actual.probabilities), np.stack(expected.probabilities), atol=1e-5
    )


def test_out_of_fold_transform_fits_only_on_other_folds(table):
    transformed_df = transform_out_of_fold(
        FeaturizerEstimator(scaled=["amount"]), table, folds=3
    )
    result = fetch(
        transformed_df.select(
            "id", "fold", vector_to_array("features")[0].alias("scaled")
        ),
        "id",
    )
    for in_fold in (result.fold == fold for fold in range(3)):
        assert_allclose(
            result.scaled[in_fold],
            (REGRESSION_TARGET[in_fold] - REGRESSION_TARGET[~in_fold].mean())
            / REGRESSION_TARGET[~in_fold].std(),
        )

"""Tests that bound the storage, shuffle and collect sizes of tree models, using synthetic data."""

from __future__ import annotations

import pickle
import time

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from fitframe.models.trees.binned import BinnedSet
from fitframe.models.trees.ensembles import Booster, Forest
from fitframe.models.trees.growth import TreeParams
from fitframe.models.trees.nodes import TreeTable
from fitframe.models.trees.tally import sum_by_cell
from fitframe.runtime import partials, training
from fitframe.runtime.frames import create_small_dataframe
from fitframe.sources.store import Store

WIDE_FEATURES = np.random.default_rng(3).normal(size=(400, 300)).round(1)
BINARY_LABELS = (WIDE_FEATURES[:, 290] > 0).astype(int)


@pytest.fixture(scope="module")
def table(spark):
    rows = zip(
        range(len(WIDE_FEATURES)),
        WIDE_FEATURES,
        BINARY_LABELS,
        WIDE_FEATURES.sum(axis=1),
    )
    return create_small_dataframe(
        spark, rows, "id long, features array<double>, flag int, amount double"
    )


def test_large_model_round_trips_exactly_with_small_json_file(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    trees = TreeTable.leaves(np.random.default_rng(1).normal(size=300_000))
    store.save("model", trees)
    (json_path,) = tmp_path.glob("model/*/model.json")
    assert json_path.stat().st_size < 1000
    for name, values in vars(store.load("model")).items():
        assert_array_equal(values, getattr(trees, name), strict=True)


def test_compact_node_dtypes_support_high_feature_indices(table):
    with BinnedSet(table, "id", label="flag") as data:
        model = data.fit(Forest.single_tree(TreeParams(depth=2)).learner(data))
    assert (
        sum(
            getattr(model.trees, name).itemsize
            for name in ("left", "feature", "threshold", "value")
        )
        == 22
    )
    assert_array_equal(model.predict(WIDE_FEATURES).round(), BINARY_LABELS)


def test_training_stops_scanning_at_max_leaves(table, monkeypatch):
    scans = []

    def spy_aggregate(*args):
        scans.append(args)
        return partials.aggregate(*args)

    with BinnedSet(table, "id", label="amount") as data:
        monkeypatch.setattr(training, "aggregate", spy_aggregate)
        model = data.fit(Forest(3, TreeParams(depth=100, max_leaves=4)).learner(data))
    assert model.trees.n_leaves == 12 and len(scans) == 1 + model.trees.depth


def test_rows_are_binned_before_shuffle(table, monkeypatch):
    shuffled_dtypes = []
    repartition = type(table).repartition

    def spy_repartition(df, *args):
        shuffled_dtypes.extend(df.dtypes)
        return repartition(df, *args)

    monkeypatch.setattr(type(table), "repartition", spy_repartition)
    with BinnedSet(table, "id", label="amount"):
        assert ("bins", "binary") in shuffled_dtypes and "features" not in dict(
            shuffled_dtypes
        )


def test_histogram_serialization_is_compact_and_lossless():
    rng = np.random.default_rng(2)
    histogram = sum_by_cell(
        rng.integers(50_000, size=20_000),
        [rng.normal(size=20_000), np.full(20_000, 300.0), None],
    )
    pickled = pickle.dumps(histogram, pickle.HIGHEST_PROTOCOL)
    assert len(pickled) < 13 * len(histogram[0])
    for actual, expected in zip(pickle.loads(pickled), histogram, strict=True):
        assert_array_equal(actual, expected, strict=True)


def measure_collected_bytes(table, booster, monkeypatch):
    sizes, to_arrow = [], type(table).toArrow

    def spy_to_arrow(df):
        sizes.append((collected := to_arrow(df)).nbytes)
        return collected

    monkeypatch.setattr(type(table), "toArrow", spy_to_arrow)
    with BinnedSet(table, "id", label="flag") as data:
        assert_array_equal(
            data.fit(booster.learner(data)).predict(WIDE_FEATURES).round(),
            BINARY_LABELS,
        )
    return sum(sizes)


def test_boosting_rounds_share_one_histogram_collect_limit(table, monkeypatch):
    assert (
        measure_collected_bytes(table, Booster(3, 0.5, loss="log"), monkeypatch)
        < 1 << 20
    )


def test_dropout_boosting_respects_histogram_collect_limit(table, monkeypatch):
    assert (
        measure_collected_bytes(
            table, Booster(3, 0.5, loss="log", drop_rate=0.5), monkeypatch
        )
        < 1 << 20
    )


def test_dropout_boosting_collect_size_does_not_grow_with_rows_or_partitions(
    table, monkeypatch
):
    booster = Booster(3, 0.5, loss="log", drop_rate=0.5)
    large_df = table.selectExpr(
        "explode(sequence(8 * id, 8 * id + 7)) as id", "features", "flag"
    )
    assert measure_collected_bytes(
        large_df, booster, monkeypatch
    ) < 1.01 * measure_collected_bytes(table, booster, monkeypatch)


def test_partition_count_depends_on_binned_data_size(table, monkeypatch):
    monkeypatch.setattr(training, "VALUES_PER_PARTITION", 5000)
    with BinnedSet(table, "id", label="amount") as data:
        assert data.partitions == 4

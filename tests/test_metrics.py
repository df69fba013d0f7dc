"""Tests that compare metrics with hand-computed values and approximate profiles with exact statistics."""

from __future__ import annotations

import numpy as np
from numpy.testing import assert_allclose
from pyspark.sql.functions import col

from fitframe.operators import metrics
from fitframe.plans.profiling import wide_approx_describe
from fitframe.runtime.frames import create_small_dataframe
from tests.support import fetch, load


def make_predictions_df(spark, **cases):
    rows = [
        (name, *pair)
        for name, (labels, predictions) in cases.items()
        for pair in zip(labels, predictions)
    ]
    return create_small_dataframe(spark, rows, "case string, truth int, output int")


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    df = make_predictions_df(
        spark,
        tied=([0, 1, 0, 1], [1, 1, 2, 3]),
        flipped=([1, 0], [1, 2]),
        alone=([1, 1], [1, 2]),
    )
    scores = fetch(
        metrics.binary_auc(df, col("truth") == 1, "output", ["case"]), "case"
    )
    assert_allclose(scores.auc[["tied", "flipped", "alone"]], [0.625, 0, np.nan])


def test_class_report_includes_label_only_and_prediction_only_classes(spark):
    df = make_predictions_df(spark, only=([0, 0, 0, 1], [0, 0, 2, 0]))
    report = fetch(metrics.class_report(df, "truth", "output"), "class_name")
    assert report.support.to_dict() == {
        "0": 3,
        "1": 1,
        "2": 0,
        "macro": 4,
        "weighted": 4,
    }
    assert_allclose(report.f1_score, [2 / 3, 0, 0, 2 / 9, 0.5])
    counts = fetch(metrics.confusion_counts(df, "truth", "output"), "truth", "output")
    assert list(counts.n_rows) == [2, 0, 1, 1, 0, 0, 0, 0, 0]


def test_adjusted_rand_ignores_relabeling_and_handles_trivial_clusterings(spark):
    df = make_predictions_df(
        spark,
        renamed=([0, 0, 1], [7, 7, 3]),
        crossed=([0, 0, 1, 1], [0, 1, 0, 1]),
        single=([4], [5]),
        same=([1, 1], [2, 2]),
    )
    scores = fetch(
        metrics.adjusted_rand_index(df, "truth", "output", ["case"]), "case"
    ).adjusted_rand
    assert_allclose(scores[["renamed", "crossed", "single", "same"]], [1, -0.5, 1, 1])


def test_r2_can_be_negative_and_is_null_for_constant_target(spark):
    df = make_predictions_df(
        spark, poor=([0, 2, None], [4, 2, 1]), constant=([3, 3], [3, 4])
    )
    scores = fetch(metrics.regression_scores(df, "truth", "output", ["case"]), "case")
    assert_allclose(scores.loc["poor"], [2, 8, np.sqrt(8), 2, -7])
    assert np.isnan(scores.r2["constant"])


def test_approximate_profile_is_within_error_bounds(spark, data_dir):
    windows = load(data_dir, "glucose_windows").select_dtypes("float")
    result = fetch(wide_approx_describe(spark, data_dir), "column_name")
    assert set(result.index) == set(windows)
    for name, row in result.iterrows():
        values = windows[name].dropna()
        assert_allclose(
            [row.n_present, row.min_value, row.max_value],
            [len(values), values.min(), values.max()],
        )
        assert abs(row.n_distinct - values.nunique()) <= 0.05 * values.nunique()
        for probability, quartile in {
            0.25: row.q25,
            0.5: row.q50,
            0.75: row.q75,
        }.items():
            assert (values < quartile).sum() <= (probability + 0.002) * len(values) + 1
            assert (values <= quartile).sum() >= (probability - 0.002) * len(values) - 1

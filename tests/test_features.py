"""Tests for column functions, fitted transforms and profiling on small synthetic tables with edge cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import array, lit

from fitframe.functions import arrays
from fitframe.functions.columns import (
    at_most_indicator,
    double_array_literal,
    string_array_literal,
)
from fitframe.models.power import fit_power_transforms, apply_power_transforms
from fitframe.operators import profile
from fitframe.operators.features import (
    Categories,
    Dictionary,
    Featurizer,
    Scaler,
    with_class_weights,
)
from fitframe.operators.reshape import parse_lag_columns
from fitframe.runtime.frames import collect_at_most, create_small_dataframe
from tests.support import fit_yeo_johnson_power, fetch, yeo_johnson

NAN, INF = float("nan"), float("inf")
INCOME, STAGE = "Income (k$).`net`", "T Stage "


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        (1, 1.0, 0.1, None, "b", 10),
        (2, 3.0, 0.1, NAN, "B", 9),
        (3, INF, 0.1, None, None, 10),
        (4, None, 0.1, INF, "", None),
    ]
    schema = "id int, a double, constant double, empty double, b string, code int"
    return create_small_dataframe(spark, rows, schema).toDF(
        "id", INCOME, "constant", "empty", STAGE, "code"
    )


def column(df, expression):
    return [row[0] for row in df.orderBy("id").select(expression).collect()]


def test_scaler_handles_missing_values_constants_and_special_column_names(table):
    scaler = Scaler.fit(table, [INCOME, "constant", "empty"])
    assert_allclose(
        column(table, scaler.vector()), [[-1, 0, 0], [1, 0, 0], [0, 0, 0], [0, 0, 0]]
    )
    assert column(table, scaler.filled(INCOME)) == [1, 3, 2, 2] and set(
        column(table, scaler.filled("empty"))
    ) == {None}
    assert_allclose(
        column(table, scaler.unscaled(INCOME, scaler.scaled(INCOME))), [1, 3, 2, 2]
    )
    assert_allclose(
        Scaler.fit(table, [INCOME], fill_first=True).deviations, np.sqrt(0.5)
    )


def test_single_scan_stats_preserve_precision_on_wide_table(spark):
    rng = np.random.default_rng(1)
    values = np.where(rng.random((300, 120)) < 0.3, NAN, rng.normal(size=(300, 120)))
    values[:, 0], values[:, 1], values[:, 2], values[5, 2], values[:200, 3] = (
        0.1,
        NAN,
        NAN,
        7.0,
        -INF,
    )
    values[:, 4] += 1e9
    pdf = pd.DataFrame(values).add_prefix("x.")
    wide_df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(3)
    stats = profile.compute_global_stats(wide_df, list(pdf))
    cleaned = pdf.replace(-INF, NAN)
    expected = [
        cleaned.count(),
        cleaned.isna().sum(),
        cleaned.mean(),
        cleaned.std(),
        cleaned.min(),
        cleaned.max(),
    ]
    assert_allclose(
        fetch(stats, "feature").loc[list(pdf)].astype(float).T,
        expected,
        rtol=1e-6,
        atol=1e-12,
    )
    assert profile.compute_global_stats(wide_df.limit(0), list(pdf)).isEmpty()
    scaler = Scaler.fit(wide_df, list(pdf))
    assert (
        scaler.means[0] == 0.1
        and np.isnan(scaler.means[1])
        and list(scaler.deviations[:3]) == [1, 1, 1]
    )


def test_categories_sort_strings_by_code_point_and_numbers_by_value(table):
    categories = Categories.fit(table.where("id < 4"), [STAGE, "code"])
    assert categories.levels == {STAGE: ["B", "b"], "code": ["9", "10"]}
    assert column(table, categories.code(STAGE)) == [1, 0, None, None]
    assert column(table, categories.vector()) == [
        [0, 1, 0, 1],
        [1, 0, 1, 0],
        [0, 0, 0, 1],
        [0, 0, 0, 0],
    ]
    assert list(categories.indicators("code", drop_first=True)) == ["code=10"]
    assert categories.unseen(table).collect() == [(STAGE, "", 1)]


def test_one_hot_encodes_high_cardinality_column(spark):
    vectors = column(spark.range(71), Categories.fit(spark.range(70), ["id"]).vector())
    assert_allclose(vectors, np.eye(71, 70))


def test_featurizer_assembles_column_groups_in_order(table):
    featurizer = Featurizer.fit(table, [INCOME], ["code"], ["constant"])
    assert featurizer.names == [INCOME, "code=9", "code=10", "constant"]
    assert_allclose(column(table, featurizer.vector())[0], [-1, 0, 1, 0.1])


def test_dictionary_encodes_by_first_occurrence_and_flags_unknown_values(spark, table):
    lines = create_small_dataframe(
        spark, [(2, "b,x,"), (0, "x"), (1, "")], "line_no long, line_text string"
    )
    dictionary = Dictionary.from_lines(lines, extra=["z"])
    assert dictionary.entries == ["x", "b", "x", "z"] and column(
        table, dictionary.code(STAGE)
    ) == [2, -1, 0, -1]


def test_class_weights_balance_classes(table):
    weighted_df = with_class_weights(table, "code", ["balanced", "max_ratio"])
    assert column(weighted_df, array("balanced", "max_ratio")) == [
        [0.75, 1],
        [1.5, 2],
        [0.75, 1],
        [None, None],
    ]
    with pytest.raises(ValueError, match="unknown class weighting"):
        with_class_weights(table, "code", ["even"])


def test_profiling_handles_constant_and_empty_columns(table):
    summary = fetch(profile.describe(table), "column_name")
    assert_allclose(
        summary.loc[INCOME, "n_present":].astype(float),
        [2, 2, 2, 2, np.sqrt(2), 1, 1.5, 2, 2.5, 3],
    )
    assert (
        summary.loc["empty", "mean_value":].isna().all()
        and summary.n_distinct[STAGE] == 3
    )
    bins = fetch(
        profile.compute_density_histogram(table, ["constant", "empty"], bins=4),
        "column_name",
        "bin",
    )
    assert list(bins.n_rows) == [0, 0, 4, 0]
    assert_allclose((bins.density * (bins.upper_edge - bins.lower_edge)).sum(), 1)
    assert (
        profile.describe(table.select("id")).count()
        == profile.describe(table.select(STAGE)).count()
        == 1
    )


def test_enforces_key_constraints_and_collect_limit(table):
    profile.require_unique(table, "id")
    for name in ("constant", STAGE):
        with pytest.raises(ValueError, match="is not a key"):
            profile.require_unique(table, name)
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(table.select("id"), 3, "things")


def test_array_functions_handle_extreme_scores_and_ties(spark):
    scores = double_array_literal([1e4, -1e4, 1e4])
    texts = ["it's", "\\", "${x}", "\U0001f600", ""]
    result_df = spark.range(1).select(
        arrays.softmax(scores),
        arrays.argmax(scores),
        arrays.apply_activation(scores, "sigmoid"),
        arrays.one_hot(lit(3), 3),
        at_most_indicator(lit(None), 1),
        string_array_literal(texts),
    )
    assert result_df.first() == ([0.5, 0, 0.5], 0, [1, 0, 1], [0, 0, 0], 0, texts)


def test_parses_both_lag_column_name_formats():
    names = ["id", "p_num", "bg_plus_1_00", "bg+1:00", "hr_1_05", "bg-0:10"]
    assert parse_lag_columns(names) == {"hr_1_05": ("hr", 65), "bg-0:10": ("bg", 10)}


def test_power_transforms_handle_mixed_sign_negative_constant_and_extreme_columns(
    spark,
):
    samples = np.random.default_rng(0).exponential(size=400)
    pdf = pd.DataFrame(
        {
            "mixed": samples - 1,
            "negative": -9 * samples,
            "constant": 0.3,
            "narrow": 1000 + samples,
        }
    )
    df = spark.createDataFrame(pdf.assign(id=range(400)))
    transforms = fit_power_transforms(df, "id", list(pdf))
    result = dict(
        zip(transforms, np.transpose(column(df, apply_power_transforms(transforms))))
    )
    for name in ("mixed", "negative"):
        reference = yeo_johnson(pdf[name], transforms[name].power)
        assert abs(transforms[name].power - fit_yeo_johnson_power(pdf[name])) < 2e-4
        assert_allclose(
            [transforms[name].mean, transforms[name].deviation],
            [reference.mean(), reference.std()],
        )
        assert_allclose(
            result[name], (reference - reference.mean()) / reference.std(), atol=1e-9
        )
        extrapolated = (
            yeo_johnson([-50, 50], transforms[name].power) - reference.mean()
        ) / reference.std()
        assert_allclose(transforms[name].predict(np.array([-50.0, 50.0])), extrapolated)
    assert transforms["constant"].power == 1 and not result["constant"].any()
    assert transforms["narrow"].power < -100 and list(
        result["narrow"].argsort()
    ) == list(samples.argsort())
    assert_allclose(
        [result["narrow"].mean(), result["narrow"].std()], [0, 1], atol=1e-9
    )

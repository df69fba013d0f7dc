"""Check jobs against hand-computed results on small synthetic inputs."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from fitframe.catalog import get_jobs
from fitframe.plans.datasets import CARD_NUMERIC_COLUMNS

LN2, LN3 = math.log(2), math.log(3)


@pytest.fixture
def run(spark, tiny, tmp_path):
    """Return a job runner that takes input tables as column-to-values dicts; omitted columns are null."""

    def run_job(name, **tables):
        for table, columns in tables.items():
            rows = [
                dict(zip(columns, values))
                for values in zip(*columns.values(), strict=True)
            ]
            schema = pq.read_schema(f"{tiny}/{table}.parquet")
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{table}.parquet"
            )
        return sorted(
            map(tuple, get_jobs()[name](spark, str(tmp_path)).collect()), key=repr
        )

    return run_job


def network(prefix, **tensors):
    return {
        "tensor_name": [f"{prefix}.{name}" for name in tensors],
        "dims": [np.shape(values) for values in tensors.values()],
        "weights": [np.ravel(values).astype(float) for values in tensors.values()],
    }


# The three species probabilities are in the ratio 2^max(length, 0) : 3^max(width, 0) : 1.
SEPAL_NETWORK = network(
    "flower_mlp", w1=np.eye(5, 2) * [LN2, LN3], b1=[0] * 5, w2=np.eye(3, 5), b2=[0] * 3
)
FLOWERS = {
    "row_id": [1, 2, 3, 4],
    "sepal_length": [2.0, 1.0, -1.0, None],
    "sepal_width": [1.0, 2.0, 0.0, 1.0],
    "species": ["alborina", "alborina", "zanthera", "meravel"],
}


def test_group_stats_and_sigma_outliers(run):
    # Fifteen zeros and one 16 give a mean of 1 and a sample standard deviation of 4.
    flowers = {
        "row_id": range(17),
        "species": ["a"] * 16 + [None],
        "petal_width": [0.0] * 15 + [16.0, 99.0],
    }
    statistics = {row[1]: row[2:] for row in run("group_stats", flowers=flowers)}
    assert len(statistics) == 4 and statistics["sepal_width"] == (
        0,
        None,
        None,
        None,
        None,
    )
    assert statistics["petal_width"] == approx((16, 1, 4, 0, 16))
    assert run("sigma_outliers") == [(15, "petal_width", "a", 16, approx(3.75))]


def test_value_counts(run):
    rows = run(
        "value_counts",
        loan_applications={
            "id": range(5),
            "home": ["own", "rent", "rent", "OWN", None],
        },
    )
    assert rows == [
        ("home", "OWN", 1, 0.25, 2),
        ("home", "own", 1, 0.25, 3),
        ("home", "rent", 2, 0.5, 1),
    ]


def test_class_share_histogram(run):
    passengers = {
        "passenger_id": range(5),
        "survived": [0, 1, 1, 0, None],
        "age": [0.0, 0.5, 1.9, 40.0, 90.0],
    }
    assert run("class_share_histogram", passengers=passengers) == [
        ("age", 0, 0, 1, 1 / 3),
        ("age", 0, 1, 2, 2 / 3),
        ("age", 19, 0, 1, 1.0),
        ("age", 19, 1, 0, 0.0),
    ]


def test_linear_objective(run):
    # All columns standardize to -1 and 1, so the predictions are -0.9 and 1.1, and both residuals are 0.1.
    rows = run(
        "linear_objective",
        card_accounts={"cust_id": "ab", **dict.fromkeys(CARD_NUMERIC_COLUMNS, [1, 3])},
    )
    actual = {row[:2]: row[2:] for row in rows}
    assert actual["none", "balance"] == approx((0.005, 0)) and actual[
        "lasso", "intercept"
    ] == approx((0.015, 0.1))
    assert actual["ridge", "balance"] == approx((0.006, 0.002)) and actual[
        "lasso", "balance"
    ] == approx((0.015, 0.01))


def test_digit_scoring_and_one_vs_rest_auc(run):
    # Digit 1 is 9 times as likely as each other digit if the first pixel is white, and equally likely if it is black.
    weights = np.zeros((10, 784))
    weights[1, 0] = math.log(9)
    pixels = [[first_pixel] + [0] * 783 for first_pixel in (255, 0, 0, 0)]
    images = {
        "image_id": range(4),
        "image_set": ["test"] * 4,
        "digit": [1, 1, 0, 2],
        "pixels": pixels,
    }
    rows = run(
        "roc_auc_ovr",
        digit_images=images,
        network_weights=network("digit_linear", w=weights, b=[0] * 10),
    )
    expected = [(0, 1, 3, 2 / 3), (1, 2, 2, 3 / 4), (2, 1, 3, 2 / 3)]
    assert [row[1:] for row in rows] == [approx((*row, 25 / 36)) for row in expected]
    assert run("stream_digit_scoring")[:2] == [(0, 1, approx(0.5)), (1, 0, approx(0.1))]


def test_roc_auc_includes_all_null_score_columns(run):
    applications = {
        "id": range(4),
        "loan_status": [0, 0, 1, 1],
        "age": [20, 30, 30, 40],
        "amount": [5, *[None] * 3],
    }
    rows = {
        name: metrics
        for name, *metrics in run("roc_auc", loan_applications=applications)
    }
    assert len(rows) == 7
    assert (rows["age"], rows["amount"], rows["interest_rate"]) == (
        [2, 2, 0.875],
        [0, 1, None],
        [0, 0, None],
    )


def test_logits_loss(run):
    logits = [[0, 0], [2.0**100] * 4, [1, 2], [0, math.nan], None, [5, 5]]
    rows = run(
        "logits_loss",
        embeddings={
            "vec_id": range(6),
            "embedding": logits,
            "label": [1, 1, 2, 1, -1, None],
        },
    )
    mean_loss = approx((math.log(2) + math.log(4)) / 2)
    assert rows == [
        ("-1", 0, 1, None),
        ("1", 2, 1, mean_loss),
        ("2", 0, 1, None),
        ("all", 2, 4, mean_loss),
    ]


def test_bootstrap_samples_match_labeled_row_count_and_balance_class_weights(run):
    rows = run(
        "bootstrap_samples",
        loan_applications={"id": [9, 3, 5, 7], "loan_status": [0, 0, 1, None]},
    )
    for tree in range(100):
        sample = [row for row in rows if row[0] == tree]
        classes = {row[2] for row in sample}
        assert sum(row[3] for row in sample) == 3
        assert all(
            sum(row[5] for row in sample if row[2] == label) == approx(3 / len(classes))
            for label in classes
        )


def test_mlp_predict_probabilities_from_stored_weights(run):
    rows = run("mlp_predict", flowers=FLOWERS, network_weights=SEPAL_NETWORK)
    assert [row[4] for row in rows] == ["alborina", "meravel", "alborina", None]
    assert [row[1:4] for row in rows[:3]] == [
        approx(np.divide(odds, sum(odds))) for odds in ([4, 3, 1], [2, 9, 1], [1, 1, 1])
    ]


def test_misclassified_rows(run):
    assert run(
        "misclassified_rows", flowers=FLOWERS, network_weights=SEPAL_NETWORK
    ) == [
        (2, 1.0, 2.0, "alborina", "meravel", approx(3 / 4), 2),
        (3, -1.0, 0.0, "zanthera", "alborina", approx(1 / 3), 2),
    ]


def test_prediction_grid_is_complete_and_rejects_oversized_ranges(run):
    flower = {"row_id": [1], "sepal_length": [2.0], "sepal_width": [1.0]}
    grid = {
        row[:2]: row[2:]
        for row in run("prediction_grid", flowers=flower, network_weights=SEPAL_NETWORK)
    }
    assert len(grid) == 200 * 200
    assert (grid[100, 100], grid[0, 100]) == (
        (2, 1, "alborina", approx(1 / 2)),
        (1, 1, "meravel", approx(1 / 2)),
    )
    with pytest.raises(ValueError, match="sepal_length from 2.0 to 999.0"):
        run(
            "prediction_grid",
            flowers={
                "row_id": [1, 2],
                "sepal_length": [2.0, 999.0],
                "sepal_width": [1.0, 999.0],
            },
        )


def test_stream_sensor_stats(run):
    timestamps = [datetime(2030, 1, day, 23) for day in (1, 1, 1, 1, 2)] + [None]
    readings = {
        "reading_id": [1, 1, 2, 3, 4, 5],
        "machine_id": [7] * 6,
        "read_at": timestamps,
    }
    readings |= {
        "temperature": [10, 10, 14, None, 9, 1],
        "failed": [1, 1, 0, None, None, 1],
    }
    assert run("stream_sensor_stats", machine_readings=readings) == [
        (7, date(2030, 1, 1), 3, 1, 12.0, approx(math.sqrt(8)), 0.5),
        (7, date(2030, 1, 2), 1, 0, 9.0, None, None),
    ]


def test_stream_forecast_refit(run):
    windows = {
        "id": "abcd",
        "p_num": "pppq",
        "bg_0_00": [0.0, 1.0, 2.0, 5.0],
        "bg_plus_1_00": [0.0, 3.0, 0.0, 5.0],
    }
    rows = run("stream_forecast_refit", glucose_windows=windows)
    assert rows == [
        ("p", 3, approx(0), approx(1), approx(2)),
        ("q", 1, None, None, None),
    ]

"""Result comparison helpers and single-machine reference implementations."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from fractions import Fraction
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, replacing infinities with NaN."""
    pdf = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()
    floats = pdf.select_dtypes("float")
    return pd.concat(
        [pdf.drop(columns=floats.columns), floats.where(np.isfinite(floats))], axis=1
    )[pdf.columns]


def fetch(df: DataFrame, *keys: str) -> pd.DataFrame:
    """Collect a DataFrame to pandas, indexed by ``keys`` if given. Key values must be unique."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(keys), verify_integrity=True).sort_index() if keys else pdf
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing a float tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    order = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.sort_by(order), expected.sort_by(order)
    ):
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def shuffle_by_hash(pdf: pd.DataFrame, key: str, seed: int | str) -> pd.DataFrame:
    """Shuffle rows deterministically by sorting on the MD5 hash of ``seed:key``."""
    return pdf.sort_values(
        key,
        key=lambda keys: keys.map(
            lambda k: hashlib.md5(f"{seed}:{k}".encode()).hexdigest()
        ),
    )


def split_holdout(
    pdf: pd.DataFrame, key: str, seed: int, holdout_fraction: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split rows into training and holdout sets."""
    shuffled = shuffle_by_hash(pdf, key, seed)
    n_holdout = math.ceil(Fraction(holdout_fraction) * len(pdf))
    return shuffled.iloc[n_holdout:], shuffled.iloc[:n_holdout]


def standardize(
    train: pd.DataFrame, pdf: pd.DataFrame, columns: Sequence[str], fill_first=True
) -> np.ndarray:
    """Mean-impute and standardize ``pdf`` using statistics from ``train``."""
    x_train = train[list(columns)].astype(float)
    stddevs = (
        (x_train.fillna(x_train.mean()) if fill_first else x_train)
        .std(ddof=0)
        .where(x_train.nunique() > 1, 1.0)
    )
    return ((pdf[list(columns)] - x_train.mean()) / stddevs).fillna(0.0).to_numpy(float)


def predict_ridge(
    train: pd.DataFrame,
    pdf: pd.DataFrame,
    columns: Sequence[str],
    target: str,
    reg_param: float,
):
    """Fit ridge regression on the standardized ``train`` columns and return predictions for ``pdf``."""
    x = standardize(train, train, columns)
    y = train[target].to_numpy()
    weights = np.linalg.solve(
        x.T @ x / len(x) + 2 * reg_param * np.eye(x.shape[1]),
        x.T @ (y - y.mean()) / len(x),
    )
    return standardize(train, pdf, columns) @ weights + y.mean()


def compute_pca_scores(x: np.ndarray) -> np.ndarray:
    """Project ``x`` onto its first two principal components."""
    axes = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)[2][:2]
    return (x - x.mean(axis=0)) @ np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    ).T


def r_squared(y_true: pd.Series, y_pred: pd.Series) -> float:
    """Return the coefficient of determination (R-squared)."""
    return 1 - np.mean((y_true - y_pred) ** 2) / np.var(y_true)


def auc(y_true: pd.Series, y_score: pd.Series) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs."""
    positive = np.asarray(y_score[y_true == 1])[:, None]
    negative = np.asarray(y_score[y_true == 0])
    return np.mean((positive > negative) + (positive == negative) / 2)


def yeo_johnson(values: Sequence[float], power: float) -> np.ndarray:
    """Apply the Yeo-Johnson transform without standardization. ``power`` must not be 0 or 2."""
    x = np.asarray(values, float)
    exponents = np.where(x >= 0, power, 2 - power)
    return np.sign(x) * ((1 + np.abs(x)) ** exponents - 1) / exponents


def fit_yeo_johnson_power(
    values: Sequence[float], low: float = -3.1, high: float = 30.0
) -> float:
    """Find the maximum likelihood Yeo-Johnson power by ternary search."""
    mean_signed_log = np.mean(np.sign(values) * np.log1p(np.abs(values)))
    while high - low > 1e-6:
        left, right = low + (high - low) / 3, high - (high - low) / 3
        ll_left, ll_right = (
            (p - 1) * mean_signed_log - np.log(yeo_johnson(values, p).std())
            for p in (left, right)
        )
        low, high = (left, high) if ll_left < ll_right else (low, right)
    return low

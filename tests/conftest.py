"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from fitframe.runtime.session import build_session
from tests.messy import write_messy_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Disable coalescing so that even small test tables span multiple partitions after every shuffle.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    """Tables of about 150 rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    """Tables of about 1,500 rows, enough to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tiny, small, tmp_path_factory) -> str:
    """Tables with nulls, NaN, infinities, edge-case strings and a skewed group of duplicates, shuffled across files."""
    output_dir = tmp_path_factory.mktemp("messy")
    write_messy_copy(Path(tiny), Path(small), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["small", "messy"])
def data_dir(request) -> str:
    """Parametrize a test over the ``small`` and ``messy`` datasets."""
    return request.getfixturevalue(request.param)

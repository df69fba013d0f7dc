"""Check every job that has an equivalent SQL query against DuckDB, on both the provided and messy datasets."""

from __future__ import annotations

import pytest

from fitframe.catalog import load_equivalent_sql, get_jobs
from tests.support import assert_same_rows, run_sql

SQL_STATEMENTS = load_equivalent_sql()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_equivalent_sql(spark, data_dir, name):
    assert_same_rows(
        get_jobs()[name](spark, data_dir).toArrow(),
        run_sql(data_dir, SQL_STATEMENTS[name]),
    )

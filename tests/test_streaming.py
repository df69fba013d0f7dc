"""Check that streaming jobs match the batch result regardless of micro-batch boundaries, restarts and crashes."""

from __future__ import annotations

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fitframe.catalog import load_equivalent_sql
from fitframe.streaming import jobs, sinks
from tests.support import assert_same_rows, run_sql


def write_stream_files(source_dir, table, stream_dir, parts):
    """Shuffle a table, split it into five parts and write the requested parts as new stream input files."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    permutation = np.random.default_rng(0).permutation(rows.num_rows)
    (stream_dir / f"{table}.parquet").mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(
            rows.take(permutation[part::5]),
            stream_dir / f"{table}.parquet/{part}.parquet",
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_digit_scoring, "digit_images"),
        (jobs.stream_forecast_refit, "glucose_windows"),
        (jobs.stream_sensor_stats, "machine_readings"),
    ],
)
def test_restarts_do_not_drop_or_duplicate_rows(
    spark, messy, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    shutil.copytree(
        f"{messy}/network_weights.parquet", tmp_path / "network_weights.parquet"
    )
    for new_parts in ([0, 1], [2, 3, 4], []):
        write_stream_files(messy, table, tmp_path, new_parts)
        result = job(spark, str(tmp_path), f"{tmp_path}/output", files_per_batch=1)
    assert_same_rows(
        result.toArrow(), run_sql(messy, load_equivalent_sql()[job.__name__])
    )


def test_batch_replay_after_crash_is_idempotent(spark, messy, tmp_path, monkeypatch):
    write_stream_files(messy, "machine_readings", tmp_path, range(5))
    job_args = (spark, str(tmp_path), f"{tmp_path}/output", 2)
    original_upsert = sinks.UpsertTable.upsert

    def crash_after_upsert(table, updates_df, batch_id):
        original_upsert(table, updates_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks.UpsertTable, "upsert", crash_after_upsert)
        jobs.stream_sensor_stats(*job_args)
    result = jobs.stream_sensor_stats(*job_args)
    assert_same_rows(
        result.toArrow(), run_sql(messy, load_equivalent_sql()["stream_sensor_stats"])
    )
    null_timestamp_count = pq.read_table(f"{messy}/machine_readings.parquet")[
        "read_at"
    ].null_count
    assert (
        spark.read.parquet(f"{tmp_path}/output/stream_sensor_stats/quarantine").count()
        == null_timestamp_count
        > 0
    )


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "glucose_windows.parquet").mkdir()
    result = jobs.stream_forecast_refit(spark, str(tmp_path))
    assert (result.count(), result.columns) == (
        0,
        ["p_num", "n_windows", "slope", "intercept", "mse"],
    )

"""Tests for the artifact store, input validation, CSV I/O and the CLI."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from fitframe.__main__ import build_parser, main
from fitframe.catalog import get_jobs
from fitframe.runtime.frames import create_small_dataframe
from fitframe.sources import model_json
from fitframe.sources.csv import read_csv, read_train_and_test
from fitframe.sources.store import Store, compute_input_fingerprint
from tests.support import fetch, load


def test_rewrite_replaces_table_and_retains_previous_version(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/with space")
    first_df = store.write("numbers", spark.range(3))
    store.write(
        "numbers", spark.range(0).selectExpr("id", "'a' as part"), partition_by=["part"]
    )
    assert (
        store.read("numbers").count(),
        store.read("numbers").columns,
        first_df.count(),
    ) == (0, ["id", "part"], 3)


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(Exception, match="broken"):
        store.write(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('broken')) as id"),
            tag="t",
        )
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    assert store.read_or_build("numbers", "t", lambda: spark.range(9)).count() == 9
    assert store.read_or_build("numbers", "t", pytest.fail).count() == 9


def test_fingerprint_depends_only_on_named_inputs(spark, tmp_path):
    (tmp_path / "table.parquet").mkdir()
    fingerprints = []
    for name in ("table.parquet/0.parquet", "other.parquet", "table.parquet/1.parquet"):
        (tmp_path / name).write_text("content")
        fingerprints.append(
            compute_input_fingerprint(spark, str(tmp_path), "table", "absent")
        )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_csv_export_preserves_special_characters_and_double_precision(spark, tmp_path):
    rows = [(' a, "b" \\ ', 0.1 + 0.2), ("two\nlines", None), (None, 1e-300)]
    store = Store(spark, str(tmp_path))
    assert (
        store.export(
            "rows", create_small_dataframe(spark, rows, "`bg+1:00` string, x double")
        ).collect()
        == rows
    )
    assert read_csv(spark, store.latest("rows"), line_breaks=True).dtypes == [
        ("bg+1:00", "string"),
        ("x", "double"),
    ]
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, store.latest("rows"), "other string, x double").collect()


def test_train_and_test_columns_are_matched_by_header_name(spark, tmp_path):
    (tmp_path / "train.csv").write_text("y,note,x-1\n1,a,2.5\n")
    (tmp_path / "test.csv").write_text("x-1\n4\n")
    df = read_train_and_test(
        spark, str(tmp_path), {"x": "double", "y": "int"}, "y", {"x-1": "x"}
    )
    assert df.collect() == [(2.5, 1), (4.0, None)]
    with pytest.raises(ValueError, match="note is absent"):
        read_train_and_test(spark, str(tmp_path), {"note": "string", "y": "int"}, "y")


def test_model_deserialization_rejects_external_classes():
    with pytest.raises(ValueError, match="not a model"):
        model_json.loads('{"$class": "pathlib.Path"}')


def test_cli_runs_job_and_stores_result(spark, tiny, tmp_path):
    main(["table_info", tiny, str(tmp_path), "--table", "flowers"])
    assert Store(spark, f"{tmp_path}/results").read("table_info").count() == 6
    main(["mlp_regressor_basic", tiny, str(tmp_path), "--descent-steps", "1"])
    assert Store(spark, f"{tmp_path}/mlp_regressor_basic").read("losses").count() == 1


def test_all_jobs_are_listed_in_cli_help_and_readme():
    usage = build_parser(get_jobs()).format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in get_jobs() if name not in usage or f"`{name}`" not in readme
    ] == []

"""Read and write CSV files with a header and RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitframe.functions.columns import quote
from fitframe.sources.tables import require_columns

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files, failing on a mismatched header or a malformed value.

    If ``schema`` is omitted, it is inferred at the cost of an extra scan. Setting ``line_breaks`` allows multiline
    quoted fields, but each file is then read by a single task.
    """
    options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "positiveInf": "inf",
        "negativeInf": "-inf",
        **_CSV_OPTIONS,
    }
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        multiLine=line_breaks,
        **options,
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition to a new directory, each with a header."""
    df.write.csv(path, **_CSV_OPTIONS)


def read_declared_columns(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns in ``column_types``, renaming headers with ``column_mapping``. Raise if any is missing."""
    header = spark.read.csv(path, **_CSV_OPTIONS).columns
    names = [(column_mapping or {}).get(field, field) for field in header]
    schema = ", ".join(
        f"{quote(field)} {column_types.get(column, 'string')}"
        for field, column in zip(header, names)
    )
    df = read_csv(spark, path, schema).toDF(*names)
    require_columns(df, column_types)
    return df.selectExpr(*map(quote, column_types))


def read_train_and_test(
    spark: SparkSession,
    data_dir: str,
    column_types: Mapping[str, str],
    target: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the declared columns of ``train.csv`` and ``test.csv`` and union them by name.

    ``target`` is optional in the test file and is null for all test rows. ``column_mapping`` maps header names to
    the declared names where they differ.
    """
    feature_types = {
        name: data_type for name, data_type in column_types.items() if name != target
    }
    train_df = read_declared_columns(
        spark, f"{data_dir}/train.csv", column_types, column_mapping
    )
    return train_df.unionByName(
        read_declared_columns(
            spark, f"{data_dir}/test.csv", feature_types, column_mapping
        ),
        allowMissingColumns=True,
    )

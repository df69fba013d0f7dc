"""Input tables stored at ``<data_dir>/<name>.parquet``, as either a single file or a directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fitframe.runtime import files


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return files.exists(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a streaming file source with the given schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(files.escape_glob(f"{data_dir}/{name}") + ".{parquet}")


def require_columns(df: DataFrame, column_types: Mapping[str, str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing or have the wrong SQL type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')}, not {data_type}"
        for name, data_type in column_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise ValueError("unexpected schema: " + "; ".join(mismatches))

"""Versioned storage for a job's tables, models and exports.

Each version is written to ``<folder>/<name>/<UTC time>-<tag>/`` and committed by a ``_FINISHED`` marker file. Readers
use the latest committed version, so a rerun supersedes an artifact without deleting anything, and partial writes
are never visible. A cacheable stage is tagged with the fingerprint of its input and settings.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr, xxhash64
from pyspark.sql.types import StructType

from fitframe import __version__
from fitframe.functions.columns import quote
from fitframe.runtime import files
from fitframe.runtime.session import run_concurrently, get_shared_dir
from fitframe.sources import model_json
from fitframe.sources.csv import read_csv, write_csv

_FINISHED = "_FINISHED"
_SCHEMA_FILE = "_schema.json"
_MODEL_FILE = "model.json"
_ARRAY_FILE_TEMPLATE = "array-{}.npy.gz"


def fingerprint(*parts: Any) -> str:
    """Return a short digest of settings, other fingerprints and the library version."""
    return hashlib.sha256(model_json.dumps([__version__, *parts]).encode()).hexdigest()[
        :16
    ]


def compute_input_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a digest of the file paths, sizes and modification times of all inputs matching ``<name>.*``.

    Spark lists the files and combines their metadata hashes; file contents are not read.
    """
    pattern = f"{files.escape_glob(str(data_dir))}/{{{','.join(names)}}}.*"
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    return fingerprint(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def compute_content_fingerprint(df: DataFrame) -> str:
    """Return a digest of a table's schema and rows, independent of row order and file layout. Requires a full scan."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = expr(
        f"xxhash64({', '.join(f'{name}, {name} is null' for name in map(quote, df.columns))})"
    )
    return fingerprint(
        df.dtypes, str(df.agg(F.sum(row_hash.cast("decimal(38)"))).first()[0])
    )


@dataclass(frozen=True)
class Store:
    """A store of versioned artifacts under one root directory."""

    spark: SparkSession
    folder: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, data_dir: str, output_dir: str | None
    ) -> Store:
        """Open the store at ``<output_dir>/<job_name>``.

        ``output_dir`` defaults to a path in the application's shared directory that is unique to ``data_dir``.
        """
        root = (
            output_dir
            or f"{get_shared_dir(spark)}/outputs/{fingerprint(str(data_dir))}"
        )
        return cls(spark, f"{root}/{job_name}")

    def child(self, name: str) -> Store:
        """Return a store rooted at a subdirectory."""
        return Store(self.spark, f"{self.folder}/{name}")

    def versions(self, name: str, tag: str = "*") -> list[str]:
        """Return the directories of an artifact's committed versions, oldest first."""
        markers = files.glob(
            self.spark, f"{self.folder}/{name}", f"*-{tag}/{_FINISHED}"
        )
        return [marker.removesuffix(f"/{_FINISHED}") for marker in markers]

    def latest(self, name: str, tag: str = "*") -> str:
        """Return the directory of an artifact's latest committed version."""
        versions = self.versions(name, tag)
        if not versions:
            raise FileNotFoundError(f"no finished version of {self.folder}/{name}")
        return versions[-1]

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        tag: str | None = None,
        options: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Write a Parquet table with any extra writer ``options`` and return a DataFrame over the written files."""
        version_dir = self._new_version(name, tag)
        df.write.options(**options or {}).partitionBy(*partition_by).parquet(
            version_dir
        )
        self._finish(version_dir, df.schema)
        return self._read_parquet(version_dir, df.schema)

    def write_parts(
        self,
        name: str,
        partition_col: str,
        partitions: Mapping[str, DataFrame],
        tag: str | None = None,
        options: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Like ``write``, but with one DataFrame per partition, keyed by its path-safe ``partition_col`` value.

        Spark sorts rows for a partitioned write. With wide rows and few partitions, one scan per partition is cheaper.
        """
        version_dir = self._new_version(name, tag)
        writers = {
            f"{version_dir}/{partition_col}={value}": df.write.options(**options or {})
            for value, df in partitions.items()
        }
        run_concurrently(
            self.spark,
            *[partial(writer.parquet, path) for path, writer in writers.items()],
        )
        schema = StructType(list(next(iter(partitions.values())).schema)).add(
            partition_col, "string"
        )
        self._finish(version_dir, schema)
        return self._read_parquet(version_dir, schema)

    def write_all(self, **tables: DataFrame) -> None:
        """Write multiple tables concurrently."""
        run_concurrently(
            self.spark, *[partial(self.write, name, df) for name, df in tables.items()]
        )

    def read(self, name: str, tag: str = "*") -> DataFrame:
        """Read the latest committed version of a table."""
        return self.read_version(self.latest(name, tag))

    def read_version(self, version_dir: str) -> DataFrame:
        """Read a specific table version, given a directory returned by ``versions``."""
        return self._read_parquet(version_dir, self._schema(version_dir))

    def read_or_build(
        self,
        name: str,
        tag: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table cached under the fingerprint ``tag``, building and writing it on a cache miss."""
        return (
            self.read(name, tag)
            if self.versions(name, tag)
            else self.write(name, build(), partition_by, tag)
        )

    def export(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Export a table as CSV with a header and return a DataFrame over the written files."""
        version_dir = self._new_version(name, tag)
        write_csv(df, version_dir)
        self._finish(version_dir, df.schema)
        return read_csv(self.spark, version_dir, df.schema, line_breaks=True)

    def read_export(self, name: str, tag: str = "*") -> DataFrame:
        """Read the latest committed CSV export with its original schema."""
        version_dir = self.latest(name, tag)
        return read_csv(
            self.spark, version_dir, self._schema(version_dir), line_breaks=True
        )

    def save(self, name: str, model: Any, tag: str | None = None) -> Any:
        """Save a model or settings as JSON, with large arrays in binary sidecar files, and return ``model``."""
        version_dir = self._new_version(name, tag)
        large_arrays = []
        files.write(
            self.spark,
            f"{version_dir}/{_MODEL_FILE}",
            model_json.dumps(model, large_arrays),
        )
        for index, array in enumerate(large_arrays):
            files.write_array(
                self.spark, f"{version_dir}/{_ARRAY_FILE_TEMPLATE.format(index)}", array
            )
        self._finish(version_dir)
        return model

    def load(self, name: str, tag: str = "*") -> Any:
        """Load the latest committed version of a model."""
        version_dir = self.latest(name, tag)
        text = files.read_text(self.spark, f"{version_dir}/{_MODEL_FILE}")
        return model_json.loads(
            text,
            lambda index: files.read_array(
                self.spark, f"{version_dir}/{_ARRAY_FILE_TEMPLATE.format(index)}"
            ),
        )

    def load_or_fit(self, name: str, tag: str, fit: Callable[[], Any]) -> Any:
        """Load the model cached under the fingerprint ``tag``, fitting and saving it on a cache miss."""
        return (
            self.load(name, tag)
            if self.versions(name, tag)
            else self.save(name, fit(), tag)
        )

    def _new_version(self, name: str, tag: str | None) -> str:
        return f"{self.folder}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}Z-{tag or uuid.uuid4().hex[:8]}"

    def _finish(self, version_dir: str, schema: StructType | None = None) -> None:
        if schema is not None:
            files.write(self.spark, f"{version_dir}/{_SCHEMA_FILE}", schema.json())
        files.write(self.spark, f"{version_dir}/{_FINISHED}", "")

    def _schema(self, version_dir: str) -> StructType:
        return StructType.fromJson(
            json.loads(files.read_text(self.spark, f"{version_dir}/{_SCHEMA_FILE}"))
        )

    def _read_parquet(self, version_dir: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(version_dir)
            .selectExpr(*map(quote, schema.names))
        )

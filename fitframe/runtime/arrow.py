"""Utilities for running functions on Arrow batches in Spark tasks and converting between Arrow and NumPy."""

from __future__ import annotations

import gc
import importlib
from collections.abc import Callable, Iterator
from functools import cache, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitframe.runtime.session import distribute_package

BATCH_BYTES, SLICE_BYTES = 8 << 20, 3 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a vector, or a column of equal-length arrays to a matrix. Nulls become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    lengths = np.diff(column.offsets.to_numpy())
    width = lengths.max(initial=0)
    if column.null_count or (lengths != width).any():
        raise ValueError("feature arrays must be present and equally long")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column with one entry per row; extra dimensions become nested lists."""
    column = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, width, dtype=np.int32), column
        )
    return column


def arrow_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays, one argument per column, as a vectorized UDF."""
    distribute_package(SparkSession.active())
    return F.arrow_udf(
        lambda *columns: _call_in_worker(function, *columns), return_type
    )


def batch_udf(
    function: Callable[..., np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of NumPy arrays, one argument per column, as a vectorized UDF."""
    return arrow_udf(
        lambda *columns: to_arrow(function(*map(to_numpy, columns))), return_type
    )


def sliced_udf(
    factory: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create a vectorized UDF for a single column whose values may be large.

    Each task calls ``factory`` once and applies the returned function to slices of about ``SLICE_BYTES``.
    """
    _prepare(SparkSession.active())

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = factory()
        for batch in batches:
            yield from map(function, slices(batch))

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _run_task(map_slices, batches)

    return F.arrow_udf(process_partition, return_type)


def slices[Rows: (pa.Array, pa.RecordBatch)](
    batch: Rows, max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Yield zero-copy slices of a batch in order. Each slice fits in ``max_bytes`` or contains a single row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from slices(batch[: len(batch) // 2], max_bytes)
        yield from slices(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches to batches of the given DDL schema."""
    _prepare(df.sparkSession)
    return df.mapInArrow(partial(_run_task, function), schema)


def _prepare(spark: SparkSession) -> None:
    """Distribute the package and cap the Arrow batch size if unset, since each batch has several copies in memory."""
    distribute_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, BATCH_BYTES)


def _run_task(function: Callable[[Iterator], Iterator], batches: Iterator) -> Iterator:
    """Run a task, then release unused pool memory that the idle worker would otherwise retain.

    Small tasks skip the release: training runs thousands of them in a row, and each would have to reallocate.
    """
    batch_sizes = []

    def track_batch_sizes() -> Iterator:
        for batch in batches:
            batch_sizes.append(batch.nbytes)
            yield batch

    yield from _call_in_worker(function, track_batch_sizes())
    if sum(batch_sizes) > SLICE_BYTES:
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def _call_in_worker(function: Callable[..., Any], *args: Any) -> Any:
    _freeze_loaded_modules()
    return function(*args)


@cache
def _freeze_loaded_modules() -> None:
    """Exclude loaded modules from the garbage collection that PySpark runs after each task, saving 40 ms per task.

    PyArrow imports pandas lazily, so it is imported here before freezing.
    """
    importlib.import_module("pandas")
    gc.freeze()

"""Aggregation of array-valued statistics: each partition computes partial aggregates, which shuffles then merge.

This is ``treeAggregate`` for DataFrames, with two additions. One scan serves many requests, and a request may split
its statistic into shards, which are merged and finalized in separate tasks.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitframe.runtime.arrow import map_batches, to_numpy

Block = dict[str, np.ndarray]
BlockReader = Callable[[pa.RecordBatch], Iterable[Block]]

MAX_COLLECTED_BYTES = 16 << 20
MAX_FAN_IN = 64
_MAX_PENDING_PARTIALS = 8
_BATCH_BYTES = 8 << 20
_BYTES_PER_MERGE = 512 << 20
_CLOSURE_BYTES = 1 << 20
_SCHEMA = "request int, shard long, source int, payload binary"
_ARROW_SCHEMA = pa.schema(
    {
        "request": pa.int32(),
        "shard": pa.int64(),
        "source": pa.int32(),
        "payload": pa.binary(),
    }
)


def add_up(partials: Sequence[tuple]) -> tuple:
    """Sum tuples of numbers or arrays element-wise."""
    return tuple(sum(values[1:], values[0]) for values in zip(*partials))


@dataclass(frozen=True)
class AggregationRequest:
    """A statistic to compute over all rows.

    Attributes:
        partials: computes the ``(shard, partial)`` pairs for one block of rows.
        size: estimated size in bytes of one partition's partial aggregates, or ``None`` if unknown.
        merge: combines a list of partial aggregates for the same shard into one.
        finish: maps ``(shard, total)`` to the final result. If omitted, the total itself is collected.
    """

    partials: Callable[[Block], Iterable[tuple[int, Any]]]
    size: int | None = None
    merge: Callable[[list], Any] = add_up
    finish: Callable[[int, Any], Any] | None = None


class PartialRecord(NamedTuple):
    """A partial aggregate. ``source`` identifies the partition or merge bucket that produced it."""

    request: int
    shard: int
    source: int
    value: Any


def columns_as_blocks(batch: pa.RecordBatch) -> list[Block]:
    """Convert an Arrow batch to a single block with one NumPy array per column."""
    return [{name: to_numpy(batch[name]) for name in batch.schema.names}]


def aggregate(
    df: DataFrame,
    requests: Sequence[AggregationRequest],
    n_partitions: int | None = None,
    read_blocks: BlockReader = columns_as_blocks,
    always_shuffle: bool = False,
) -> list[dict[int, Any]]:
    """Compute all requested aggregates in one scan of ``df``, and return each request's results keyed by shard.

    Partials are merged in partition order, so results are bitwise reproducible. Shuffles are skipped only when
    ``n_partitions`` and all request sizes are known and small, and ``always_shuffle`` is false.
    """
    # Spark would broadcast a large closure automatically, but would keep its file until the application ends.
    pickled = cloudpickle.dumps(requests)
    payload = (
        df.sparkSession.sparkContext.broadcast(pickled)
        if len(pickled) > _CLOSURE_BYTES
        else pickled
    )
    records = map_batches(df, partial(_scan_partition, payload, read_blocks), _SCHEMA)
    # Merge tasks don't need the models, so drop the closures that capture them.
    merge_requests = [replace(request, partials=None) for request in requests]
    levels = _plan_merge_levels(requests, n_partitions) or (
        [1] if always_shuffle else []
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = (n_partitions or 0) * sum(
        request.size or 0 for request in requests
    )
    n_tasks = min(cores, n_partitions or cores) * (
        estimated_bytes // (cores * _BYTES_PER_MERGE) + 1
    )
    for n_buckets in levels:
        keys = ["request", "shard", col("source") % n_buckets]
        shuffled = records.repartition(n_tasks, *keys).sortWithinPartitions(
            *keys, "source"
        )
        records = map_batches(
            shuffled, partial(_merge_partition, merge_requests, n_buckets), _SCHEMA
        )
    collected = _decode_records(
        records.toArrow().sort_by(
            [(name, "ascending") for name in _ARROW_SCHEMA.names[:3]]
        )
    )
    if payload is not pickled:
        payload.destroy()
    results: list[dict[int, Any]] = [{} for _ in requests]
    for index, shard, _, value in (
        collected if levels else _merge_sorted(merge_requests, 1, collected)
    ):
        results[index][shard] = value
    return results


def _plan_merge_levels(
    requests: Sequence[AggregationRequest], n_partitions: int | None
) -> list[int]:
    """Return the number of partial aggregates left per shard after each shuffle."""
    if n_partitions is None:
        return [MAX_FAN_IN, 1]
    if n_partitions > MAX_FAN_IN:
        return [math.isqrt(n_partitions), 1]
    sizes = [request.size for request in requests]
    return (
        []
        if None not in sizes and n_partitions * sum(sizes) <= MAX_COLLECTED_BYTES
        else [1]
    )


def _scan_partition(
    shipped: bytes | Broadcast,
    read_blocks: BlockReader,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute partial aggregates one request at a time to limit memory use. Rows are streamed for a single request."""
    requests = pickle.loads(shipped if isinstance(shipped, bytes) else shipped.value)
    blocks = (block for batch in batches for block in read_blocks(batch))
    blocks, partition_id = (
        list(blocks) if len(requests) > 1 else blocks
    ), TaskContext.get().partitionId()

    def compute_partials(
        index: int, request: AggregationRequest
    ) -> Iterator[PartialRecord]:
        pending = defaultdict(list)
        for block in blocks:
            for shard, value in request.partials(block):
                _append_and_compact(pending[shard], value, request.merge)
        return (
            PartialRecord(index, shard, partition_id, request.merge(values))
            for shard, values in pending.items()
        )

    return _encode(
        record
        for index, request in enumerate(requests)
        for record in compute_partials(index, request)
    )


def _merge_partition(
    requests: Sequence[AggregationRequest],
    lanes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _encode(
        _merge_sorted(
            requests,
            lanes,
            (record for batch in batches for record in _decode_records(batch)),
        )
    )


def _merge_sorted(
    requests: Sequence[AggregationRequest], lanes: int, records: Iterable[PartialRecord]
) -> Iterator[PartialRecord]:
    """Merge each shard's partial aggregates into ``lanes`` buckets, and finalize the shard if ``lanes`` is 1."""
    for (index, shard, bucket), group in groupby(
        records, lambda r: (r.request, r.shard, r.source % lanes)
    ):
        request, values = requests[index], []
        for record in group:
            _append_and_compact(values, record.value, request.merge)
        total = request.merge(values)
        yield PartialRecord(
            index,
            shard,
            bucket,
            request.finish(shard, total) if request.finish and lanes == 1 else total,
        )


def _append_and_compact(values: list, value: Any, merge: Callable[[list], Any]) -> None:
    """Buffer a partial aggregate, merging the buffer in place when it exceeds the limit to bound task memory."""
    values.append(value)
    if len(values) > _MAX_PENDING_PARTIALS:
        values[:] = [merge(values)]


def _encode(records: Iterable[PartialRecord]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for *key, value in records:
        rows.append((*key, pickle.dumps(value, pickle.HIGHEST_PROTOCOL)))
        n_bytes += len(rows[-1][-1])
        if n_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), _ARROW_SCHEMA)
            rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _ARROW_SCHEMA)


def _decode_records(records: pa.RecordBatch | pa.Table) -> Iterator[PartialRecord]:
    values = (pickle.loads(payload.as_buffer()) for payload in records["payload"])
    return map(
        PartialRecord, *(column.to_pylist() for column in records.columns[:3]), values
    )

"""Train multiple models with shared scans of one cached table.

An iterative algorithm is written for a single model as a generator (a *learner*): it yields an aggregation request
over all rows, such as a gradient or a histogram, receives the result, and eventually returns its model.
``TrainingSet.train`` advances any number of learners in lockstep, so the folds, restarts and trials of a study need
only as many scans as the longest-running learner.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Generator, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import size, xxhash64

from fitframe.functions.columns import col
from fitframe.runtime.arrow import map_batches
from fitframe.runtime.frames import checkpoint
from fitframe.runtime.partials import (
    Block,
    BlockReader,
    AggregationRequest,
    aggregate,
    columns_as_blocks,
)
from fitframe.runtime.session import run_concurrently

Model = TypeVar("Model")
Name = TypeVar("Name", bound=Hashable)
Learner = Generator[AggregationRequest, dict[int, Any], Model]

VALUES_PER_PARTITION = 8_000_000
MIN_TASK_ROWS = 500
_BLOCK_ROWS, _BLOCK_BYTES = 10_000, 4 << 20
_UPDATES_PER_CHECKPOINT = 8


def total(function: Callable[[Block], tuple], values: int) -> Learner[tuple]:
    """Request the sum of ``function`` over all blocks. It returns a tuple of arrays with about ``values`` elements."""
    result = yield AggregationRequest(
        lambda block: [(0, function(block))], size=8 * values
    )
    return result[0]


def row_uniform(row_ids: np.ndarray, *salts: int | np.ndarray) -> np.ndarray:
    """Return uniform values in [0, 1) that depend only on the row ID and salts, so task retries are deterministic.

    The arguments follow NumPy broadcasting rules. The mixing steps and constants come from SplitMix64.
    """
    state = row_ids.view(np.uint64)
    for salt in salts:
        state = state + (
            np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)
        ) * np.uint64(0x9E3779B97F4A7C15)
        state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(31)
    return (state >> np.uint64(11)) * 2.0**-53


def get_train_mask(block: Block, holdout_fold: int | None) -> np.ndarray:
    """Return a mask of the training rows: those outside ``holdout_fold``, or all rows if it is ``None``."""
    return (
        np.ones(len(block["row_id"]), bool)
        if holdout_fold is None
        else block["fold"] != holdout_fold
    )


@dataclass(frozen=True)
class BatchAssignment:
    """Assignment of rows to mini-batches for one epoch, based on a hash of the row key."""

    seed: int
    epoch: int
    batches: int

    def batch_of(self, block: Block) -> np.ndarray:
        """Return the mini-batch ID of each row."""
        return (
            row_uniform(block["row_id"], self.seed, self.epoch) * self.batches
        ).astype(int)


@dataclass(frozen=True, kw_only=True)
class MiniBatchRequest(AggregationRequest):
    """An aggregation request that uses only one mini-batch, allowing the scan to skip all other rows."""

    deal: BatchAssignment
    batch: int


class TrainingSet:
    """Training data stored as cached NumPy blocks, hash-partitioned by key. Use it as a context manager.

    A block holds ``row_id`` (a hash of the key), the ``features`` matrix and any extra ``columns``, usually
    ``label`` and ``fold``. Blocks are checkpointed, so losing an executor only requires rereading its partitions.
    Small tables get one additional task per ``min_task_rows`` rows; increase it when the per-row work is cheap.
    """

    _FEATURES_PER_VALUE = 1

    def __init__(
        self,
        df: DataFrame,
        key: str,
        features: Column | str = "features",
        min_task_rows: int = MIN_TASK_ROWS,
        **columns: Column | str,
    ):
        projection = {"row_id": xxhash64(col(key)), "features": features, **columns}
        rows = df.select(
            *[col(column).alias(name) for name, column in projection.items()]
        )
        self.n_rows, first_row = run_concurrently(
            df.sparkSession, rows.count, rows.select(size("features")).first
        )
        if not self.n_rows:
            raise ValueError("there are no rows to train on")
        self.n_features = first_row[0]
        cores = df.sparkSession.sparkContext.defaultParallelism
        parallelism = min(self.n_rows // min_task_rows + 2, cores)
        n_values = self.n_rows * (
            self.n_features / self._FEATURES_PER_VALUE + len(projection)
        )
        self.partitions = parallelism * math.ceil(
            n_values / VALUES_PER_PARTITION / parallelism
        )
        sorted_df = (
            self._encoded(rows)
            .repartition(self.partitions, "row_id")
            .sortWithinPartitions("row_id")
        )
        self._blocks = checkpoint(
            map_batches(
                sorted_df, partial(_serialize_batches, self._decoded), "block binary"
            )
        )
        self._superseded: list[DataFrame] = []
        self._dealt: dict[BatchAssignment, DataFrame] = {}
        self._updates = 0

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_) -> None:
        self._forget_deal()
        self._release_superseded()
        self._blocks.unpersist()

    def aggregate(
        self, requests: list[AggregationRequest], always_shuffle: bool = False
    ) -> list[dict[int, Any]]:
        """Compute all requested aggregates in one scan."""
        results = aggregate(
            self._blocks_for(requests),
            requests,
            self.partitions,
            _deserialize_blocks,
            always_shuffle,
        )
        self._release_superseded()
        return results

    def update(self, change: Callable[[Block], Block]) -> None:
        """Replace each block with ``change(block)``. Evaluated lazily on the next scan unless a checkpoint is due."""
        updated_df = map_batches(
            self._blocks, partial(_transform_blocks, change), "block binary"
        )
        self._updates += 1
        self._forget_deal()
        self._superseded.append(self._blocks)
        self._blocks = (
            updated_df
            if self._updates % _UPDATES_PER_CHECKPOINT
            else checkpoint(updated_df)
        ).persist()

    def train(self, learners: Mapping[Name, Learner[Model]]) -> dict[Name, Model]:
        """Run the learners to completion and return their models."""
        if not self._blocks.is_cached:
            self._blocks.persist()
        models: dict[Name, Model] = {}
        results = dict.fromkeys(learners)
        while True:
            requests = {}
            for name, result in results.items():
                try:
                    requests[name] = learners[name].send(result)
                except StopIteration as exc:
                    models[name] = exc.value
            if not requests:
                return {name: models[name] for name in learners}
            results = dict(zip(requests, self.aggregate(list(requests.values()))))
            self._after_scan()

    def fit(self, learner: Learner[Model]) -> Model:
        """Run one learner to completion and return its model."""
        return self.train({None: learner})[None]

    def _encoded(self, rows: DataFrame) -> DataFrame:
        """Subclass hook to encode rows more compactly before the shuffle."""
        return rows

    @staticmethod
    def _decoded(batch: pa.RecordBatch) -> list[Block]:
        """Decode a batch of ``_encoded`` rows into blocks."""
        return columns_as_blocks(batch)

    def _after_scan(self) -> None:
        """Subclass hook to update the blocks after a scan, before the learners receive its results."""

    def _blocks_for(self, requests: list[AggregationRequest]) -> DataFrame:
        """Return one mini-batch's blocks if all requests target it, else all blocks. Batches are cached per epoch."""
        batch_keys = {
            (req.deal, req.batch) if isinstance(req, MiniBatchRequest) else (None, 0)
            for req in requests
        }
        assignment, batch = batch_keys.pop()
        if batch_keys or not assignment or assignment.batches == 1:
            return self._blocks
        if assignment not in self._dealt:
            self._forget_deal()
            batched_df = map_batches(
                self._blocks,
                partial(_split_into_mini_batches, assignment),
                "block binary, batch long",
            )
            self._dealt[assignment] = batched_df.persist()
        return self._dealt[assignment].filter(f"batch = {batch}")

    def _forget_deal(self) -> None:
        self._superseded += self._dealt.values()
        self._dealt.clear()

    def _release_superseded(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()


def _serialize_blocks(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    for block in _rechunk_blocks(blocks):
        yield pa.record_batch({"block": [pickle.dumps(block, pickle.HIGHEST_PROTOCOL)]})


def _rechunk_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Split and concatenate blocks so they are big enough to vectorize without creating large JVM objects."""
    buffer: Block = {}
    for block in blocks:
        buffer = (
            {
                name: np.concatenate([buffer[name], values])
                for name, values in block.items()
            }
            if buffer
            else block
        )
        max_rows = min(
            _BLOCK_BYTES // sum(values[:1].nbytes for values in block.values()) + 1,
            _BLOCK_ROWS,
        )
        while len(buffer["row_id"]) > max_rows:
            yield {name: values[:max_rows] for name, values in buffer.items()}
            buffer = {name: values[max_rows:] for name, values in buffer.items()}
    if buffer:
        yield buffer


def _deserialize_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    return (pickle.loads(payload.as_buffer()) for payload in batch["block"])


def _serialize_batches(
    read_blocks: BlockReader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _serialize_blocks(block for batch in batches for block in read_blocks(batch))


def _transform_blocks(
    change: Callable[[Block], Block], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _serialize_blocks(
        change(block) for batch in batches for block in _deserialize_blocks(batch)
    )


def _split_into_mini_batches(
    deal: BatchAssignment, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in _deserialize_blocks(batch)):
        batch_ids = deal.batch_of(block)
        for batch_id in np.unique(batch_ids):
            for serialized in _serialize_blocks(
                [
                    {
                        name: values[batch_ids == batch_id]
                        for name, values in block.items()
                    }
                ]
            ):
                yield serialized.append_column("batch", [batch_id])

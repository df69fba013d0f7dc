"""Append and upsert Parquet sinks, and a runner for streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fitframe.operators.reshape import union_all
from fitframe.runtime.frames import create_small_dataframe
from fitframe.sources.store import Store

BATCHES_PER_SNAPSHOT = 16


def run_available_now(store: Store, **writers: DataStreamWriter) -> None:
    """Process all available data, then stop. Each writer resumes from its own checkpoint in the store."""
    queries: list[StreamingQuery] = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{store.folder}/checkpoints/{name}"
            )
            queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class AppendTable:
    """An append-only Parquet sink. Spark's file commit log provides exactly-once semantics."""

    def __init__(self, store: Store, name: str, rows: DataFrame):
        self._rows = rows
        self._path = f"{store.folder}/{name}"

    def writer(self) -> DataStreamWriter:
        """Return the stream writer for this table."""
        return self._rows.writeStream.format("parquet").option("path", self._path)

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            self._path
        )


class UpsertTable:
    """A keyed merge-on-read table, stored as a snapshot plus the changed rows of each later batch.

    Each batch writes only its changed rows, and readers select the latest row per key. Changes hold full values
    rather than increments, so replaying a batch after a crash is idempotent. A new snapshot is written every
    ``BATCHES_PER_SNAPSHOT`` batches to bound the read cost.
    """

    def __init__(
        self, store: Store, name: str, updates_df: DataFrame, keys: Sequence[str]
    ):
        self._store = store.child(name)
        self._updates = updates_df
        self._keys = list(keys)

    def writer(self) -> DataStreamWriter:
        """Return the update-mode stream writer for this table."""
        return self._updates.writeStream.outputMode("update").foreachBatch(self.upsert)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changed rows, and a new snapshot if one is due."""
        period, offset = divmod(batch_id, BATCHES_PER_SNAPSHOT)
        self._store.write(
            f"changes/{period}",
            changes_df.withColumn("_batch", lit(batch_id).cast("long")),
        )
        if offset == BATCHES_PER_SNAPSHOT - 1:
            self._store.write("snapshots", self._latest_rows(), tag=str(period))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest_rows().select(*self._updates.columns)

    def _latest_rows(self) -> DataFrame:
        snapshots = {
            int(version.rpartition("-")[2]): version
            for version in self._store.versions("snapshots")
        }
        period = max(snapshots, default=-1)
        versions = [
            *([snapshots[period]] if snapshots else []),
            *self._store.versions(f"changes/{period + 1}"),
        ]
        if not versions:
            return create_small_dataframe(
                self._store.spark, [], self._updates.schema.simpleString()
            )
        df = union_all(map(self._store.read_version, versions))
        values = struct(*[name for name in df.columns if name not in self._keys])
        return (
            df.groupBy(*self._keys)
            .agg(max_by(values, "_batch").alias("row"))
            .select(*self._keys, "row.*")
        )

"""Token ids stored as raw binary shards, with an index for constant-time document lookup.

Folder layout:

- ``shard-<number>-<attempt>.bin``: raw little-endian unsigned ids. Concatenated by shard number, the shards contain
  all documents in ascending key order.
- ``index-<part>-<attempt>.mph``: a minimal perfect hash function over the keys of one hash partition, followed by one
  ``SLOT_DTYPE`` record per key. A slot's fingerprint distinguishes its key from all others.
- ``documents/`` and ``shards/``: Parquet manifests of all documents and of the valid shard files.
- ``format.json``: written last; a folder without it is incomplete.

Each task attempt writes uniquely named files, and only those of the attempts that Spark committed are listed. A lost
executor or a speculative task can therefore leave an orphan file, but cannot corrupt a listed one. Tasks access the
folder through ``pyarrow.fs``, so it can be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from fitframe.functions.columns import col
from fitframe.llm.hashing import hash64
from fitframe.llm.perfect_hash import PerfectHash
from fitframe.llm.ragged import (
    sizes_to_offsets,
    pack,
    pack_bytes,
    iter_key_runs,
    unpack,
)
from fitframe.llm.texts import clean_text
from fitframe.operators.joins import lookup_join
from fitframe.operators.ordering import with_running_totals
from fitframe.runtime import files
from fitframe.runtime.arrow import map_batches, slices
from fitframe.runtime.frames import collect_at_most

SHARD_TEXT_BYTES = 256 << 20
KEYS_PER_PART = 1 << 18
# Offsets, starts and lengths are measured in tokens: ``offset`` is relative to the shard, ``start`` is global.
SLOT_DTYPE = np.dtype(
    {
        "names": ["fingerprint", "shard", "attempt", "offset", "start", "n_tokens"],
        "formats": ["<u8", "<u4", "<u4", "<u8", "<u8", "<u4"],
    }
)
_LOCATION_FIELDS = list(SLOT_DTYPE.names[1:])
_DOCUMENT_SCHEMA = "key long, shard long, attempt long, offset long, n_tokens long"
_SHARD_FILE = "shard-%07d-%d.bin"
_INDEX_FILE = "index-%07d-%d.mph"
_FORMAT_FILE = "format.json"
_FINGERPRINT_SEED, _SPARK_HASH_SEED = 1 << 32, 42
_TEXT_BYTES_PER_STEP = 10 << 20
_IDS_PER_READ = 1 << 20
Encoder = Callable[[pa.StringArray], pa.ListArray]


@dataclass(frozen=True)
class TokenShards:
    """A completed shard folder: its token dtype, shard count, and each index partition's attempt id (-1 if empty)."""

    folder: str
    dtype: str
    shards: int
    index_attempts: list[int]

    @classmethod
    def open(cls, folder: str) -> TokenShards:
        """Open a shard folder. Does not require Spark."""
        with _open_input(folder, _FORMAT_FILE) as stream:
            return cls(**json.load(stream) | {"folder": folder})

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if the key is not found.

        Takes two small reads once the key's index partition is cached. Does not require Spark.
        """
        digest = xxh64_digest(key.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED)
        _, slots = self._find(
            int.from_bytes(digest, signed=True) % len(self.index_attempts),
            np.array([key]),
        )
        return (
            self._read_ids(slots[0], int(slots[0]["n_tokens"])) if len(slots) else None
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``key`` of every stored document."""
        return _read_documents(spark, self.folder).select("key")

    def fetch(
        self, keys: DataFrame, key: str = "key", packed: bool = False
    ) -> DataFrame:
        """Return ``key``, ``start`` and ``token_ids`` for each row whose key is in the index.

        ``start`` is the document's global token offset. The ids are an array or, if ``packed``, a binary value of
        little-endian 32-bit integers, which Spark transfers several times faster. Only keys and offsets are shuffled.
        """
        lookup_df = keys.select(col(key).cast("long").alias("key")).dropna()
        lookup_df = lookup_df.withColumn(
            "part", _index_part_id(len(self.index_attempts))
        ).hint("rebalance", "part")
        schema = ", ".join(f"{name} long" for name in ("key", *_LOCATION_FIELDS))
        locations_df = map_batches(
            lookup_df.sortWithinPartitions("part"), self._locate, schema
        )
        locations_df = locations_df.repartitionById(
            self.shards, F.col("shard").cast("int")
        ).sortWithinPartitions("start")
        schema = (
            f"key long, start long, token_ids {'binary' if packed else 'array<int>'}"
        )
        return map_batches(
            locations_df, partial(self._load, packed), schema
        ).withColumnRenamed("key", key)

    def _find(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index partition, and return the matching keys and their slots."""
        if self.index_attempts[part] < 0:
            return keys[:0], np.zeros(0, SLOT_DTYPE)
        name = _INDEX_FILE % (part, self.index_attempts[part])
        perfect_hash, slots_offset = _read_perfect_hash(self.folder, name)
        slot_indices = perfect_hash.slots(keys).clip(0)
        first = int(slot_indices.min())
        last = int(slot_indices.max())
        with _open_input(self.folder, name) as stream:
            content = stream.read_at(
                (last + 1 - first) * SLOT_DTYPE.itemsize,
                slots_offset + first * SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(content, SLOT_DTYPE)[slot_indices - first]
        is_match = slots["fingerprint"] == hash64(keys, _FINGERPRINT_SEED)
        return keys[is_match], slots[is_match]

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            parts = batch["part"].to_numpy()
            for run in iter_key_runs(parts):
                found_keys, slots = self._find(parts[run.start], keys[run])
                yield pa.record_batch(
                    {"key": found_keys}
                    | {name: slots[name].astype(np.int64) for name in _LOCATION_FIELDS}
                )

    def _load(
        self, packed: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Load token ids, coalescing adjacent documents into reads of about ``_IDS_PER_READ`` ids."""
        for batch in batches:
            shards, offsets, lengths = (
                batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            skipped = offsets - sizes_to_offsets(lengths)[:-1]
            for run in iter_key_runs(shards, skipped, offsets // _IDS_PER_READ):
                rows = batch[run]
                bounds = sizes_to_offsets(lengths[run])
                ids = self._read_ids(rows[:1].to_pylist()[0], int(bounds[-1])).astype(
                    "<i4"
                )
                column = (
                    pack_bytes(ids, ids.itemsize * bounds)
                    if packed
                    else pack(ids, bounds)
                )
                yield rows.select(["key", "start"]).append_column("token_ids", column)

    def _read_ids(self, location: dict | np.void, count: int) -> np.ndarray:
        itemsize = np.dtype(self.dtype).itemsize
        with _open_input(
            self.folder, _SHARD_FILE % (location["shard"], location["attempt"])
        ) as stream:
            return np.frombuffer(
                stream.read_at(count * itemsize, int(location["offset"]) * itemsize),
                self.dtype,
                count,
            )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    max_token_id: int,
    key: str = "doc_id",
    text: str = "text",
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> TokenShards:
    """Tokenize each text in full and write the ids to a new folder, as uint16 if ``max_token_id`` fits, else uint32.

    Null text is treated as empty. Every row is written. For duplicate integer keys, the index points to the first row;
    rows with a null key come last and are not indexed. Other columns are ignored. Empty input produces a valid folder.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    cores = spark.sparkContext.defaultParallelism
    df = docs.select(
        col(key).cast("long").alias("key"), col(text).cast("string").alias("text")
    )
    num_rows, text_bytes = df.agg(F.count("*"), F.sum(octet_length("text"))).first()
    num_shards = cores * max(round((text_bytes or 0) / shard_text_bytes / cores), 1)
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"

    order = [F.col("key").asc_nulls_last(), xxhash64("text")]
    df = (
        df.repartitionByRange(num_shards, *order)
        .sortWithinPartitions(*order)
        .withColumn("text", clean_text("text"))
    )
    map_batches(
        df, partial(_write_shard, folder, dtype, encoder), _DOCUMENT_SCHEMA
    ).write.parquet(f"{folder}/documents")
    attempts = _write_index(
        _with_global_offsets(spark, folder, num_shards),
        folder,
        max(math.ceil(num_rows / KEYS_PER_PART), cores),
    )
    token_shards = TokenShards(folder, dtype, num_shards, attempts)
    files.write(spark, f"{folder}/{_FORMAT_FILE}", json.dumps(asdict(token_shards)))
    return token_shards


def _write_shard(
    folder: str, dtype: str, encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk for batch in batches for chunk in slices(batch, _TEXT_BYTES_PER_STEP)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    task, tokens_written = TaskContext.get(), 0
    file_id = {"shard": task.partitionId(), "attempt": task.taskAttemptId()}
    with _open_output(folder, _SHARD_FILE % tuple(file_id.values())) as stream:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = unpack(encoder(chunk["text"]))
            if ids.max(initial=0) > np.iinfo(dtype).max:
                raise ValueError(f"id {ids.max()} is above the stated largest id")
            stream.write(ids.astype(dtype))
            spans = {
                "offset": tokens_written + offsets[:-1].astype(np.int64),
                "n_tokens": np.diff(offsets).astype(np.int64),
            }
            yield pa.record_batch(
                {"key": chunk["key"]}
                | {k: np.full(len(chunk), v) for k, v in file_id.items()}
                | spans
            )
            tokens_written += len(ids)


def _with_global_offsets(
    spark: SparkSession, folder: str, num_shards: int
) -> DataFrame:
    """Write the manifest of valid shards, and return the documents with their global token offset as ``start``."""
    documents = _read_documents(spark, folder)
    totals = documents.groupBy("shard", "attempt").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    manifest = with_running_totals(
        totals, {"start": "n_tokens"}, ["shard"], largest_group=num_shards
    )
    manifest.withColumn(
        "file", format_string(_SHARD_FILE, "shard", "attempt")
    ).write.parquet(f"{folder}/shards")
    starts = spark.read.schema("shard long, start long").parquet(f"{folder}/shards")
    return lookup_join(documents, starts, ["shard"], "offset").withColumn(
        "start", F.col("start") + F.col("offset")
    )


def _write_index(documents: DataFrame, folder: str, num_parts: int) -> list[int]:
    def write_partition(locations: pa.Table) -> pa.Table:
        keys = locations["key"].to_numpy()
        part = locations["part"][0].as_py()
        attempt = TaskContext.get().taskAttemptId()
        perfect_hash = PerfectHash.build(keys)
        slots = np.zeros(len(keys), SLOT_DTYPE)
        fields = [
            hash64(keys, _FINGERPRINT_SEED),
            *(locations[name].to_numpy() for name in _LOCATION_FIELDS),
        ]
        slots[perfect_hash.slots(keys)] = np.rec.fromarrays(fields, dtype=SLOT_DTYPE)
        with _open_output(folder, _INDEX_FILE % (part, attempt)) as stream:
            stream.write(perfect_hash.to_bytes() + slots.tobytes())
        return pa.table({"part": [part], "attempt": [attempt]})

    deduped_df = (
        documents.filter("key is not null")
        .groupBy("key")
        .agg(min_by(struct(*_LOCATION_FIELDS), "start").alias("place"))
    )
    by_part = deduped_df.select(
        "key", "place.*", _index_part_id(num_parts).alias("part")
    ).groupBy("part")
    attempts = dict(
        collect_at_most(
            by_part.applyInArrow(write_partition, "part long, attempt long"),
            num_parts,
            "index parts",
        )
    )
    return [attempts.get(part, -1) for part in range(num_parts)]


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{folder}/documents")


def _index_part_id(num_parts: int) -> Column:
    return pmod(xxhash64("key"), lit(num_parts))


@lru_cache(maxsize=256)
def _read_perfect_hash(folder: str, name: str) -> tuple[PerfectHash, int]:
    """Return an index file's perfect hash function and the byte offset of its slots."""
    with _open_input(folder, name) as stream:
        return PerfectHash.read(stream), stream.tell()


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:") or ":/" not in folder:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _open_input(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(folder)
    return file_system.open_input_file(f"{path}/{name}")


def _open_output(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(folder)
    return file_system.open_output_stream(f"{path}/{name}")

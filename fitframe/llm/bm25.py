"""Exact top-k BM25 text search over an inverted index sharded by document.

Each task indexes its own partition, so postings are never shuffled by term and frequent terms do not cause skew.
Each shard is searched with block-max WAND using corpus-wide statistics, so merging per-shard results is exact.
Queries are co-partitioned with the shards in blocks of bounded size; neither side is broadcast or collected.

A term is a lowercased run of letters and digits. Each distinct query term contributes

    ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))

rounded up to a multiple of ``2 ** -30``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    collect_set,
    count,
    desc,
    explode,
    inline,
    lit,
    log1p,
    pmod,
    row_number,
    sequence,
    size,
    struct,
)

from fitframe.functions.columns import col
from fitframe.llm.pretokenize import alphanumeric_runs
from fitframe.llm.ragged import sizes_to_offsets, pack
from fitframe.llm.texts import clean_text
from fitframe.llm.wand import TopK, PostingLists
from fitframe.operators.joins import lookup_join
from fitframe.runtime.arrow import SLICE_BYTES, map_batches, sliced_udf, slices
from fitframe.runtime.frames import checkpoint
from fitframe.sources.store import Store

SHARD_BYTES = 32 << 20
SHARDS_PER_TASK = 16
QUERY_TERMS_PER_BLOCK = 1 << 21
QUERIES_PER_BLOCK = 1 << 16
_SCORE_RESOLUTION = 2.0**-30
_SHARD_SCHEMA = (
    "turn int, ids array<long>, lengths array<long>, terms array<string>, list_sizes array<int>, "
    "docs binary, counts binary"
)
_HIT_SCHEMA = "query_id long, id long, score double"


@dataclass(frozen=True)
class ScoringParams:
    """BM25 parameters and corpus-wide statistics."""

    k1: float
    b: float
    mean_length: float

    def saturation(self, tf: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the BM25 term-frequency component for the given term frequencies and document lengths."""
        return (
            tf
            * (self.k1 + 1.0)
            / (tf + self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length))
        )


@dataclass(frozen=True)
class TextIndex:
    """An inverted index: one row per shard, plus corpus-wide document frequencies as ``(term, documents)``."""

    shards: DataFrame
    terms: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        store: Store,
        key: str = "doc_id",
        text: str = "text",
        shard_bytes: int = SHARD_BYTES,
    ) -> TextIndex:
        """Index the full text of each document and write the ``shards`` and ``terms`` tables to the store.

        Null text is treated as empty, and duplicate rows are indexed separately. Rows with a null integer key are
        skipped and other columns are ignored. Empty input produces an index that returns no results.
        """
        shards = store.write(
            "shards",
            map_batches(
                _select_texts(docs, key, text),
                partial(_index_partition, shard_bytes),
                _SHARD_SCHEMA,
            ),
        )
        doc_freqs = shards.select(inline(arrays_zip("terms", "list_sizes"))).toDF(
            "term", "size"
        )
        return cls(
            shards,
            store.write(
                "terms", doc_freqs.groupBy("term").agg(F.sum("size").alias("documents"))
            ),
        )

    @classmethod
    def load(cls, store: Store) -> TextIndex:
        """Load the latest index written by ``build``."""
        return cls(store.read("shards"), store.read("terms"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        key: str = "doc_id",
        text: str = "text",
        k1: float = 1.2,
        b: float = 0.75,
        terms_per_block: int = QUERY_TERMS_PER_BLOCK,
    ) -> DataFrame:
        """Return the top ``k`` documents per query as ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.

        Ties are broken by lowest id. A document must share a term with the query to match, so null or empty queries
        return no rows. Rows with the same key are merged into one query; rows with a null key are skipped.
        """
        shard_length = aggregate("lengths", lit(0).cast("long"), lambda acc, x: acc + x)
        n_shards, n_docs, n_tokens = self.shards.agg(
            count("*"), F.sum(size("ids")), F.sum(shard_length)
        ).first()
        scoring = ScoringParams(k1, b, n_tokens / n_docs if n_tokens else 1.0)
        weighted_df = checkpoint(
            self._weighted(_select_texts(queries, key, text), n_docs or 0)
        )
        n_queries, n_terms = weighted_df.agg(count("*"), F.sum(size("query"))).first()

        n_blocks = max(
            math.ceil((n_terms or 0) / terms_per_block),
            math.ceil(n_queries / QUERIES_PER_BLOCK),
            1,
        )
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        n_lanes = max(
            math.ceil(n_shards / SHARDS_PER_TASK),
            min(n_shards, math.ceil(parallelism / n_blocks)),
            1,
        )
        hits = map_batches(
            self._meetings(weighted_df, n_blocks, n_lanes),
            partial(_search_partition, k, scoring),
            _HIT_SCHEMA,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        return hits.select(
            "query_id", rank.alias("rank"), F.col("id").alias("doc_id"), "score"
        ).filter(f"rank <= {k}")

    def _weighted(self, queries: DataFrame, n_docs: int) -> DataFrame:
        """Return each query's indexed terms with their IDF weights. The join is salted for frequent terms."""
        terms = sliced_udf(lambda: _distinct_terms, "array<string>")(F.col("text"))
        terms_df = checkpoint(
            queries.select(F.col("id").alias("query_id"), terms.alias("terms"))
        )
        terms_df = terms_df.select("query_id", explode("terms").alias("term"))
        doc_freqs = self.terms.join(terms_df.select("term").distinct(), "term", "semi")
        idf = log1p((n_docs - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
        query = collect_set(struct("term", idf.alias("weight")))
        return (
            lookup_join(terms_df, doc_freqs, ["term"], "query_id")
            .groupBy("query_id")
            .agg(query.alias("query"))
        )

    def _meetings(self, queries: DataFrame, n_blocks: int, n_lanes: int) -> DataFrame:
        """Return one partition per pair of query block and shard group (``lane``), with queries sorted first."""
        all_blocks, all_lanes = (
            explode(sequence(lit(0), lit(n - 1))) for n in (n_blocks, n_lanes)
        )
        queries = queries.withColumn(
            "block", pmod(F.hash("query_id"), lit(n_blocks))
        ).withColumn("lane", all_lanes)
        shards = self.shards.select(
            struct("*").alias("shard"), (F.col("turn") % n_lanes).alias("lane")
        )
        union_df = queries.unionByName(
            shards.withColumn("block", all_blocks), allowMissingColumns=True
        )
        partitioned_df = union_df.repartitionById(
            n_blocks * n_lanes, F.col("block") * n_lanes + F.col("lane")
        )
        return partitioned_df.sortWithinPartitions(F.col("query_id").isNull()).select(
            "query_id", "query", "shard"
        )


def _select_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    return df.select(
        col(key).cast("long").alias("id"), clean_text(text).alias("text")
    ).filter("id is not null")


def _count_terms(
    texts: pa.StringArray,
) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Return the row index, term and term frequency for each distinct term in each text, ordered by row."""
    tokens = alphanumeric_runs(pc.utf8_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    keys = tokens.value_parent_indices().to_numpy() << 32 | encoded.indices.to_numpy()
    keys, tf = np.unique(keys, return_counts=True)
    terms = pa.DictionaryArray.from_arrays(keys.astype(np.int32), encoded.dictionary)
    return (keys >> 32).astype(np.int32), terms, tf.astype(np.int32)


def _distinct_terms(texts: pa.StringArray) -> pa.ListArray:
    row_idx, terms, _ = _count_terms(texts)
    return pack(
        terms.dictionary_decode(),
        sizes_to_offsets(np.bincount(row_idx, minlength=len(texts))),
    )


def _index_partition(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index a partition into shards. Searches use the ``turn`` sequence number to assign them to lanes round-robin."""
    shard_seq = TaskContext.get().partitionId()
    ids = []
    postings = []
    buffered_bytes = 0
    for chunk in (
        chunk
        for batch in batches
        for chunk in slices(batch, min(shard_bytes, SLICE_BYTES))
    ):
        row_idx, terms, tf = _count_terms(chunk["text"])
        postings.append(
            pa.record_batch({"doc": row_idx + len(ids), "term": terms, "count": tf})
        )
        ids += chunk["id"].to_pylist()
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= shard_bytes:
            yield _build_shard(
                shard_seq, np.array(ids), pa.Table.from_batches(postings)
            )
            shard_seq = shard_seq + 1
            ids = []
            postings = []
            buffered_bytes = 0
    if ids:
        yield _build_shard(shard_seq, np.array(ids), pa.Table.from_batches(postings))


def _build_shard(shard_seq: int, ids: np.ndarray, postings: pa.Table) -> pa.RecordBatch:
    """Build a shard's inverted index from its postings.

    Documents are sorted longest first, which raises top-k thresholds early and groups similar lengths into blocks.
    """
    terms = postings["term"].unify_dictionaries().combine_chunks()
    term_ids = terms.indices.to_numpy()
    doc_idx = postings["doc"].to_numpy()
    tf = postings["count"].to_numpy()
    doc_lengths = np.bincount(doc_idx, tf, len(ids)).astype(np.int64)
    doc_order = np.argsort(-doc_lengths, kind="stable")
    doc_idx = np.argsort(doc_order).astype(np.int32)[doc_idx]
    posting_order = np.argsort(term_ids.astype(np.int64) << 32 | doc_idx)
    array_cols = {
        "ids": ids[doc_order],
        "lengths": doc_lengths[doc_order],
        "terms": terms.dictionary,
        "list_sizes": np.bincount(term_ids, minlength=len(terms.dictionary)).astype(
            np.int32
        ),
    }
    return pa.record_batch(
        {"turn": pa.array([shard_seq], pa.int32())}
        | {
            name: pack(values, np.array([0, len(values)]))
            for name, values in array_cols.items()
        }
        | {
            "docs": [_to_compact_bytes(doc_idx[posting_order])],
            "counts": [_to_compact_bytes(tf[posting_order])],
        }
    )


def _to_compact_bytes(values: np.ndarray) -> bytes:
    """Serialize values using the smallest unsigned little-endian integer type that fits them."""
    return values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    ).tobytes()


class _QueryBlock:
    """A block of queries and their running top-k results. Score thresholds carry over between shards."""

    def __init__(self, k: int, batches: list[pa.RecordBatch]):
        queries = pa.Table.from_batches(batches)
        terms, weights = pc.list_flatten(queries["query"]).flatten()
        encoded = terms.dictionary_encode().combine_chunks()
        self._ids = queries["query_id"].to_numpy()
        self._terms = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self._offsets = sizes_to_offsets(
            pc.list_value_length(queries["query"]).to_numpy()
        )
        self._weights = np.zeros(len(self._terms))
        self._weights[self._codes] = weights.to_numpy()
        self._best = [TopK(k) for _ in self._ids]

    def search(self, shard: pa.StructScalar, scoring: ScoringParams) -> None:
        shard_term_ids = (
            pc.index_in(self._terms, shard["terms"].values).fill_null(-1).to_numpy()
        )
        in_shard = shard_term_ids >= 0
        if not in_shard.any():
            return
        ids, doc_lengths, sizes = (
            shard[name].values.to_numpy() for name in ("ids", "lengths", "list_sizes")
        )
        buffers = (shard[name].as_buffer() for name in ("docs", "counts"))
        doc_idx, tf = (
            np.frombuffer(buffer, f"<u{buffer.size // sizes.sum()}")
            for buffer in buffers
        )
        weights = np.zeros(len(sizes))
        weights[shard_term_ids[in_shard]] = self._weights[in_shard] / _SCORE_RESOLUTION
        impacts = np.ceil(
            scoring.saturation(tf, doc_lengths[doc_idx]) * np.repeat(weights, sizes)
        )
        postings = PostingLists(ids, sizes_to_offsets(sizes), doc_idx, impacts)
        term_ids = shard_term_ids[self._codes]
        for (start, end), top_k in zip(pairwise(self._offsets), self._best):
            postings.search(term_ids[start:end][term_ids[start:end] >= 0], top_k)

    def hits(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "query_id": np.repeat(
                    self._ids, [len(top_k.ids) for top_k in self._best]
                ),
                "id": np.concatenate([top_k.ids for top_k in self._best]),
                "score": np.concatenate([top_k.scores for top_k in self._best])
                * _SCORE_RESOLUTION,
            }
        )


def _search_partition(
    k: int, scoring: ScoringParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_batches, block = [], None
    for batch in batches:
        n_queries = batch["shard"].null_count
        if n_queries:
            query_batches.append(
                batch.select(["query_id", "query"]).take(np.arange(n_queries))
            )
        for shard in batch["shard"][n_queries:]:
            if query_batches:
                query_batches, block = [], _QueryBlock(k, query_batches)
            if block:
                block.search(shard, scoring)
    if block:
        yield block.hits()

"""Approximate nearest neighbour search by inner product, over balanced posting lists (Chen et al., 2021).

Centroids are fitted on a bounded sample. Every row is assigned to the list of its nearest centroid, and boundary rows
are replicated to additional lists. A query traverses the centroid graph and probes the lists within a ratio of its
minimum centroid distance. That ratio is calibrated by measuring recall against brute force. Lists are joined with
their queries in pages of bounded size, so a skewed list holding a third of all rows is spread over many tasks.
Duplicate vectors that cannot win the tie-break are not scored, which avoids all-pairs comparisons within a large
group of duplicates.

Rows are excluded if their key is null, or their vector is null, zero, or contains a null or non-finite value.
Shorter vectors are zero-padded. Other columns are ignored, and an empty table returns no results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    ceil,
    collect_list,
    count_distinct,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    hypot,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from fitframe.functions.columns import col, is_finite
from fitframe.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from fitframe.llm.ragged import (
    sizes_to_offsets,
    parent_indices,
    pack,
    iter_key_runs,
    unpack,
)
from fitframe.runtime.arrow import map_batches, sliced_udf, slices
from fitframe.runtime.frames import checkpoint, collect_at_most

_HIT_SCHEMA = "query_id long, id long, score double"
_ROUNDING_TOLERANCE = 1e-12
_TILE_ROWS = 1024


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building a vector index.

    Attributes:
        sample_per_list: training rows sampled per centroid. There are about ``sqrt(row count)`` centroids.
        sample_values: maximum sample size, in vector components. Reaching it reduces the number of lists.
        replicas: maximum number of lists a row is assigned to.
        boundary_ratio: a row is replicated to lists within this multiple of its minimum squared distance.
        page_rows: approximate number of rows, or queries, per page. Larger pages shuffle less and use more memory.
    """

    sample_per_list: int = 64
    sample_values: int = 1 << 24
    replicas: int = 4
    boundary_ratio: float = 1.2
    page_rows: int = 8192


@dataclass(frozen=True)
class PruningCalibration:
    """A distance ratio and its recall, measured against brute force on a sample of the queries."""

    ratio: float
    recall: float


@dataclass(frozen=True)
class SphereTransform:
    """Maps rows and queries onto a unit sphere with one extra dimension, where nearer means a larger inner product."""

    dimensions: int
    longest: float

    def rows(self, vectors: pa.ListArray) -> np.ndarray:
        """Divide all rows by the maximum norm, and append a component that gives each unit length."""
        scaled = _to_matrix(vectors, self.dimensions) / self.longest
        return np.column_stack([scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))])

    def queries(self, vectors: pa.ListArray) -> np.ndarray:
        """Normalize each query to unit length, which preserves its ranking."""
        return _l2_normalize(
            np.pad(_to_matrix(vectors, self.dimensions), ((0, 0), (0, 1)))
        )


@dataclass(frozen=True)
class VectorIndex:
    """The centroid graph, the distinct rows as ``(id, vector, lists)``, and the number of keys nearest to each list."""

    settings: IndexSettings
    sphere: SphereTransform
    graph: CentroidGraph
    rows: DataFrame
    own_rows: np.ndarray

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        settings: IndexSettings = IndexSettings(),
    ) -> VectorIndex:
        """Fit the centroids and assign every row to its posting lists."""
        rows = _select_valid_vectors(df, key, vector)
        norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
        count, dimensions, max_norm = rows.agg(
            F.count("*"), F.max(F.size("vector")), F.max(norm)
        ).first()
        sphere = SphereTransform(dimensions or 1, max_norm or 1.0)
        max_lists = settings.sample_values // (
            settings.sample_per_list * sphere.dimensions
        )
        num_lists = max(min(math.isqrt(count), max_lists), 1)
        sample = sphere.rows(
            _collect_sample(rows, num_lists * settings.sample_per_list)[
                "vector"
            ].combine_chunks()
        )
        # Deduplicate the sample: centroids cannot separate identical vectors and would be wasted on them.
        sample = (
            np.unique(sample, axis=0) if count else np.zeros((1, sphere.dimensions + 1))
        )
        graph = CentroidGraph.build(
            _l2_normalize(fit_balanced_centroids(sample, num_lists))
        )
        assigned_lists = _assign_lists_udf(
            lambda v: graph.closure(
                sphere.rows(v), settings.boundary_ratio, settings.replicas
            )
        )
        rows = checkpoint(rows.distinct().withColumn("lists", assigned_lists))
        key_counts = dict(
            collect_at_most(
                rows.groupBy(F.col("lists")[0]).agg(count_distinct("id")),
                num_lists,
                "lists",
            )
        )
        return cls(
            settings,
            sphere,
            graph,
            rows,
            np.array([key_counts.get(n, 0) for n in range(len(graph.centroids))]),
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        key: str = "vec_id",
        vector: str = "embedding",
        sample_size: int = 256,
    ) -> PruningCalibration:
        """Estimate the smallest distance ratio that achieves the target ``recall`` on up to ``sample_size`` queries."""
        sample = _collect_sample(
            _select_valid_vectors(queries, key, vector), sample_size
        )
        sample = sample.take(np.unique(sample["id"].to_numpy(), return_index=True)[1])
        ids = sample["id"].to_numpy()
        vectors = sample["vector"].combine_chunks()
        brute_force = partial(
            _search_all_rows, ids, _to_matrix(vectors, self.sphere.dimensions), k
        )
        ground_truth = _best(
            map_batches(self.rows, brute_force, f"{_HIT_SCHEMA}, lists array<int>"), k
        ).toArrow()
        if not ground_truth.num_rows:
            return PruningCalibration(math.inf, 1.0)

        (list_ids, offsets), points = unpack(
            ground_truth["lists"].combine_chunks()
        ), self.sphere.queries(vectors)
        query_idx = np.searchsorted(ids, ground_truth["query_id"].to_numpy())[
            parent_indices(offsets)
        ]
        distances = (
            squared_distances(points, self.graph.centroids) + _ROUNDING_TOLERANCE
        )
        min_ratios = np.minimum.reduceat(
            distances[query_idx, list_ids] / distances.min(axis=1)[query_idx],
            offsets[:-1],
        )
        # Graph traversal may miss a list, so measure the actual recall of each ratio. The last one probes all lists.
        for ratio in [
            *np.quantile(min_ratios, np.linspace(recall, 1, 6), method="higher")
            * (1 + 1e-9),
            math.inf,
        ]:
            visited = np.zeros(distances.shape, bool)
            for row, nodes in zip(visited, self.graph.within_ratio(points, ratio)):
                row[nodes] = True
            measured_recall = float(
                np.logical_or.reduceat(
                    visited[query_idx, list_ids], offsets[:-1]
                ).mean()
            )
            if measured_recall >= recall:
                break
        return PruningCalibration(float(ratio), measured_recall)

    def search(
        self,
        queries: DataFrame,
        k: int,
        ratio: float,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows found per query.

        Rows with the same key as the query are excluded. The score is the inner product of the original vectors in
        double precision, and ties go to the smaller key. Both queries and results are deduplicated. A query whose
        lists are too short for ``k`` results probes additional lists.
        """
        graph = self.graph
        sphere = self.sphere
        quota_fractions = self.own_rows / (k + 1)
        probe_lists = _assign_lists_udf(
            lambda vectors: graph.within_ratio(
                sphere.queries(vectors), ratio, quota_fractions
            )
        )
        routed_queries = checkpoint(
            _select_valid_vectors(queries, key, vector)
            .withColumn("lists", probe_lists)
            .distinct()
        )
        pairs = self._page_pairs(
            routed_queries, checkpoint(_limit_duplicates(self.rows, k + 1))
        )
        hits = map_batches(
            pairs, partial(_search_pages, sphere.dimensions, k), _HIT_SCHEMA
        )
        return _best(hits, k).select(
            "query_id", "rank", F.col("id").alias("vec_id"), "score"
        )

    def _page_pairs(self, queries: DataFrame, rows: DataFrame) -> DataFrame:
        """Cross join query pages with row pages within each bucket (the ``shelf`` column), in one shuffle.

        Short lists share a bucket, and a vector is shuffled once per bucket rather than once per list.
        """
        bucket_by_list = self._shelves(rows)
        buckets = explode(
            array_distinct(transform("lists", lambda list_id: bucket_by_list[list_id]))
        )
        sides = {
            "queries": queries.withColumn("shelf", buckets),
            "rows": rows.withColumn("shelf", buckets),
        }
        query_page_counts, row_page_counts = (
            df.groupBy("shelf").agg(
                ceil(F.count("*") / self.settings.page_rows).alias(f"{name}_pages")
            )
            for name, df in sides.items()
        )
        # Safe to broadcast: at most one row per list, and the sample size limit bounds the number of lists.
        page_counts = broadcast(
            checkpoint(query_page_counts.join(row_page_counts, "shelf"))
        )
        bucket_lists = F.filter(
            "lists", lambda list_id: bucket_by_list[list_id] == F.col("shelf")
        ).alias("lists")

        def assign_pages(side: str, other_side: str) -> DataFrame:
            return (
                sides[side]
                .join(page_counts, "shelf")
                .select(
                    "shelf",
                    pmod(xxhash64("id", "vector"), f"{side}_pages").alias(
                        f"{side}_page"
                    ),
                    explode(sequence(lit(0), F.col(f"{other_side}_pages") - 1)).alias(
                        f"{other_side}_page"
                    ),
                    struct("id", "vector", bucket_lists).alias(side),
                )
            )

        paged_df = assign_pages("queries", "rows").unionByName(
            assign_pages("rows", "queries"), allowMissingColumns=True
        )
        pages = [collect_list(name).alias(name) for name in sides]
        return (
            paged_df.groupBy("shelf", "queries_page", "rows_page")
            .agg(*pages)
            .select(*sides)
        )

    def _shelves(self, rows: DataFrame) -> Column:
        """Return each list's bucket id as a literal array. Consecutive lists share a bucket while they fit a page."""
        num_lists = len(self.graph.centroids)
        members = rows.select(explode("lists").alias("list"))
        sizes = dict(
            collect_at_most(members.groupBy("list").count(), num_lists, "lists")
        )
        bucket_ids, bucket_id, bucket_rows = [], 0, 0
        for size in (sizes.get(list_id, 0) for list_id in range(num_lists)):
            if bucket_rows + size > self.settings.page_rows:
                bucket_id, bucket_rows = bucket_id + 1, 0
            bucket_ids.append(bucket_id)
            bucket_rows += size
        return expr(f"array({', '.join(map(str, bucket_ids))})")


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    rows = df.select(col(key).cast("long").alias("id"), col(vector).alias("vector"))
    return rows.filter(
        F.col("id").isNotNull()
        & forall("vector", is_finite)
        & exists("vector", lambda x: x != 0)
    )


def _limit_duplicates(rows: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` smallest keys per vector. Spark also applies limits of up to 1,000 before the shuffle."""
    # The hash is only an optimization: it lets the sort skip most full-array comparisons.
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64("vector"), "vector").orderBy("id")
    )
    return (
        rows.withColumn("copy", row_number).filter(F.col("copy") <= count).drop("copy")
    )


def _collect_sample(rows: DataFrame, size: int) -> pa.Table:
    """Collect the ``size`` rows with the smallest key hashes. Keys are sampled first, so few vectors are shuffled."""
    sampled_keys = rows.select("id").distinct().orderBy(xxhash64("id")).limit(size)
    return (
        rows.join(broadcast(sampled_keys), "id", "semi")
        .distinct()
        .orderBy("id", "vector")
        .limit(size)
        .toArrow()
    )


def _assign_lists_udf(
    select_lists: Callable[[pa.ListArray], list[np.ndarray]],
) -> Column:
    def assign_lists(vectors: pa.ListArray) -> pa.ListArray:
        assignments = select_lists(vectors)
        return pack(
            np.concatenate(assignments),
            sizes_to_offsets(np.array([len(nodes) for nodes in assignments])),
        )

    return sliced_udf(lambda: assign_lists, "array<int>")(F.col("vector"))


def _best(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` hits per query. A row found in several lists has the same score and dense rank in each."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    values, offsets = unpack(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(vectors), sizes.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dimensions]


def _find_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each query's top ``k`` hits among the given rows, and the row indices of those hits.

    A matrix product selects the candidates. Its rounding error depends on the position in the matrix, so candidates
    are rescored component by component.
    """
    unique_idx = np.arange(len(ids))
    if len(np.unique(ids)) < len(ids):
        unique_idx = np.unique(
            np.column_stack([ids, vectors.view(np.int64)]), axis=0, return_index=True
        )[1]
        ids = ids[unique_idx]
        vectors = vectors[unique_idx]
    not_self = query_ids[:, None] != ids
    approx_scores = np.where(not_self, queries @ vectors.T, -np.inf)
    kth = max(len(ids) - k, 0)
    tolerance = (
        _ROUNDING_TOLERANCE
        * np.abs(queries).sum(axis=1, keepdims=True)
        * np.abs(vectors).max()
    )
    query_idx, row_idx = np.nonzero(
        not_self
        & (
            approx_scores
            >= np.partition(approx_scores, kth, axis=1)[:, [kth]] - tolerance
        )
    )
    scores = np.zeros(len(query_idx))
    for left, right in zip(queries.T.copy(), vectors.T.copy()):
        scores += left[query_idx] * right[row_idx]
    order = np.lexsort((ids[row_idx], -scores, query_idx))[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    hits = {
        "query_id": query_ids[query_idx[order]],
        "id": ids[row_idx[order]],
        "score": scores[order],
    }
    return pa.record_batch(hits), unique_idx[row_idx[order]]


class _Page:
    """One page of vectors. ``lists`` maps each posting list id to the row indices of its members."""

    def __init__(self, page: pa.ListScalar, dimensions: int):
        ids, vectors, lists = page.values.flatten()
        self._ids = ids.to_numpy()
        self._vectors = _to_matrix(vectors, dimensions)
        list_ids, offsets = unpack(lists)
        order = np.argsort(list_ids, kind="stable")
        list_ids, members = list_ids[order], parent_indices(offsets)[order]
        self.lists = {
            list_ids[run.start]: members[run] for run in iter_key_runs(list_ids)
        }

    def tiles(self, list_id: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and vectors of a posting list in chunks small enough for pairwise scoring."""
        chunks = np.array_split(
            self.lists[list_id], math.ceil(len(self.lists[list_id]) / _TILE_ROWS)
        )
        return [(self._ids[chunk], self._vectors[chunk]) for chunk in chunks]


def _search_pages(
    dimensions: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in (pair for batch in batches for pair in zip(*batch.columns)):
        query_page, row_page = (_Page(page, dimensions) for page in pair)
        for list_id in query_page.lists.keys() & row_page.lists.keys():
            for query_tile, row_tile in product(
                query_page.tiles(list_id), row_page.tiles(list_id)
            ):
                yield _find_top_k(*query_tile, *row_tile, k)[0]


def _search_all_rows(
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in (chunk for batch in batches for chunk in slices(batch)):
        hits, row_idx = _find_top_k(
            query_ids,
            queries,
            rows["id"].to_numpy(),
            _to_matrix(rows["vector"], queries.shape[1]),
            k,
        )
        yield hits.append_column("lists", rows["lists"].take(row_idx))

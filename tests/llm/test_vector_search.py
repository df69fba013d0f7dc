"""Tests for approximate nearest neighbour search, compared with brute-force search."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from fitframe.llm import reports, vector_search
from fitframe.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from fitframe.llm.vector_search import IndexSettings, VectorIndex
from tests.llm.support import write_data_dir


def validate_and_compute_recall(result_df, vectors: np.ndarray, k: int = 20) -> float:
    """Validate ranks and scores for query IDs 0, 20, 40 and so on, and return recall@k."""
    by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        by_query[row.query_id].append(row)
    assert list(by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in by_query.items():
        scores = (vectors.astype(float) * vectors[query_id]).cumsum(axis=1)[:, -1]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [(-row.score, row.vec_id) for row in rows] == sorted(
            {(-scores[row.vec_id], row.vec_id) for row in rows}
        )
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(by_query))


def test_report_meets_recall_target(spark, small):
    vectors = np.array(
        pq.read_table(f"{small}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        validate_and_compute_recall(reports.nearest_embeddings(spark, small), vectors)
        >= 0.95
    )


def test_search_handles_varying_norms_and_duplicates_with_few_probes(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=6000)] + 0.4 * rng.normal(
        size=(6000, 16)
    )
    vectors = (vectors * rng.uniform(0.7, 1.3, (6000, 1))).astype(np.float32)
    vectors[::3] = vectors[0]
    table = pa.table(
        {
            "vec_id": range(6000),
            "embedding": list(vectors),
            "id": ["clash"] * 6000,
            "lists": [0] * 6000,
        }
    )
    df = spark.createDataFrame(table).repartition(4)
    index = VectorIndex.build(df, settings=IndexSettings(page_rows=64))
    queries = df.filter("vec_id % 20 = 0")
    pruning = index.calibrate(queries, 20, sample_size=100)
    assert pruning.recall >= 0.95
    assert (
        validate_and_compute_recall(index.search(queries, 20, pruning.ratio), vectors)
        >= 0.9
    )

    index_stats = index.rows.agg(
        count("*"), F.min(size("lists")), F.max(size("lists"))
    ).first()
    assert index_stats[:2] == (6000, 1) and index_stats[2] > 1
    probed_lists = index.graph.within_ratio(
        index.sphere.queries(pa.array(list(vectors[1::3]))), pruning.ratio
    )
    assert (
        np.mean([len(list_ids) for list_ids in probed_lists])
        < len(index.graph.centroids) / 4
    )


def test_duplicate_vectors_and_rows_are_ranked_exactly_without_all_pairs_comparison(
    spark, monkeypatch
):
    vectors = np.random.default_rng(9).normal(size=(3000, 8)).astype(np.float32)
    vectors[100:] = 3 * vectors[0]
    keys = [*range(3000), *[40] * 1500]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": keys, "embedding": list(vectors[keys])})
    ).repartition(4)
    index = VectorIndex.build(vectors_df)
    captured = []
    map_batches = vector_search.map_batches
    monkeypatch.setattr(
        vector_search,
        "map_batches",
        lambda df, *args: captured.append(df) or map_batches(df, *args),
    )

    assert (
        validate_and_compute_recall(
            index.search(vectors_df.filter("vec_id % 20 = 0"), 20, math.inf), vectors
        )
        == 1
    )
    max_queries, total_rows = (
        captured[0].agg(F.max(size("queries")), F.sum(size("rows"))).first()
    )
    assert max_queries <= 150 and total_rows <= (100 + 21) * index.settings.replicas


def test_search_skips_invalid_vectors_and_deduplicates_rows(spark, tmp_path):
    valid = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [2, 5]),
        (1, [2, 5]),
        (2, [2]),
        (3, [-1, 1, 1]),
    ]
    invalid = [
        (20, None),
        (40, [0, 0]),
        (60, [1, None]),
        (80, [math.nan, 1]),
        (100, [math.inf]),
        (4, []),
        (None, [9]),
    ]
    keys, vectors = zip(*valid, *invalid)
    table = pa.table(
        {"vec_id": keys, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    result_df = reports.nearest_embeddings(
        spark, write_data_dir(tmp_path, embeddings=table)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_clusters_are_balanced_and_graph_finds_nearest_centroid():
    rng = np.random.default_rng(8)
    points = np.vstack([rng.normal(0, 0.1, (9000, 6)), rng.normal(5, 1, (3000, 6))])
    graph = CentroidGraph.build(fit_balanced_centroids(points, 200))
    nearest = squared_distances(points, graph.centroids).argmin(axis=1)
    assert np.bincount(nearest).max() < 2 * len(points) / 200
    assert (
        np.mean(
            [list_ids[0] for list_ids in graph.closure(points[::10], 1.2, 4)]
            == nearest[::10]
        )
        > 0.98
    )
    assert all(
        len(list_ids) == 200 for list_ids in graph.within_ratio(points[:3], math.inf)
    )


def test_empty_table(spark, empty):
    assert reports.nearest_embeddings(spark, empty).collect() == []

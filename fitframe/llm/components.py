"""Connected components of a graph stored as an edge list with integer node ids.

Each task contracts the edges in its partition into star graphs. A node assigned to several roots connects those roots,
and the resulting, much smaller graph is contracted recursively. Edges of high-degree nodes are distributed across
tasks like any other edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, xxhash64

from fitframe.operators.joins import lookup_join
from fitframe.runtime.arrow import map_batches
from fitframe.runtime.frames import checkpoint

EDGES_PER_TASK = 1 << 19
COMPONENT_SCHEMA = "node long, root long"
Edges = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``(node, root)`` for each node in a two-column edge list. The root is the component's smallest node."""
    edges_df = checkpoint(edges_df.toDF("a", "b"))
    num_partitions = math.ceil(edges_df.count() / links_per_task)
    if num_partitions <= 1:
        return map_batches(edges_df.coalesce(1), _contract_partition, COMPONENT_SCHEMA)

    # Partition by the lower endpoint hash, so a random subset of nodes have all their edges in one partition.
    hash_a, hash_b = (xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b"))
    partitioned_df = edges_df.repartitionByRange(
        num_partitions, least(hash_a, hash_b), greatest(hash_a, hash_b)
    )
    stars_df = checkpoint(
        map_batches(partitioned_df, _contract_partition, COMPONENT_SCHEMA).distinct()
    )
    leaders_df = checkpoint(stars_df.groupBy("node").agg(F.min("root").alias("leader")))
    root_edges_df = (
        stars_df.join(leaders_df, "node")
        .filter("root != leader")
        .select("root", "leader")
        .distinct()
    )
    merged_df = connected_components(
        root_edges_df, links_per_task, seed + 1
    ).withColumnRenamed("node", "leader")
    root = coalesce("root", "leader").alias("root")
    return lookup_join(leaders_df, merged_df, ["leader"], "node", "left").select(
        "node", root
    )


def contract_edges(chunks: Iterable[Edges]) -> Edges:
    """Return the nodes and the smallest node reachable from each. Memory scales with nodes, not edges."""
    buffer = [(np.zeros(0, np.int64),) * 2]
    num_edges = 0
    for chunk in chunks:
        buffer.append(chunk)
        num_edges += len(chunk[0])
        if num_edges > EDGES_PER_TASK:
            buffer, num_edges = [_find_roots(buffer)], 0
    return _find_roots(buffer)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes, roots = contract_edges(
        (batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches
    )
    yield pa.record_batch({"node": nodes, "root": roots})


def _find_roots(chunks: list[Edges]) -> Edges:
    """Run union-find: attach each edge's larger endpoint to the smaller, compress paths, repeat on unmerged edges."""
    nodes, endpoints = np.unique(
        np.concatenate([ids for side in zip(*chunks) for ids in side]),
        return_inverse=True,
    )
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]

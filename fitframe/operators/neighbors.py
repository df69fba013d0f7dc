"""A k-nearest-neighbor join that avoids a cross join.

A k-d tree partitions the space into cells. Each query first searches its own cell to get an upper bound on the
distance to its k-th neighbor (the search radius, ``reach``), then probes only the other cells within that radius.

To limit skew, queries are deduplicated, duplicate candidates are capped at the k lowest keys (the rest could never
be selected), and a cell with many queries is searched in slices. The tree shipped to every task is bounded in size;
cells that remain oversized are subdivided.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from fitframe.operators.distances import (
    BoundingBoxTree,
    DistanceMetric,
    cell_of,
    build_kd_tree,
)
from fitframe.runtime.arrow import batch_udf, map_batches, to_numpy
from fitframe.runtime.frames import checkpoint
from fitframe.runtime.partials import AggregationRequest, aggregate

MAX_CELLS = 16_384
CANDIDATES_PER_TASK = 200_000
QUERIES_PER_TASK = 50_000
_MIN_CELL_ROWS = 500
_MIN_SAMPLE_ROWS = 2048
_SAMPLE_ROWS_PER_CELL = 32
_SUBCELLS_PER_SLICE = 2
_LEAF_ROWS = 96
_TASK_KEYS = ("cell", "query_slice", "candidate_slice")


def knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: DistanceMetric,
    slack: float = 0.0,
) -> DataFrame:
    """Return each distinct query ``point`` with its ``neighbors``: up to k of ``(distance, key, ...)``, nearest first.

    Both inputs need an array column ``point``, with null for a missing coordinate. Candidates also need a unique
    ``key``; ties are broken by the lowest key. Any other candidate columns are included in each neighbor struct.

    Args:
        slack: Approximation tolerance; 0 is exact. Otherwise a region is pruned unless it could be ``1 + slack``
            times nearer than the current k-th neighbor, so each distance is within that factor of the exact
            distance at the same rank.
    """
    # The hash is only an optimization: it lets the sort skip most full-array comparisons.
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("point"), "point").orderBy("key")
    )
    eligible_df = checkpoint(
        candidates.withColumn("_copy", duplicate_rank)
        .filter(col("_copy") <= k)
        .drop("_copy")
    )
    search = _NeighborSearch(k, metric, slack)
    boxes = _partition_space(eligible_df, metric)
    cell_id = batch_udf(partial(cell_of, boxes.tree), "long")(col("point"))
    assigned_df = checkpoint(eligible_df.withColumn("cell", cell_id))
    slices = _count_slices_per_cell(assigned_df, CANDIDATES_PER_TASK)
    subcells = _SubCells(assigned_df, slices, boxes, search)
    if slices:
        assigned_df = checkpoint(subcells.at_home(assigned_df))
        slices = _count_slices_per_cell(assigned_df, CANDIDATES_PER_TASK)
    cell_index = _CellIndex(
        assigned_df, slices, boxes.tree.n_leaves + subcells.count, search
    )

    points_df = (
        queries.select("point")
        .distinct()
        .withColumns({"cell": cell_id, "reach": lit(math.inf)})
    )
    local_neighbors_df = checkpoint(
        search.best(cell_index.search(subcells.at_home(points_df)))
    )
    radius = coalesce(get("neighbors", k - 1)["distance"], lit(math.inf))
    radius_df = local_neighbors_df.select("point", radius.alias("reach"))
    probes = map_batches(
        radius_df,
        partial(search.probe, boxes),
        "point array<double>, reach double, cell long",
    )
    probes = subcells.within_reach(probes, radius_df.withColumn("cell", cell_id))
    return search.best(cell_index.search(probes).unionByName(local_neighbors_df))


@dataclass(frozen=True)
class _NeighborSearch:
    """Runs the executor-side steps of the join and merges their results."""

    k: int
    metric: DistanceMetric
    slack: float

    def best(self, partial_df: DataFrame) -> DataFrame:
        """Merge each point's per-task lists of up to k neighbors into its overall top k."""
        top_k = F.slice(sort_array(flatten(collect_list("neighbors"))), 1, self.k)
        return partial_df.groupBy("point").agg(top_k.alias("neighbors"))

    def probe(
        self, boxes: BoundingBoxTree, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each ``(point, reach)`` row to all other cells that could contain a nearer candidate."""
        for batch in batches:
            radius = to_numpy(batch["reach"]) / (1 + self.slack)
            routes = list(
                boxes.other_cells_within(to_numpy(batch["point"]), radius, self.metric)
            )
            if routes:
                cells = np.concatenate(
                    [np.full(len(rows), cell) for cell, rows in routes]
                )
                yield batch.take(
                    np.concatenate([rows for _, rows in routes])
                ).append_column("cell", pa.array(cells))

    def within_cell(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each query's nearest neighbors among one task's candidates, limited to its search radius."""
        candidates = candidates.sort_by("key")
        query_idx = candidate_idx = np.zeros(0, int)
        distances = np.zeros(0)
        if len(queries) and len(candidates):
            points = to_numpy(queries["point"])
            others = to_numpy(candidates["point"])
            query_idx, candidate_idx, distances = self._closest(
                points, to_numpy(queries["reach"]).copy(), others
            )
        matches = candidates.select(_get_neighbor_fields(candidates.column_names)).take(
            candidate_idx
        )
        fields = [
            pa.array(distances),
            *[column.combine_chunks() for column in matches.columns],
        ]
        neighbors = pa.StructArray.from_arrays(
            fields, ["distance", *matches.column_names]
        )
        offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1)).astype(
            np.int32
        )
        return pa.table(
            {
                "point": queries["point"],
                "neighbors": pa.ListArray.from_arrays(offsets, neighbors),
            }
        )

    def _closest(
        self, points: np.ndarray, reach: np.ndarray, others: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sorted ``(query, candidate, distance)`` arrays, repeating the two-phase search on a local k-d tree."""
        tree = build_kd_tree(others, self.metric, _LEAF_ROWS)
        leaf_members = _group_indices_by_value(cell_of(tree, others))
        top_k = np.full((len(points), self.k), np.inf)
        pruning_radius = reach / (1 + self.slack)
        matches = []

        def search_leaf(leaf: int, rows: np.ndarray) -> None:
            distances = self.metric.between(points[rows], others[leaf_members[leaf]])
            top_k[rows] = np.partition(
                np.hstack([top_k[rows], distances]), self.k - 1, axis=1
            )[:, : self.k]
            reach[rows] = np.minimum(reach[rows], top_k[rows, -1])
            pruning_radius[rows] = reach[rows] / (1 + self.slack)
            row, column = np.nonzero(
                (distances <= reach[rows, None]) & np.isfinite(distances)
            )
            matches.append(
                (rows[row], leaf_members[leaf][column], distances[row, column])
            )

        for leaf, query_idx in _group_indices_by_value(cell_of(tree, points)).items():
            search_leaf(leaf, query_idx)
        boxes = BoundingBoxTree.merge([BoundingBoxTree.of_leaves(tree, others)])
        for leaf, query_idx in boxes.other_cells_within(
            points, pruning_radius, self.metric
        ):
            search_leaf(leaf, query_idx)

        query_idx, candidate_idx, distances = map(np.concatenate, zip(*matches))
        in_radius = np.flatnonzero(distances <= reach[query_idx])
        order = in_radius[
            np.lexsort(
                [candidate_idx[in_radius], distances[in_radius], query_idx[in_radius]]
            )
        ]
        top_k_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self.k
        ]
        return query_idx[top_k_idx], candidate_idx[top_k_idx], distances[top_k_idx]


class _SubCells:
    """Subdivides each oversized cell with its own k-d tree, built on an executor and stored as a DataFrame row."""

    def __init__(
        self,
        candidates: DataFrame,
        slices: dict[int, int],
        boxes: BoundingBoxTree,
        search: _NeighborSearch,
    ):
        self.count = _SUBCELLS_PER_SLICE * sum(slices.values())
        self._top = boxes.tree
        self._search = search
        if not slices:
            return

        def build_subtree(sample: pa.Table) -> pa.Table:
            cell = sample["cell"][0].as_py()
            points = to_numpy(sample.sort_by("key")["point"])
            tree = build_kd_tree(
                points,
                search.metric,
                math.ceil(len(points) / (_SUBCELLS_PER_SLICE * slices[cell])),
            )
            return pa.table(
                {"cell": [cell], "boxes": [pickle.dumps(boxes.inside(cell, tree))]}
            )

        self._is_crowded = expr(f"cell in ({', '.join(map(str, slices))})")
        is_sampled = (
            pmod(xxhash64("key"), lit(CANDIDATES_PER_TASK))
            < _SUBCELLS_PER_SLICE * _SAMPLE_ROWS_PER_CELL
        )
        samples = candidates.filter(self._is_crowded & is_sampled).groupBy("cell")
        self._trees = checkpoint(
            samples.applyInArrow(build_subtree, "cell long, boxes binary")
        )

    def at_home(self, df: DataFrame) -> DataFrame:
        """Reassign each row in an oversized ``cell`` to the subcell that contains its ``point``."""

        def group_by_subcell(
            rows: pa.Table, boxes: BoundingBoxTree
        ) -> list[tuple[int, np.ndarray]]:
            return list(
                _group_indices_by_value(
                    cell_of(boxes.tree, to_numpy(rows["point"]))
                ).items()
            )

        return self._route(df, group_by_subcell) if self.count else df

    def within_reach(self, probes: DataFrame, queries: DataFrame) -> DataFrame:
        """Route probes and queries in oversized cells to the unsearched subcells within their search radius."""
        global_tree, search = self._top, self._search

        def find_subcells(
            rows: pa.Table, boxes: BoundingBoxTree
        ) -> list[tuple[int, np.ndarray]]:
            points = to_numpy(rows["point"])
            radius = to_numpy(rows["reach"]) / (1 + search.slack)
            external_idx = np.flatnonzero(
                cell_of(global_tree, points) != rows["cell"][0].as_py()
            )
            external_by_leaf = _group_indices_by_value(
                cell_of(boxes.tree, points[external_idx])
            )
            other_routes = boxes.other_cells_within(points, radius, search.metric)
            return [
                *(
                    (leaf, external_idx[indices])
                    for leaf, indices in external_by_leaf.items()
                ),
                *other_routes,
            ]

        return (
            self._route(
                probes.unionByName(queries.filter(self._is_crowded)), find_subcells
            )
            if self.count
            else probes
        )

    def _route(
        self,
        df: DataFrame,
        router: Callable[[pa.Table, BoundingBoxTree], list[tuple[int, np.ndarray]]],
    ) -> DataFrame:
        df, columns = checkpoint(df), df.columns

        def route_group(rows: pa.Table, trees: pa.Table) -> pa.Table:
            rows = rows.select(columns)
            if not len(rows) or not len(trees):
                return rows
            routes = [
                (0, np.zeros(0, int)),
                *router(rows, pickle.loads(trees["boxes"][0].as_buffer())),
            ]
            leaves = np.concatenate(
                [np.full(len(indices), leaf) for leaf, indices in routes]
            )
            routed_rows = rows.take(np.concatenate([indices for _, indices in routes]))
            return routed_rows.set_column(
                columns.index("cell"), "cell", [leaves << 32 | rows["cell"][0].as_py()]
            )

        oversized_df = df.filter(self._is_crowded)
        salt_counts = _count_slices_per_cell(oversized_df, CANDIDATES_PER_TASK)
        rows = _sliced(
            oversized_df, "point", "_salt", salt_counts, "_copy", {}
        ).groupBy("cell", "_salt")
        trees = _sliced(self._trees, "cell", "_copy", {}, "_salt", salt_counts).groupBy(
            "cell", "_salt"
        )
        return (
            rows.cogroup(trees)
            .applyInArrow(route_group, df.schema.simpleString())
            .union(df.filter(~self._is_crowded))
        )


class _CellIndex:
    """Candidates indexed by cell, for cogrouping with the queries routed to each cell."""

    def __init__(
        self,
        candidates: DataFrame,
        slices: dict[int, int],
        n_cells: int,
        search: _NeighborSearch,
    ):
        self._candidates = candidates
        self._slices = slices
        self._n_cells = n_cells
        self._search = search
        neighbor = struct(
            lit(0.0).alias("distance"), *_get_neighbor_fields(candidates.columns)
        )
        self._schema = candidates.select(
            "point", array(neighbor).alias("neighbors")
        ).schema.simpleString()

    def search(self, probes: DataFrame) -> DataFrame:
        """Return ``(point, neighbors)`` for each ``(point, reach, cell)`` probe and candidate slice of that cell."""
        probes = checkpoint(probes)
        query_slices = _count_slices_per_cell(probes, QUERIES_PER_TASK)
        queries = _sliced(
            probes,
            "point",
            "query_slice",
            query_slices,
            "candidate_slice",
            self._slices,
        )
        candidates = _sliced(
            self._candidates,
            "key",
            "candidate_slice",
            self._slices,
            "query_slice",
            query_slices,
        )
        # Set the partition count explicitly: AQE coalesces by byte size and would run this CPU-heavy work serially.
        n_groups = (
            self._n_cells + sum(query_slices.values()) + sum(self._slices.values())
        )
        sides = [
            side.repartition(2 * n_groups + 1, *_TASK_KEYS).groupBy(*_TASK_KEYS)
            for side in (queries, candidates)
        ]
        search_cell = self._search.within_cell
        return (
            sides[0]
            .cogroup(sides[1])
            .applyInArrow(lambda left, right: search_cell(left, right), self._schema)
        )


def _partition_space(candidates: DataFrame, metric: DistanceMetric) -> BoundingBoxTree:
    """Build a k-d tree from a bounded sample, then compute each cell's bounding box over all candidates."""
    n_rows = candidates.count()
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    if not n_rows:
        placeholder = np.full((1, 1), np.nan)
        return BoundingBoxTree.of_leaves(
            build_kd_tree(placeholder, metric, 1), placeholder
        )
    n_cells = min(
        max(
            min(2 * n_cores, n_rows // _MIN_CELL_ROWS),
            2 * n_rows // CANDIDATES_PER_TASK,
            1,
        ),
        MAX_CELLS,
    )
    sample_size = max(n_cells * _SAMPLE_ROWS_PER_CELL, _MIN_SAMPLE_ROWS)
    sample_df = candidates.filter(pmod(xxhash64("key"), lit(n_rows)) < sample_size)
    sample = to_numpy(
        sample_df.select("key", "point").toArrow().sort_by("key")["point"]
    )
    tree = build_kd_tree(sample, metric, math.ceil(len(sample) / n_cells))
    n_bytes = 16 * sample.shape[1] * len(tree.left)
    request = AggregationRequest(
        lambda block: [(0, BoundingBoxTree.of_leaves(tree, block["point"]))],
        n_bytes,
        BoundingBoxTree.merge,
    )
    return aggregate(
        candidates.select("point"), [request], candidates.rdd.getNumPartitions()
    )[0][0]


def _get_neighbor_fields(columns: list[str]) -> list[str]:
    return [
        "key",
        *[name for name in columns if name not in ("key", "point", *_TASK_KEYS)],
    ]


def _count_slices_per_cell(df: DataFrame, rows_per_slice: int) -> dict[int, int]:
    """Return the number of slices each oversized cell needs. Collects one row per oversized cell to the driver."""
    oversized_df = df.groupBy("cell").count().filter(col("count") > rows_per_slice)
    return {
        cell: math.ceil(count / rows_per_slice)
        for cell, count in oversized_df.collect()
    }


def _sliced(
    df: DataFrame,
    identity: str,
    own: str,
    own_slices: dict[int, int],
    other: str,
    other_slices: dict[int, int],
) -> DataFrame:
    """Salt each row into one slice on its own side of the join, and replicate it for every slice on the other side."""

    def get_slice_count(slices: dict[int, int]) -> Column:
        map_entries = ", ".join(
            f"{cell}L, {n_slices}" for cell, n_slices in slices.items()
        )
        return (
            expr(f"coalesce(try_element_at(map({map_entries}), cell), 1)")
            if map_entries
            else lit(1)
        )

    salted_df = df.withColumn(
        own, pmod(xxhash64(identity, lit(own)), get_slice_count(own_slices)).cast("int")
    )
    return salted_df.withColumn(
        other, explode(sequence(lit(0), get_slice_count(other_slices) - 1))
    )


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    unique_values, offsets = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, offsets[1:])))

"""The in-memory part of the vector index: balanced centroids and a proximity graph for nearest-centroid search.

All distances in this module are squared Euclidean distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_CELLS_PER_CHUNK = 1 << 21
_BEAM, _DEGREE = 16, 24
_REFINEMENTS, _SIZE_PENALTY = 8, 0.05


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the pairwise distance matrix between points and centroids."""
    return (
        _squared_norms(points)[:, None]
        - 2 * points @ centroids.T
        + _squared_norms(centroids)
    ).clip(0)


def fit_balanced_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Fit ``k`` centroids, capped at the number of points, with roughly equal cluster sizes.

    Centroids are initialized by recursively bisecting the points along their principal component. K-means then refines
    them, with a penalty that accumulates for as long as a cluster is oversized.
    """
    centroids, penalty = np.array(list(_bisect(points, min(k, len(points))))), 0.0
    for _ in range(_REFINEMENTS):
        labels = np.concatenate(
            [
                (squared_distances(chunk, centroids) + penalty).argmin(axis=1)
                for chunk in _iter_chunks(points, k)
            ]
        )
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        centroids = np.divide(
            sums, sizes[:, None], out=centroids, where=sizes[:, None] > 0
        )
        variances = np.bincount(
            labels, _squared_norms(points - centroids[labels]), len(sizes)
        ) / sizes.clip(1)
        penalty += _SIZE_PENALTY * variances * (sizes / sizes.mean() - 1)
    return centroids


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph storing the centroids and the indices of each one's distinct neighbours."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidGraph:
        """Link each centroid to nearby ones in diverse directions, and to the next index to ensure connectivity."""
        n_nodes, neighbours = len(centroids), []
        distance_rows = (
            row
            for chunk in _iter_chunks(centroids, n_nodes)
            for row in squared_distances(chunk, centroids)
        )
        for i, distances in enumerate(distance_rows):
            nearest = np.argsort(distances)[: 4 * _DEGREE]
            nearest = nearest[nearest != i]
            is_diverse = _select_diverse_neighbors(
                centroids[nearest][None],
                distances[nearest][None],
                np.ones((1, len(nearest)), bool),
            )[0]
            neighbours.append(
                list(
                    dict.fromkeys([(i + 1) % n_nodes, *nearest[is_diverse], *nearest])
                )[:_DEGREE]
            )
        return cls(centroids, np.array(neighbours, np.int32))

    def closure(
        self, points: np.ndarray, ratio: float, max_replicas: int
    ) -> list[np.ndarray]:
        """Assign each point to its nearest cluster, replicating boundary points across up to ``max_replicas`` clusters.

        An additional centroid must be within ``ratio`` times the minimum distance, and no closer to an already selected
        centroid than to the point.
        """
        assignments = []
        for chunk in _iter_chunks(points, self._cells_per_point(_BEAM)):
            nodes, distances = self._beam_search(chunk, _BEAM)
            selected = _select_diverse_neighbors(
                self.centroids[nodes], distances, distances / ratio <= distances[:, :1]
            )
            assignments += [
                row[mask][:max_replicas] for row, mask in zip(nodes, selected)
            ]
        return assignments

    def within_ratio(
        self,
        points: np.ndarray,
        ratio: float,
        weights: np.ndarray | None = None,
        beam_width: int = 2 * _BEAM,
    ) -> list[np.ndarray]:
        """Return the centroid indices within ``ratio`` times each point's minimum distance, with no limit on count.

        If per-centroid ``weights`` are given, also include the next nearest centroids until the total weight reaches 1.
        """
        results, weights = [], (
            np.ones(len(self.centroids)) if weights is None else weights
        )
        for chunk in _iter_chunks(points, self._cells_per_point(beam_width)):
            nodes, distances = self._beam_search(chunk, beam_width)
            selected = (distances / ratio <= distances[:, :1]) | (
                weights[nodes].cumsum(axis=1) - weights[nodes] < 1
            )
            results += [row[mask] for row, mask in zip(nodes, selected)]
        saturated_idx = [
            i
            for i, nodes in enumerate(results)
            if len(nodes) == beam_width < len(self.centroids)
        ]
        if saturated_idx:
            for i, nodes in zip(
                saturated_idx,
                self.within_ratio(
                    points[saturated_idx], ratio, weights, 4 * beam_width
                ),
            ):
                results[i] = nodes
        return results

    def _cells_per_point(self, beam_width: int) -> int:
        return (
            max(beam_width, _DEGREE) * self.centroids.shape[1]
            + len(self.centroids) // 8
        )

    def _beam_search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search vectorized over all points. Return the nearest visited nodes and their distances."""
        entry_nodes = np.linspace(
            0, len(self.centroids), min(beam_width, len(self.centroids)), endpoint=False
        ).astype(np.int32)
        nodes = np.tile(entry_nodes, (len(points), 1))
        frontier = np.ones((len(points), len(entry_nodes)), bool)
        distances = _squared_norms(points[:, None] - self.centroids[entry_nodes])
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[:, entry_nodes] = True
        while len(active := np.flatnonzero(frontier.any(axis=1))):
            best = np.where(frontier[active], distances[active], np.inf).argmin(axis=1)
            frontier[active, best] = False
            candidates = self.neighbours[nodes[active, best]]
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            new_distances = np.full(candidates.shape, np.inf)
            new_distances[is_new] = _squared_norms(
                points[active[is_new.nonzero()[0]]] - self.centroids[candidates[is_new]]
            )

            improved = new_distances.min(axis=1) < distances[active].max(axis=1)
            rows, pairs = active[improved], (
                (distances, new_distances),
                (nodes, candidates),
                (frontier, is_new),
            )
            merged = [np.hstack([old[rows], new[improved]]) for old, new in pairs]
            keep_idx = np.argpartition(merged[0], len(entry_nodes) - 1, axis=1)[
                :, : len(entry_nodes)
            ]
            distances[rows], nodes[rows], frontier[rows] = (
                np.take_along_axis(arr, keep_idx, 1) for arr in merged
            )
        order = np.argsort(distances, axis=1)
        return np.take_along_axis(nodes, order, 1), np.take_along_axis(
            distances, order, 1
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def _select_diverse_neighbors(
    candidates: np.ndarray, distances: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Return a mask of the eligible candidates to keep for each point.

    Candidates are checked nearest first, and pruned if they are closer to an already selected one than to the point.
    """
    sq_norms = _squared_norms(candidates)
    selected = eligible.copy()
    pair_distances = (
        sq_norms[:, :, None]
        + sq_norms[:, None]
        - 2 * candidates @ candidates.transpose(0, 2, 1)
    )
    for i in range(1, selected.shape[1]):
        selected[:, i] &= ~(
            selected[:, :i] & (pair_distances[:, i, :i] < distances[:, [i]])
        ).any(axis=1)
    return selected


def _bisect(points: np.ndarray, k: int) -> Iterator[np.ndarray]:
    if k == 1:
        yield points.mean(axis=0)
        return
    centred = points - points.mean(axis=0)
    direction = centred[_squared_norms(centred).argmax()]
    for _ in range(_REFINEMENTS):
        direction = centred @ direction @ centred
        direction /= np.abs(direction).max() or 1.0
    order = np.argsort(centred @ direction)
    split_idx = len(points) * (k // 2) // k
    yield from _bisect(points[order[:split_idx]], k // 2)
    yield from _bisect(points[order[split_idx:]], k - k // 2)


def _iter_chunks(points: np.ndarray, cells_per_point: int) -> Iterator[np.ndarray]:
    chunk_size = max(_CELLS_PER_CHUNK // cells_per_point, 1)
    return (
        points[start : start + chunk_size]
        for start in range(0, len(points), chunk_size)
    )

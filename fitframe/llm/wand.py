"""Block-max WAND (Ding and Suel, 2011): exact top-k retrieval over one shard without scoring every document.

Documents are scanned in order, one window at a time, against a threshold that rises with the top scores found. A
document is a pivot if its upper bound from the maxima of the query's posting lists reaches the threshold. It is fully
scored only if its block-max upper bound also reaches the threshold.

Blocks vary in size. A long list, with at least one posting per ``BLOCK_SIZE`` documents, has one block for every
``BLOCK_SIZE`` documents. In a shorter list every posting is its own block, so its maximum is exact.

Score contributions are integers stored as doubles. Their sums are exact in any order, so bounds need no tolerance
and identical documents tie regardless of their shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from fitframe.llm.ragged import concat_ranges

BLOCK_SIZE = 8
_FIRST_WINDOW, _WINDOW_GROWTH = 128, 8


@dataclass
class TopK:
    """The current top ``k`` documents for a query, ordered by descending score and then by id."""

    k: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def threshold(self) -> float:
        """The minimum score to enter the top ``k``. A document must match a query term, and so score at least 1."""
        return self.scores[-1] if len(self.scores) == self.k else 1.0

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge fully scored documents into the top ``k``."""
        qualifies = scores >= self.threshold
        if qualifies.any():
            scores = np.concatenate([self.scores, scores[qualifies]])
            ids = np.concatenate([self.ids, ids[qualifies]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]


class PostingLists:
    """The posting lists of one shard.

    List ``t`` is the slice ``offsets[t]:offsets[t + 1]`` of ``docs`` and ``contributions``. ``docs`` are indices into
    ``ids``. ``scored`` counts the documents fully scored across all searches.
    """

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        docs: np.ndarray,
        contributions: np.ndarray,
    ):
        self.scored = 0
        self._ids = ids
        self._docs = docs
        self._contributions = contributions
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        is_long = self._sizes * BLOCK_SIZE >= len(ids)
        self._row = np.where(is_long, np.cumsum(is_long) - 1, -1)

        # Store long lists in a dense matrix indexed by document, so seeking to a pivot takes constant time.
        sizes = self._sizes[is_long]
        num_blocks = -(-len(ids) // BLOCK_SIZE)
        postings = concat_ranges(self._starts[is_long], sizes)
        self._by_document = np.zeros((num_blocks * BLOCK_SIZE, len(sizes)))
        self._by_document[docs[postings], np.repeat(np.arange(len(sizes)), sizes)] = (
            contributions[postings]
        )
        self._block_max = (
            self._by_document.reshape(num_blocks, BLOCK_SIZE, len(sizes))
            .max(axis=1)
            .T.copy()
        )
        self._list_max = self._block_max.max(axis=1)

    def search(self, list_ids: np.ndarray, top_k: TopK) -> None:
        """Search the query's posting lists and update ``top_k`` with every document that could enter it."""
        rows = self._row[list_ids]
        short_lists = list_ids[rows < 0]
        rows = rows[rows >= 0]
        postings = concat_ranges(self._starts[short_lists], self._sizes[short_lists])
        short_list_scores = np.bincount(
            self._docs.take(postings),
            self._contributions.take(postings),
            len(self._ids),
        )
        list_bound = self._list_max[rows].sum()
        block_bounds = self._block_max[rows].sum(axis=0)

        start, end = 0, _FIRST_WINDOW
        while start < len(self._ids):
            pivots = start + np.flatnonzero(
                short_list_scores[start:end] >= top_k.threshold - list_bound
            )
            bounds = short_list_scores[pivots] + block_bounds[pivots // BLOCK_SIZE]
            for candidates in _prioritize_pivots(pivots, bounds, top_k):
                long_list_scores = self._by_document.take(
                    candidates[:, None] * len(self._list_max) + rows
                ).sum(axis=1)
                top_k.offer(
                    short_list_scores[candidates] + long_list_scores,
                    self._ids[candidates],
                )
                self.scored += len(candidates)
            start, end = end, end * _WINDOW_GROWTH


def _prioritize_pivots(
    pivots: np.ndarray, bounds: np.ndarray, top_k: TopK
) -> Iterator[np.ndarray]:
    """Yield the pivots whose upper bound reaches the threshold.

    If there are many, yield those with the highest bounds first, to raise the threshold for the rest.
    """
    eligible = np.flatnonzero(bounds >= top_k.threshold)
    if len(eligible) > _FIRST_WINDOW:
        top_idx, eligible = np.split(
            eligible[np.argpartition(-bounds[eligible], _FIRST_WINDOW)], [_FIRST_WINDOW]
        )
        yield pivots[top_idx]
        eligible = eligible[bounds[eligible] >= top_k.threshold]
    if len(eligible):
        yield pivots[eligible]

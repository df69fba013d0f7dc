"""Vectorized conversion of text batches into sparse vectors of hashed word n-grams.

Text is split into words on ASCII whitespace, without normalization. Each word yields two features: the word itself
and its shape, which encodes how it starts and ends and whether it repeats the previous word. Shape features let a
model generalize to unseen words.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fitframe.llm.hashing import hash64
from fitframe.llm.ragged import parent_indices, unpack

_IS_WHITESPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_BYTE_SHAPE = np.array(
    [
        ord("A" if c.isupper() else "a" if c.islower() else "0" if c.isdigit() else c)
        for c in map(chr, range(128))
    ]
    + [ord("a")] * 128,
    np.uint64,
)


class SparseRows(NamedTuple):
    """One sparse vector per text in CSR layout: a row's entries lie between adjacent ``offsets``, sorted by index."""

    indexes: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with a dense vector."""
        return np.bincount(
            parent_indices(self.offsets),
            weights[self.indexes] * self.values,
            len(self.offsets) - 1,
        )


def hashed_ngrams(texts: pa.StringArray, bits: int, max_n: int) -> SparseRows:
    """Return L2-normalized vectors of size ``2 ** bits`` holding the square root of each n-gram's relative frequency.

    N-grams have 1 to ``max_n`` words. A text with no words maps to the zero vector.
    """
    data, offsets = unpack(texts)
    starts, ends = _word_spans(data, offsets)
    text_ids = parent_indices(np.searchsorted(starts, offsets)).astype(np.uint64)
    word_hashes = _hash_spans(data, starts, ends)
    shapes = (
        _BYTE_SHAPE[data[starts]] << 16
        | _BYTE_SHAPE[data[np.maximum(ends - 2, starts)]] << 8
    )
    shapes |= _BYTE_SHAPE[data[ends - 1]]
    shapes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ] = 0

    keys = []
    for seed, features in enumerate((word_hashes, shapes)):
        ngrams = np.zeros(len(features) + 1, np.uint64)
        for shift in range(max_n):
            ngrams = hash64(ngrams[:-1] ^ features[shift:], seed)
            keys.append(
                (text_ids[shift:] << bits | ngrams >> 64 - bits)[
                    text_ids[shift:] == text_ids[: len(ngrams)]
                ]
            )
    keys, counts = np.unique(np.concatenate(keys).view(np.int64), return_counts=True)
    rows = keys >> bits
    frequencies = counts / np.bincount(rows, counts)[rows]
    return SparseRows(
        keys & (1 << bits) - 1,
        np.sqrt(frequencies),
        np.searchsorted(rows, np.arange(len(texts) + 1)),
    )


def _word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.pad(~_IS_WHITESPACE.take(data), 1)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span by summing position-dependent hashes of its 8-byte chunks."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    chunk_counts = (ends - starts + 7) >> 3
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    chunk_idx = np.arange(chunk_counts.sum()) - np.repeat(first_chunks, chunk_counts)
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * chunk_idx
    extra_bytes = np.maximum(
        chunk_starts + 8 - np.repeat(ends, chunk_counts), 0
    ).astype(np.uint64)
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 7)), strides=(1,))
    return np.add.reduceat(
        hash64((windows[chunk_starts] << 8 * extra_bytes) + chunk_idx.view(np.uint64)),
        first_chunks,
    )

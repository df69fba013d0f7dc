"""Tokenizer file loading, and a cache that avoids re-encoding repeated words within a task."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from fitframe.llm.ragged import sizes_to_offsets, pack, unpack
from fitframe.runtime import files

CACHE_BYTES = 64 << 20


def read_tokenizer_file(location: str) -> str:
    """Read a local file, or a URI through Spark. A bare file name is looked up in the folder ``$TOKENIZER_DIR``."""
    if ":/" in location:
        return files.read_text(SparkSession.active(), location)
    folder = "" if os.path.dirname(location) else os.environ.get("TOKENIZER_DIR", "")
    return Path(folder, location).read_text(encoding="utf-8")


class WordCache:
    """A size-bounded cache of token ids per word, backed by Arrow arrays.

    When full, it evicts the newest half, since frequent words tend to appear first. ``pinned`` words are never evicted.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.BinaryArray], pa.ListArray],
        pinned: Mapping[bytes, int] | None = None,
        max_bytes: int = CACHE_BYTES,
    ):
        pinned = pinned or {}
        self._encode_words = encode_words
        self._fixed = len(pinned)
        self._max_bytes = max_bytes
        self._words = pa.array(pinned.keys(), pa.binary())
        self._ids = pa.array(
            [[token] for token in pinned.values()], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given as a list of words."""
        words = texts.flatten().cast(pa.binary()).dictionary_encode()
        ids, word_offsets = unpack(self._ids_of(words.dictionary).take(words.indices))
        return pack(
            pa.array(ids, pa.int32()),
            word_offsets[sizes_to_offsets(texts.value_lengths().to_numpy())],
        )

    def _ids_of(self, unique_words: pa.BinaryArray) -> pa.ListArray:
        # Build the hash table on the input words, the much smaller side, and probe it with the cached words.
        input_idx = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(unique_words), -1)
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx[input_idx[hits]] = hits
        if len(misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, unique_words.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(self._words[-len(misses) :])]
            )
        ids = self._ids.take(cache_idx)
        while (
            len(self._words) > self._fixed
            and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            new_size = max(len(self._words) // 2, self._fixed)
            self._words, self._ids = self._words[:new_size], self._ids[:new_size]
        return ids

"""Encode text with any tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fitframe.llm.ragged import sizes_to_offsets, pack, unpack
from fitframe.llm.vocabulary import WordCache, read_tokenizer_file

_WORDS_PER_CALL = 256
_RARE_WORD_CHARACTERS = "~^`"


@dataclass(frozen=True)
class LibraryEncoder:
    """Encodes batches of texts without added special tokens, truncation or padding, and appends ``end_id`` to each.

    Attributes:
        definition: the contents of the tokenizer's JSON file.
        by_word: enable if the tokenizer drops ASCII whitespace and never uses context across it. Each distinct word is
            then encoded once per task, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> LibraryEncoder:
        """Create an encoder from a tokenizer file."""
        return cls(read_tokenizer_file(path), end_id, by_word)

    @property
    def largest_id(self) -> int:
        """The largest token id the encoder can emit."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        if self.by_word:
            ids, offsets = unpack(self._cache.encode(pc.ascii_split_whitespace(texts)))
        else:
            ids, offsets = unpack(self._encode_each(texts.to_pylist()))
        return pack(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _separators(self) -> dict[str, int]:
        return {
            char: ids[0]
            for char in _RARE_WORD_CHARACTERS
            if len(ids := self._encode(char)) == 1
        }

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(map(self._encode, texts), pa.list_(pa.int32()))

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        batches = batched(
            words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        ids, token_counts = map(
            np.concatenate, zip(*map(self._encode_together, batches))
        )
        return pack(ids, sizes_to_offsets(token_counts))

    def _encode_together(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts. Encodes in one call if some separator appears in no word."""
        for separator, separator_id in self._separators.items():
            ids = np.array(
                self._encode(f" {separator} ".join(chain(words, [""]))), np.int32
            )
            word_ends = np.flatnonzero(ids == separator_id)
            if len(word_ends) == len(words):
                return ids[ids != separator_id], np.diff(word_ends, prepend=-1) - 1
        ids, offsets = unpack(self._encode_each(list(words)))
        return ids, np.diff(offsets)

"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

The symbols of all uncached words in a batch are stored in one flat array. Each round merges the lowest-ranked pair in
every word, looking up ranks by binary search over the sorted pair keys. No shuffle is required.

Null text is treated as empty and produces no token ids. Texts are never truncated. The functions return columns,
so duplicate rows, other columns and empty tables behave as they do with any Spark expression.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce

from fitframe.functions.columns import col
from fitframe.llm.pretokenize import word_offsets
from fitframe.llm.ragged import (
    sizes_to_offsets,
    parent_indices,
    pack,
    pack_bytes,
    concat_ranges,
    unpack,
)
from fitframe.llm.texts import clean_text
from fitframe.llm.vocabulary import WordCache, read_tokenizer_file
from fitframe.runtime.arrow import sliced_udf

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class ByteLevelBPE:
    """A byte-level BPE vocabulary and its merge rules.

    Attributes:
        tokens: the bytes of each token, indexed by id.
        byte_ids: the token id of each single byte.
        pair_keys: ``left id << 32 | right id`` for each merge, in ascending order.
        pair_ranks: the rank of each merge, aligned with ``pair_keys``.
        merged_ids: the token id produced by each merge, indexed by rank.
        special: special tokens, each encoded as a single id wherever it occurs.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> ByteLevelBPE:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if it requires more than plain byte-level BPE."""
        config = json.loads(read_tokenizer_file(path))
        _validate_bpe_settings(config)
        vocab = config["model"]["vocab"]
        byte_to_char = _bytes_to_unicode()
        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {idx: content for content, idx in special.items()}
        tokens |= {
            idx: bytes(map(char_to_byte.get, token))
            for token, idx in vocab.items()
            if idx not in tokens
        }

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        left, right, merged = np.array(
            [[vocab[token] for token in (a, b, a + b)] for a, b in pairs], np.int64
        ).T
        ranks = np.arange(len(pairs))
        creation_rank = np.full(max(tokens) + 1, -1)
        np.maximum.at(creation_rank, merged, ranks)
        # With out-of-order merges, merging all occurrences of a pair at once would differ from merging sequentially.
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError(
                "every merge must come after the merges that make its parts"
            )
        order = np.argsort(keys := left << 32 | right)
        return cls(
            tokens=pa.array(
                [tokens.get(idx, b"") for idx in range(len(creation_rank))], pa.binary()
            ),
            byte_ids=np.array([vocab[char] for char in byte_to_char], np.int32),
            pair_keys=keys[order],
            pair_ranks=order.astype(np.int32),
            merged_ids=merged.astype(np.int32),
            special=special,
        )

    def with_reserved(self, reserved_tokens: Sequence[str]) -> ByteLevelBPE:
        """Return a copy with reserved tokens appended. Their ids can be decoded but are never produced by encoding."""
        return replace(
            self,
            tokens=pa.concat_arrays(
                [self.tokens, pa.array(reserved_tokens, pa.binary())]
            ),
        )

    def encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word. Words are dropped from the working arrays once fully merged."""
        data, offsets = unpack(words)
        symbols = self.byte_ids[data]
        word_idx = parent_indices(offsets)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_idx)
        finished_symbols = [symbols[:0]]
        finished_word_idx = [word_idx[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word_idx[1:] != word_idx[:-1]))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_idx)),
            )
            keep_mask = min_ranks != _NO_MERGE
            finished_idx = np.flatnonzero(~keep_mask)
            finished_symbols.append(symbols[finished_idx])
            finished_word_idx.append(word_idx[finished_idx])

            merge_idx = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == min_ranks))
            )
            symbols[merge_idx] = self.merged_ids[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            word_idx = word_idx[keep_idx]
            ranks = ranks[keep_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks_at(stale_idx, symbols, word_idx)
        word_idx = np.concatenate(finished_word_idx)
        ids = np.concatenate(finished_symbols)[np.argsort(word_idx, kind="stable")]
        return pack(ids, sizes_to_offsets(np.bincount(word_idx, minlength=len(words))))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        data, token_offsets = unpack(
            self.tokens.take(
                pa.array(flat, mask=(flat < 0) | (flat >= len(self.tokens)))
            )
        )
        texts = pack_bytes(
            data,
            token_offsets[
                sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _ranks_at(
        self, indices: np.ndarray, symbols: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index, or ``_NO_MERGE`` if it cannot be merged."""
        next_idx = np.minimum(indices + 1, len(symbols) - 1)
        keys = symbols[indices].astype(np.int64) << 32 | symbols[next_idx]
        key_idx = np.minimum(
            np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1
        )
        can_merge = (
            (self.pair_keys[key_idx] == keys)
            & (word_idx[next_idx] == word_idx[indices])
            & (next_idx > indices)
        )
        return np.where(can_merge, self.pair_ranks[key_idx], _NO_MERGE)


class TextEncoder:
    """Encodes batches of texts within one task. If ``special`` is false, special tokens are treated as plain text."""

    def __init__(self, tokenizer: ByteLevelBPE, special: bool = True):
        specials = tokenizer.special if special else {}
        self._cache = WordCache(tokenizer.encode_words, specials)
        self._special = (
            re.compile(
                b"|".join(map(re.escape, sorted(specials, key=len, reverse=True)))
            )
            if specials
            else None
        )

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        data, offsets = unpack(texts)
        starts, ends = self._special_spans(data, offsets).T
        boundaries = word_offsets(data, np.concatenate([offsets, starts, ends]))
        first_inner = np.searchsorted(boundaries, starts) + 1
        boundaries = np.delete(
            boundaries,
            concat_ranges(first_inner, np.searchsorted(boundaries, ends) - first_inner),
        )
        return self._cache.encode(
            pack(pack_bytes(data, boundaries), np.searchsorted(boundaries, offsets))
        )

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_spans = pairwise(offsets.tolist()) if self._special else ()
        spans = [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(data.data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def encode(text: Column | str, tokenizer: ByteLevelBPE) -> Column:
    """Encode text as an ``array<int>`` of token ids."""
    return sliced_udf(partial(TextEncoder, tokenizer), "array<int>")(clean_text(text))


def decode(ids: Column | str, tokenizer: ByteLevelBPE) -> Column:
    """Decode an array of token ids, including special tokens. Null decodes to an empty string."""
    return sliced_udf(lambda: tokenizer.decode, "string")(
        coalesce(col(ids), array()).cast("array<int>")
    )


def encode_and_decode(text: Column | str, tokenizer: ByteLevelBPE) -> Column:
    """Return a struct of the token ``ids`` and the text ``decoded`` from them, using a single Python UDF."""

    def make_batch_fn():
        encoder = TextEncoder(tokenizer)

        def round_trip(texts: pa.StringArray) -> pa.StructArray:
            ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [ids, tokenizer.decode(ids)], ["ids", "decoded"]
            )

        return round_trip

    return sliced_udf(make_batch_fn, "struct<ids: array<int>, decoded: string>")(
        clean_text(text)
    )


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, from the left: ``aaa`` has two ``aa`` pairs but merges one."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, indices, 0)
    )
    return positions[(indices - run_start) & 1 == 0]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise a code point from U+0100 upward."""
    code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(code_points))
        for byte in range(0x100)
    ]


def _validate_bpe_settings(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    features = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": config["normalizer"],
        "another word split": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token[option] for token in added_tokens)
            for option in ("single_word", "lstrip", "rstrip")
        },
    }
    if unsupported := [name for name, enabled in features.items() if enabled]:
        raise ValueError("not a plain byte-level BPE; it has " + ", ".join(unsupported))

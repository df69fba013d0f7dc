r"""Pre-tokenize text into words for byte-level BPE, and into terms for search.

Word boundaries match those of the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends only on a few neighbouring characters, so all are found at once by comparing shifted arrays.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitframe.llm.ragged import pack, pack_bytes, unpack

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_LOOKAHEAD = 1 + max(map(len, CONTRACTIONS))


def word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all words in the UTF-8 ``data``. Words never cross a boundary in ``text_offsets``."""
    byte_offsets = _character_offsets(data)
    num_chars = len(byte_offsets) - 1
    code_points = np.frombuffer(
        (str(data, "utf-8") + "\0" * _LOOKAHEAD).encode("utf-32-le"), np.uint32
    )
    classes = _character_classes().take(code_points)
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True

    is_boundary = is_text_start.copy()
    is_boundary[1:] |= classes[1:] != classes[:-1]
    # The last whitespace character before a word is split from its run, and is attached to that word if it is a space.
    before_word = (
        (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_text_start[1:]
    )
    is_boundary[:-1] |= before_word
    is_boundary[1:] &= ~(before_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return byte_offsets[np.flatnonzero(is_boundary[: num_chars + 1])]


def alphanumeric_runs(texts: pa.StringArray) -> pa.ListArray:
    r"""Return the matches of ``[\p{L}\p{N}]+`` in each text. Only the characters outside ASCII are decoded."""
    (data, text_offsets), is_alphanumeric = unpack(texts), _alphanumeric_lookup()
    in_term = np.frombuffer(
        bytearray(data).translate(is_alphanumeric[:0x100].tobytes()), bool
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        str(data[non_ascii], "utf-8").encode("utf-32-le"), np.uint32
    )
    in_term[non_ascii] = is_alphanumeric.take(code_points).repeat(
        np.diff(_character_offsets(data[non_ascii]))
    )

    prev_in_term = np.append(False, in_term)
    prev_in_term[text_offsets] = False
    is_term_start = in_term & ~prev_in_term[:-1]
    terms = pack_bytes(
        data[in_term], np.flatnonzero(np.append(is_term_start[in_term], True))
    ).view(pa.string())
    return pack(terms, np.searchsorted(np.flatnonzero(is_term_start), text_offsets))


@cache
def _alphanumeric_lookup() -> np.ndarray:
    return np.isin(_character_classes(), (_LETTER, _NUMBER))


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


@cache
def _character_classes() -> np.ndarray:
    """Return the character class of every code point, based on Arrow's Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    characters = pack_bytes(data, _character_offsets(data)).cast(pa.string())
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for class_id, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_WHITE, pc.utf8_is_space),
    ):
        classes[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            class_id
        )
    # Arrow treats the four ASCII separator characters as whitespace; Unicode does not.
    classes[0x1C:0x20] = _OTHER
    return classes

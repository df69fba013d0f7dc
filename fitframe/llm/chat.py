"""Encode conversations as token sequences with a loss mask, and decode them back.

Each text is escaped, tokenized separately and wrapped in a pair of markers. Markers use reserved ids above the
vocabulary, which the tokenizer never emits, so content cannot spoof a marker in either the token ids or the decoded
string. Positions and masks are computed from prefix sums of the segment lengths.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, length, sort_array, struct

from fitframe.functions.columns import col
from fitframe.llm.bpe import ByteLevelBPE, TextEncoder
from fitframe.llm.ragged import sizes_to_offsets, pack, concat_ranges, unpack
from fitframe.llm.texts import clean_text
from fitframe.operators.ordering import with_running_totals
from fitframe.runtime.arrow import sliced_udf

MAX_PART_CHARACTERS = 1 << 20
_TURN_OVERHEAD = 16
_EXAMPLE_SCHEMA = "struct<token_ids: array<int>, loss_mask: array<boolean>>"
_DECODED_SCHEMA = "struct<turns: array<struct<role: string, text: string>>, loss_text: string, formatted: string>"
_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
Markers = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of a chat format. None may contain a backslash or, past index 0, the first character of any.

    Attributes:
        begin: the marker that starts every example.
        roles: the opening and closing markers for each role.
        named_role: the markers around the name of a role that is not in ``roles``.
        named_turn: the markers around the text of such a role.
        learned: the role whose text is included in the loss.
        learn_closer: whether the loss also includes that role's closing marker, which teaches the model to stop.
    """

    begin: str = "<s>"
    roles: dict[str, Markers] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    named_role: Markers = ("[ROLE]", "[/ROLE]")
    named_turn: Markers = ("[TURN]", "[/TURN]")
    learned: str = "assistant"
    learn_closer: bool = False

    @cached_property
    def controls(self) -> list[str]:
        """The distinct control strings, ordered by reserved id."""
        return list(
            dict.fromkeys(
                chain(
                    [self.begin], *self.roles.values(), self.named_role, self.named_turn
                )
            )
        )

    def escape(self, text: str) -> str:
        r"""Insert a backslash into each control string, as in ``[\INST]``. Already escaped ones get another."""
        return self._lookalikes.sub(
            lambda match: match[0][0] + "\\" + match[0][1:], text
        )

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return self._lookalikes.sub(lambda match: match[0].replace("\\", "", 1), text)

    @cached_property
    def _lookalikes(self) -> re.Pattern[str]:
        return re.compile(
            "|".join(
                rf"{re.escape(marker[0])}\\*+{re.escape(marker[1:])}"
                for marker in self.controls
            )
        )


def format_conversations(
    turns_df: DataFrame,
    tokenizer: ByteLevelBPE,
    template: ChatTemplate = ChatTemplate(),
    columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text"),
    part_characters: int = MAX_PART_CHARACTERS,
) -> DataFrame:
    """Convert one row per turn into examples with the conversation key, ``part``, ``token_ids`` and ``loss_mask``.

    Each conversation becomes one example with part 0. To bound row size, a conversation longer than roughly
    ``part_characters`` is split at turn boundaries into parts with increasing numbers. No text is truncated or dropped.

    Turns are ordered by turn number (nulls last), then by role and text. Duplicate rows are kept as repeated turns. A
    null role or text is treated as empty, and rows with a null key form one conversation. Other columns are ignored,
    and empty input returns no rows.
    """
    key_col, turn_col, role_col, text_col = columns
    turn = struct(
        col(turn_col).isNull().alias("unnumbered"),
        col(turn_col).alias("number"),
        clean_text(role_col).alias("role"),
        clean_text(text_col).alias("text"),
    )
    keyed_df = turns_df.select(col(key_col).alias("id"), turn.alias("turn"))
    max_turns = keyed_df.groupBy("id").count().agg(F.max("count")).first()[0] or 0
    turn_size = length("turn.role") + length("turn.text") + _TURN_OVERHEAD
    offsets_df = with_running_totals(
        keyed_df, {"before": turn_size}, ["turn"], ["id"], max_turns
    )
    parts = offsets_df.groupBy(
        "id", expr(f"before div {part_characters}").alias("part")
    )
    parts = parts.agg(sort_array(collect_list("turn")).alias("turns"))
    example = sliced_udf(
        partial(_ExampleBuilder, tokenizer, template), _EXAMPLE_SCHEMA
    )(F.col("turns"))
    return parts.withColumn("example", example).select(
        F.col("id").alias(key_col), "part", "example.*"
    )


def decode_example(
    token_ids: Column | str,
    loss_mask: Column | str,
    tokenizer: ByteLevelBPE,
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Decode an example into a struct of its ``turns``, unescaped ``loss_text`` and ``formatted`` string."""
    decode_udf = sliced_udf(
        lambda: partial(_decode_examples, tokenizer, template), _DECODED_SCHEMA
    )
    return decode_udf(
        struct(col(token_ids).alias("token_ids"), col(loss_mask).alias("loss_mask"))
    )


class _ExampleBuilder:
    """Encodes batches of conversations as training examples within a single task."""

    def __init__(self, tokenizer: ByteLevelBPE, template: ChatTemplate):
        self._encode = TextEncoder(tokenizer, special=False)
        self._template = template
        self._reserved = {
            marker: token_id
            for token_id, marker in enumerate(template.controls, len(tokenizer.tokens))
        }

    def __call__(self, conversations: pa.ListArray) -> pa.StructArray:
        segments = [
            [seg for turn in turns for seg in self._segments(turn)]
            for turns in conversations.to_pylist()
        ]
        contents, openers, closers, in_loss = zip(*chain(*segments))
        tokens, token_offsets = unpack(
            self._encode(pa.array(map(self._template.escape, contents), pa.string()))
        )
        first_segments = sizes_to_offsets(
            np.array([len(conversation) for conversation in segments])
        )

        content_lengths = np.diff(token_offsets)
        segment_lengths = content_lengths + 2
        segment_lengths[first_segments[:-1]] += 1
        segment_offsets = sizes_to_offsets(segment_lengths)
        ends = segment_offsets[1:] - 1
        starts = ends - content_lengths

        ids = np.full(
            segment_offsets[-1], self._reserved[self._template.begin], np.int32
        )
        ids[_ranges_to_mask(starts, ends, len(ids))] = tokens
        ids[starts - 1], ids[ends] = (
            [self._reserved[marker] for marker in markers]
            for markers in (openers, closers)
        )
        in_loss = np.array(in_loss)
        mask = _ranges_to_mask(
            starts[in_loss], ends[in_loss] + self._template.learn_closer, len(ids)
        )
        row_offsets = segment_offsets[first_segments]
        return pa.StructArray.from_arrays(
            [pack(ids, row_offsets), pack(mask, row_offsets)],
            ["token_ids", "loss_mask"],
        )

    def _segments(self, turn: dict) -> list[tuple[str, str, str, bool]]:
        """Split a turn into ``(content, opening marker, closing marker, included in loss)`` segments."""
        template = self._template
        role = turn["role"]
        text = turn["text"]
        if role in template.roles:
            return [(text, *template.roles[role], role == template.learned)]
        return [
            (role, *template.named_role, False),
            (text, *template.named_turn, role == template.learned),
        ]


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Build a boolean mask from disjoint ranges, using a prefix sum of +1 at each start and -1 at each end."""
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8).astype(bool)


def _decode_examples(
    tokenizer: ByteLevelBPE, template: ChatTemplate, examples: pa.StructArray
) -> pa.StructArray:
    token_ids, loss_mask = examples.flatten()
    (ids, offsets), (mask, _) = unpack(token_ids), unpack(loss_mask)
    bos_id = len(tokenizer.tokens)

    def decode_spans(starts: np.ndarray, ends: np.ndarray) -> list[str]:
        span_tokens = pack(
            ids[concat_ranges(starts, ends - starts)], sizes_to_offsets(ends - starts)
        )
        return [
            template.unescape(text)
            for text in tokenizer.decode(span_tokens).to_pylist()
        ]

    def group_by_row(items: list, positions: np.ndarray) -> list[list]:
        return [
            items[start:end]
            for start, end in pairwise(np.searchsorted(positions, offsets))
        ]

    open_idx, close_idx = np.flatnonzero(ids > bos_id).reshape(-1, 2).T
    segments = list(
        zip(
            [template.controls[i - bos_id] for i in ids[open_idx]],
            decode_spans(open_idx + 1, close_idx),
        )
    )
    starts, ends = (
        np.flatnonzero(np.diff(mask & (ids < bos_id), prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    fields = {
        "turns": pa.array(
            [_parse_turns(row, template) for row in group_by_row(segments, open_idx)],
            pa.list_(_TURN_TYPE),
        ),
        "loss_text": pa.array(
            map("".join, group_by_row(decode_spans(starts, ends), starts)), pa.string()
        ),
        "formatted": tokenizer.with_reserved(template.controls).decode(token_ids),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _parse_turns(
    segments: list[tuple[str, str]], template: ChatTemplate
) -> list[tuple[str, str]]:
    """Convert ``(opening marker, content)`` segments into ``(role, text)`` turns."""
    role_by_opener = {opener: role for role, (opener, _) in template.roles.items()}
    turns = []
    for opener, content in segments:
        if opener == template.named_role[0]:
            role_by_opener[template.named_turn[0]] = content
        else:
            turns.append((role_by_opener[opener], content))
    return turns

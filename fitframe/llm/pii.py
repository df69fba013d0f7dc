"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

A regex finds candidate spans, a validator confirms them, and context words raise or lower their score. Every pattern
runs in linear time and constant stack space, even on long runs of letters or digits. No shuffle is required.

Null or empty text has no spans. The functions return columns, so duplicate rows, other columns and empty input are
handled as for any Spark expression.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from fitframe.functions.columns import col
from fitframe.llm import validators
from fitframe.llm.texts import clean_text

CONTEXT_CHARACTERS = 40
SUPPORT_POINTS, DOUBT_POINTS = 30, 20
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    Attributes:
        kind: the name of the PII type.
        pattern: a Java regex whose leftmost non-overlapping matches are the candidates.
        needs: the body of a character class that occurs in every match. Texts with no such character are skipped.
        is_valid: validates a candidate. Invalid candidates are dropped without trying a shorter match.
        points: the base score of a valid candidate, out of 100.
        support: context words that raise the score, as a regex alternation.
        doubt: context words that lower the score, as a regex alternation.
    """

    kind: str
    pattern: str
    needs: str
    is_valid: Callable[[Column], Column]
    points: int
    support: str
    doubt: str = "order|invoice|serial|isbn|tracking"


_PHONE_CONTEXT_WORDS = "phone|telephone|tel|call|mobile|cell|fax"
# A base score of 70 or more passes the default threshold in any context; the others need supporting context words.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        # A match can only start at the beginning of a local-part run or the end of the previous match; skip the rest.
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_valid=isnotnull,
        points=80,
        support="mail|email|contact|write|reply",
        doubt="git|ssh|scp",
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs="0-9",
        is_valid=validators.is_ip_address,
        points=70,
        support="ip|address|host|server|client|login",
        doubt="version|release|build|section",
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9]){12,}+",
        needs="0-9",
        is_valid=validators.is_card_number,
        points=75,
        support="card|credit|debit|visa|mastercard|amex|cvv|expires",
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        needs="0-9",
        is_valid=validators.is_phone_number,
        points=70,
        support=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="iban",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        needs="0-9",
        is_valid=validators.is_iban,
        points=85,
        support="iban|bank|account|transfer",
    ),
    Recognizer(
        kind="routing_number",
        pattern=r"[0-9](?<![\w.-].)[0-9]{8}(?![\w-])",
        needs="0-9",
        is_valid=validators.is_routing_number,
        points=25,
        support="routing|aba|rtn",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="0-9",
        is_valid=validators.is_social_security_number,
        points=40,
        support="ssn|social security|taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?=[(0-9])(?<![\w.+-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        needs="0-9",
        is_valid=validators.is_phone_number,
        points=35,
        support=_PHONE_CONTEXT_WORDS,
    ),
)


def find_pii(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> Column:
    """Return an array of ``(kind, start, end, score)`` for the validated spans that score at least ``threshold``.

    Positions are zero-based code point offsets, and the end is exclusive. Spans are ordered by recognizer, then by
    start. Spans of different kinds may overlap.
    """
    prefilter = (
        "["
        + "".join(dict.fromkeys(recognizer.needs for recognizer in recognizers))
        + "]"
    )

    def find_spans(content: Column) -> Column:
        spans = concat(
            *[_validated_spans(content, recognizer) for recognizer in recognizers]
        )
        return _spans_if_matched(
            content, prefilter, F.filter(spans, lambda span: span["score"] >= threshold)
        )

    return _evaluate_once(clean_text(text), find_spans)


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with a placeholder such as ``<EMAIL>``. Text with no spans, including null, is unchanged.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the longest.
    """
    sorted_spans = array_sort(
        transform(
            col(spans),
            lambda s: struct(s["start"].alias("start"), -s["end"], s.alias("span")),
        )
    )

    def replace_all(matches: Column) -> Column:
        # UTF-32 is fixed-width, so substrings can be sliced by offset without scanning from the start of the text.
        utf32 = encode(clean_text(text), "UTF-32")
        max_ends = _prefix_scan(transform(matches, lambda span: span["end"]), greatest)
        redacted = _evaluate_once(
            utf32,
            lambda buf: _evaluate_once(
                max_ends, lambda ends: _replace_spans(buf, matches, ends)
            ),
        )
        return when(size(matches) > 0, redacted).otherwise(col(text))

    return _evaluate_once(sorted_spans["span"], replace_all)


def _replace_spans(utf32: Column, spans: Column, max_ends: Column) -> Column:
    """Concatenate placeholders and the text between them. ``max_ends[i]`` is the largest end before span ``i``."""

    def substr(start: Column, end: Column) -> Column:
        return decode(
            concat(lit(_UTF32_BOM), substring(utf32, 4 * start + 1, 4 * (end - start))),
            "UTF-32",
        )

    def render(span: Column, i: Column) -> Column:
        placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
        return when(
            span["start"] >= max_ends[i],
            concat(substr(max_ends[i], span["start"]), placeholder),
        )

    return concat_ws(
        "",
        transform(spans, render),
        substr(element_at(max_ends, -1), shiftright(length(utf32), 2)),
    )


def _validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one span per candidate, or null where the validator rejects it.

    The matches and the gaps between them cover the whole text, so offsets are running totals of their lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(match: Column, i: Column, end: Column) -> Column:
            score = _score(recognizer, gaps[i], gaps[i + 1])
            span = struct(lit(recognizer.kind), end - length(match), end, score)
            return when(recognizer.is_valid(match), span)

        ends = _prefix_scan(
            transform(matches, lambda match, i: length(gaps[i]) + length(match)),
            operator.add,
        )
        return _evaluate_once(
            ends,
            lambda ends: transform(
                matches, lambda match, i: to_span(match, i, ends[i + 1])
            ),
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    gaps = split(text, recognizer.pattern)
    spans = _evaluate_once(
        matches,
        lambda matches: _evaluate_once(gaps, lambda gaps: build_spans(matches, gaps)),
    )
    return _spans_if_matched(text, recognizer.pattern, spans)


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    """Score a candidate from the context words on both sides, stopping at adjacent candidates of the same kind."""
    width = lit(CONTEXT_CHARACTERS)

    def score(context: Column) -> Column:
        has_boost, has_penalty = (
            context.rlike(rf"(?i)\b(?:{w})\b")
            for w in (recognizer.support, recognizer.doubt)
        )
        return (
            recognizer.points
            + SUPPORT_POINTS * has_boost.cast("int")
            - DOUBT_POINTS * has_penalty.cast("int")
        )

    return (
        least(
            _evaluate_once(
                concat_ws(" ", right(before, width), left(after, width)), score
            ),
            lit(100),
        )
        / 100
    )


def _spans_if_matched(text: Column, pattern: str, spans: Column) -> Column:
    return when(text.rlike(pattern), spans.cast(_SPANS_SCHEMA)).otherwise(
        array().cast(_SPANS_SCHEMA)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), func)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running sums or maxima of non-negative integers.

    Appending to an array copies it, so ``n`` values are scanned in blocks of about ``sqrt(n)``.
    """

    def scan(items: Column) -> Column:
        return aggregate(
            items,
            array(lit(0)),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
        )

    def scan_blocks(items: Column) -> Column:
        width = sqrt(size(items)).cast("int") + 1
        return transform(
            sequence(lit(0), size(items), width),
            lambda i: scan(F.slice(items, i + 1, width)),
        )

    def apply_carry(block: Column, carry: Column) -> Column:
        return transform(
            F.slice(block, 2, size(block)), lambda total: combine(carry, total)
        )

    def merge_blocks(blocks: Column) -> Column:
        carries = scan(transform(blocks, lambda block: element_at(block, -1)))
        totals = flatten(
            zip_with(blocks, F.slice(carries, 1, size(blocks)), apply_carry)
        )
        return concat(array(lit(0)), totals)

    return _evaluate_once(_evaluate_once(values, scan_blocks), merge_blocks)

"""Secret scanning for text columns.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regex runs only at positions where one of its
keywords starts. Each match is then validated, using the embedded checksum if the format has one. No shuffle is needed.

Null or empty text yields no spans, and long text is never truncated. ``find_secrets`` returns a column, so duplicate
rows, other columns and empty tables behave as with any Spark expression. Use ``pii.redact`` to remove the spans.
"""

from __future__ import annotations

import base64
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column

from fitframe.llm.texts import clean_text
from fitframe.runtime.arrow import sliced_udf

MIN_VALUE_LENGTH = 6
MIN_ACCESS_KEY_LENGTH = 20
MIN_HEX_LENGTH = 24
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Bech32 alphabet and checksum generator (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
# Keyword search lowercases the text and maps every hex digit to 0, so a long hex run can be matched as a keyword too.
_KEYWORD_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        kind: name reported for matching spans.
        keywords: prefixes that a match must start with; case-insensitive, with all hex digits treated as equal.
        pattern: regex whose leftmost non-overlapping matches are the candidates.
        confirm: validates a candidate. A rejected candidate is dropped and its span is not searched again.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[str]
    confirm: Callable[[re.Match[str]], bool] = bool


def _has_valid_crc32(match: re.Match[str]) -> bool:
    """Check the CRC-32 of the token's random part against its base-62 checksum suffix."""
    checksum = sum(
        _BASE62.index(digit) * 62**place
        for place, digit in enumerate(reversed(match["check"]))
    )
    return checksum == zlib.crc32(match["random"].encode())


def _has_bech32_checksum(match: re.Match[str]) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    checksum = 1
    for value in (
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(_BECH32.index, data),
    ):
        overflow, checksum = divmod(checksum << 5 | value, 1 << 30)
        for bit, generator in enumerate(_BECH32_GENERATOR):
            checksum ^= generator * (overflow >> bit & 1)
    return checksum == 1


def _is_signed_jwt(match: re.Match[str]) -> bool:
    """Check that the token has all three segments and an ``alg`` field in its header."""
    header = match["header"]
    return (
        bool(match["rest"])
        and len(header) % 4 != 1
        and b'"alg"' in base64.urlsafe_b64decode(header + "==")
    )


_CHECKSUMMED_TOKEN_PATTERN = (
    r"_(?P<random>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})(?![A-Za-z0-9])"
)
_PEM_LABEL_PATTERN = r"[A-Z ]{0,20}PRIVATE KEY-----"
RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[a-z0-9+/_.=-]+)"""
        ),
        lambda match: len(match["value"]) >= MIN_VALUE_LENGTH,
    ),
    SecretRule(
        "access",
        ("AKIA",),
        re.compile("AKIA[A-Z0-9]+"),
        lambda match: len(match[0]) >= MIN_ACCESS_KEY_LENGTH,
    ),
    SecretRule(
        "hex",
        ("0" * MIN_HEX_LENGTH,),
        re.compile("[0-9a-f]+"),
        lambda match: len(match[0]) >= MIN_HEX_LENGTH,
    ),
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile("gh[pousr]" + _CHECKSUMMED_TOKEN_PATTERN),
        _has_valid_crc32,
    ),
    SecretRule(
        "npm",
        ("npm_",),
        re.compile("npm" + _CHECKSUMMED_TOKEN_PATTERN),
        _has_valid_crc32,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        re.compile(f"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}"),
        _has_bech32_checksum,
    ),
    SecretRule(
        "jwt",
        ("eyJ",),
        re.compile(r"(?a)(?P<header>eyJ[\w-]*)(?P<rest>\.[\w-]+\.[\w-]+)?"),
        _is_signed_jwt,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        re.compile(
            rf"-----BEGIN {_PEM_LABEL_PATTERN}(?:[^-]++|-(?!----))++-----END {_PEM_LABEL_PATTERN}"
        ),
    ),
)


class SecretScanner:
    """Applies detection rules to batches of texts within one task."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self._rules = rules
        self._keywords = ahocorasick.Automaton()
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_normalize_for_search(keyword)].add(rule_id)
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_ids))
        self._keywords.make_automaton()

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        return pa.array(
            [self.scan(text) for text in texts.to_pylist()], pa.list_(_SPAN_TYPE)
        )

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return a ``(kind, start, end)`` span for each secret in the text."""
        starts_by_rule = defaultdict(list)
        for last_index, (length, rule_ids) in self._keywords.iter(
            _normalize_for_search(text)
        ):
            for rule_id in rule_ids:
                starts_by_rule[rule_id].append(last_index + 1 - length)
        spans = []
        for rule_id, starts in starts_by_rule.items():
            rule, match_end = self._rules[rule_id], 0
            for start in sorted(starts):
                if start >= match_end and (match := rule.pattern.match(text, start)):
                    match_end = match.end()
                    if rule.confirm(match):
                        spans.append((start, rule_id, match_end))
        return [
            (self._rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(spans)
        ]


def find_secrets(text: Column | str, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return an array of ``(kind, start, end)`` spans, ordered by start and then by rule.

    A span covers the whole match. Offsets are zero-based code point positions, and the end is exclusive. Spans of
    different kinds may overlap.
    """
    return sliced_udf(
        partial(SecretScanner, rules),
        "array<struct<kind: string, start: int, end: int>>",
    )(clean_text(text))


def _normalize_for_search(text: str) -> str:
    """Normalize text for keyword search, keeping one character per code point to preserve offsets."""
    return (
        text.encode("ascii", "replace").translate(_KEYWORD_NORMALIZATION_TABLE).decode()
    )

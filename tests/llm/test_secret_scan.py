"""Tests for secret scanning, using a regex reference. All credentials are synthetic."""

from __future__ import annotations

import base64
import re
import string
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from fitframe.llm import reports
from fitframe.llm.secret_scan import SecretScanner
from tests.llm.support import collect_by_key, sha256, read_texts

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FUZZ_FRAGMENTS = [
    *"=: \"'é🙂x\n",
    "token",
    "ToKen",
    "toKen",
    "ſecret",
    "secret",
    "API_KEY",
    "apikey",
    "passwd",
    "PASSWORD",
]
FUZZ_FRAGMENTS += [
    "AKIA",
    "akia",
    "ABCDEF12",
    "0123456789ab",
    "deadbeefcafe",
    "p0sswor0",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_types(text: str) -> list[str]:
    return [kind for kind, _, _ in SecretScanner().scan(text)]


def test_report_matches_regex_reference(spark, corpus):
    expected = {}
    for key, text in read_texts(corpus).items():
        spans = reference_spans(text)
        span_str = ",".join(":".join(map(str, span)) for span in spans)
        expected[key] = (
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES),
            sha256(span_str),
            span_str,
        )
    assert collect_by_key(reports.secrets(spark, corpus)) == expected
    assert sum(row[0] for row in expected.values()) > 5


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert SecretScanner().scan(text) == reference_spans(text)


def test_tokens_require_valid_crc32():
    body = "MadeUpForThisTestOnly" + "x" * 9
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    crc = "".join(
        alphabet[zlib.crc32(body.encode()) // 62**exponent % 62]
        for exponent in range(5, -1, -1)
    )
    assert SecretScanner().scan(f"é ghp_{body}{crc} npm_{body}{crc}") == [
        ("github", 2, 42),
        ("npm", 43, 83),
    ]
    assert scan_secret_types(f"ghp_{body[::-1]}{crc} ghp_{body}{crc}x") == []


def test_age_keys_require_valid_bech32_checksum():
    # This key encodes the byte 0x42 repeated 32 times.
    key = "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"
    assert scan_secret_types(key) == ["age"]
    assert scan_secret_types(key.replace("GFPQ", "GFPP")) == []


def test_jwts_and_private_keys_require_valid_structure():
    valid, invalid = (
        base64.urlsafe_b64encode(header).decode().rstrip("=")
        for header in (b'{"alg":"x"}', b'{"a":1}')
    )
    unterminated_pem = "-----BEGIN RSA PRIVATE KEY-----\nMadeUp\n"
    assert scan_secret_types(f"{valid}.e30.sig {invalid}.e30.sig {valid}") == ["jwt"]
    assert scan_secret_types(
        f"{unterminated_pem}{unterminated_pem}-----END RSA PRIVATE KEY-----"
    ) == ["private_key"]


def test_scans_repeated_candidate_matches_in_linear_time():
    assert scan_secret_types(
        "eyJ" * 100_000 + " " + "f" * 300_000 + " " + "token" * 60_000
    ) == ["hex"]


def test_empty_table(spark, empty):
    assert reports.secrets(spark, empty).collect() == []

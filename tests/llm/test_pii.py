"""Tests for PII detection and redaction, using a regex reference. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

from fitframe.llm import reports
from fitframe.llm.pii import find_pii, redact
from tests.llm.support import (
    collect_by_key,
    documents,
    make_documents_table,
    write_data_dir,
    sha256,
    read_texts,
)

FUZZ_FRAGMENTS = [
    *"0149 ..-+@_a()é🙂",
    "255",
    "256",
    "x@y.z",
    "1.2.3.4",
    "+1 (555) 010-9999",
    "4111 1111 1111 1111",
    "000",
]
ADVERSARIAL_TEXTS = [
    "a@b.c_d@e.f a@b@c.d a@b. .@-.-",
    "1.2.3.4.5.6.7.8 0000000000001.2.3.4 1.2.3.99999999999999999999 300.1.1.1.1",
    "4111-1111-1111-1111 4111111111111112 94111111111111111111 0000000000000",
    "7" * 60_000 + " " + "x" * 60_000 + " a@" + "b." * 30_000 + "c +1" + " " * 30_000,
    "🙂 10.0.0.1 " * 6_000,
]


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(float(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_report(text: str) -> tuple:
    spans_by_kind = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return *map(len, spans_by_kind), sha256(
        ",".join(span for spans in spans_by_kind for span in spans)
    )


def test_report_matches_regex_reference(spark, corpus, tmp_path):
    rng = random.Random(1)
    texts = [
        *read_texts(corpus).values(),
        None,
        *("".join(rng.choices(FUZZ_FRAGMENTS, k=25)) for _ in range(1500)),
    ]
    texts += [*ADVERSARIAL_TEXTS[:3], ADVERSARIAL_TEXTS[4]]
    report = reports.personal_data(
        spark, write_data_dir(tmp_path, documents=make_documents_table(texts))
    )
    assert collect_by_key(report.drop("spans")) == {
        key: reference_report(text or "") for key, text in enumerate(texts)
    }
    assert not re.search(
        "Python|Arrow|Pandas", report._jdf.queryExecution().executedPlan().toString()
    )


def test_detection_uses_checksums_and_context_words(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.85)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE89370400440532013001": [],
        "routing 111000025": [("routing_number", 0.55)],
        "routing 111000026": [],
        "111000025": [],
        "SSN: 123-45-6789": [("ssn", 0.7)],
        "SSN: 666-45-6789": [],
        "part 123-45-6789": [],
        "call (555) 010-9999": [("local_phone", 0.65)],
        "call about order 555-010-9999": [],
        "10.1.2.3": [("ip", 0.7)],
        "10.1.2.3 is the server": [("ip", 1.0)],
        "version 10.1.2.3": [("ip", 0.5)],
        ADVERSARIAL_TEXTS[3]: [("email", 0.8)],
    }
    detections = collect_by_key(
        documents(spark, list(cases)).select("text", find_pii("text"))
    )
    assert {
        text: [(span.kind, span.score) for span in spans]
        for text, (spans,) in detections.items()
    } == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        None: None,
        "": "",
        "nothing 42 here": "nothing 42 here",
        "🙂 a@b.co﻿ é 10.0.0.1": "🙂 <EMAIL>﻿ é <IP>",
        "﻿me@10.0.0.1.example, 4111 1111 1111 1111.": "﻿<EMAIL>, <CARD>.",
        "1.2.3.4@x.yz+1 555 010 9999": "<EMAIL><PHONE>",
        ADVERSARIAL_TEXTS[4]: "🙂 <IP> " * 6_000,
    }
    redacted = (
        documents(spark, [*cases, *cases])
        .select("text", redact("text", find_pii("text")))
        .collect()
    )
    assert len(redacted) == 2 * len(cases) and dict(redacted) == cases


def test_empty_table(spark, empty):
    assert reports.personal_data(spark, empty).collect() == []

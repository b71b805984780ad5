"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from exprlake.llm import queries
from exprlake.llm.personal_data import (
    find_personal_data,
    detect_pii_spans,
    redact_spans,
)
from tests.llm.corpus import make_documents, make_numbered_documents, edge_case_texts


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1])) % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda s: all(int(part) <= 255 for part in s.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 13 <= len(_digits(s)) <= 19 and _passes_luhn(_digits(s)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(_digits(s)) <= 15),
}


def _expected_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def _detect_spans(spark, texts: list[str | None]) -> list[list[tuple]]:
    detected = (
        find_personal_data(make_numbered_documents(spark, texts))
        .orderBy("doc_id")
        .toArrow()["spans"]
    )
    return [[tuple(span.values()) for span in spans] for spans in detected.to_pylist()]


def test_spans_match_reference_regexes_on_random_text(spark):
    fragments = [
        *"..@@+- ()_é😀\n",
        "a",
        "b.c",
        "0",
        "255",
        "256",
        "0007",
        "1.2.3",
        "555 01",
        "+1",
    ]
    fragments += ["4111 1111 1111 1111", "x@y.z"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)
    ] + edge_case_texts()
    for text, spans in zip(texts, _detect_spans(spark, texts), strict=True):
        assert [
            span[:3] for span in spans if span[0] in REFERENCE_DETECTORS
        ] == _expected_spans(text)


def test_handles_long_character_runs_and_many_matches(spark):
    texts = ["a" * 10**6 + " @", "1 " * 10**6, "7" * 10**6, "a@b" + ".c" * 10**5]
    texts.append("é a@b.c" * 50_000)
    letters, spaced_digits, digits, long_domain, many_emails = _detect_spans(
        spark, texts
    )
    assert letters == spaced_digits == digits == [] and long_domain[0][1:3] == (
        0,
        200_003,
    )
    assert [span[:3] for span in many_emails] == _expected_spans(texts[-1])


def test_validates_checksums_and_adjusts_confidence_by_context(spark):
    expected = {
        "Server 10.0.0.1": [("ip", 7, 15, 0.9)],
        "10.0.0.1 observers": [("ip", 0, 8, 0.6)],
        "version 10.0.0.1": [("ip", 8, 16, 0.3)],
        "IBAN GB82 WEST 1234 5698 7654 32": [("iban", 5, 32, 1.0)],
        "IBAN GB83 WEST 1234 5698 7654 32": [],
        "NL91ABNA0417164300": [("iban", 0, 18, 0.7)],
        "my SSN is 123-45-6789": [("ssn", 10, 21, 0.7)],
        "my SSN is 666-45-6789": [],
        "123-45-6789": [],
        "123456780 for routing": [("routing", 0, 9, 0.6)],
        "123456781 for routing": [],
    }
    assert dict(zip(expected, _detect_spans(spark, list(expected)))) == expected


def test_redaction_merges_overlapping_spans(spark):
    expected = {
        "😀 a@b.c, 10.0.0.1": "😀 [email], [ip]",
        "me@10.0.0.1.example +1 555 010 9999 é": "[email] [phone] é",
        "x@y.z " * 2000: "[email] " * 2000,
        "nothing": "nothing",
        None: None,
    }
    docs = make_numbered_documents(spark, list(expected))
    assert (
        dict(docs.select("text", redact_spans("text", detect_pii_spans())).collect())
        == expected
    )


def test_handles_duplicate_rows_and_empty_input(spark):
    assert find_personal_data(make_documents(spark, [(None, "a@b.c")] * 2)).count() == 2
    assert _detect_spans(spark, []) == []


def test_query_matches_reference_without_udfs_or_shuffles(spark, tables, capsys):
    result = queries.personal_data_spans(spark, tables)
    result.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc in pq.read_table(f"{tables}/documents.parquet").to_pylist():
        spans = _expected_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert rows_by_id[doc["doc_id"]][1:6] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert rows_by_id[doc["doc_id"]].spans.startswith(serialized)

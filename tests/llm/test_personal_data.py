"""Tests for anchor-based PII detection against reference regexes and hand-written cases.

All names, addresses and numbers are synthetic test data.
"""

import hashlib
import re
import time

import pytest

from fleetloom.llm.personal_data import (
    FORMAT_BASED_KINDS,
    build_anchor_automaton,
    find_identifier_spans,
    find_personal_data,
    redact_personal_data,
)
from fleetloom.llm.queries import personal_data_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    generate_fuzz_texts,
    read_sample_rows,
)

AUTOMATON = build_anchor_automaton()


def _digits(text):
    return [int(char) for char in re.findall("[0-9]", text)]


def _passes_luhn(digits):
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (
        sum(doubled[d] if n % 2 else d for n, d in enumerate(reversed(digits))) % 10
        == 0
    )


PII_PATTERNS = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(_digits(text)) <= 19 and _passes_luhn(_digits(text)),
    ),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(_digits(text)) <= 15),
)


def _find_spans_by_regex(text):
    spans = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(PII_PATTERNS)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [
        (FORMAT_BASED_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(spans)
    ]


def test_format_based_kinds_match_reference_regexes():
    fragments = [
        *"@..+- (0é٣",
        "ab",
        "25",
        "256",
        "1.",
        "007.",
        "4111",
        "1111",
        "x.y",
        "+1",
        "😀",
    ]
    seen_kinds = set()
    for text in generate_fuzz_texts(fragments, 20_000, 30):
        expected = _find_spans_by_regex(text)
        assert [
            s
            for s in find_identifier_spans(text, AUTOMATON)
            if s[0] in FORMAT_BASED_KINDS
        ] == expected
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(FORMAT_BASED_KINDS)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("at 2001:db8::8a2e:7334.", [("ipv6", "2001:db8::8a2e:7334")]),
        ("x[1::2] std::bad at 12:30:45", []),
        ("ftp://kim:pw@host/", [("url_login", "kim:pw")]),
        ("https://host/@kim", []),
        ("to 221B Old Baker Street, then", [("street", "221B Old Baker Street")]),
        ("12 Good Strings on the street", []),
        ("IBAN: BE71 0961 2345 6769 SENT", [("iban", "BE71 0961 2345 6769")]),
        ("IBAN: BE72 0961 2345 6769", []),
        ("Account no. 12-345678", [("account", "12-345678")]),
        ("account 12, hotel 5550100", []),
        ("SSN 123-45-6789, ssn 666-45-6789", [("ssn", "123-45-6789")]),
        ("Telephone: (020) 555-0100.", [("local_phone", "(020) 555-0100")]),
    ],
)
def test_detects_identifiers_by_context_keyword_or_scheme(text, expected):
    assert [
        (kind, text[start:end])
        for kind, start, end in find_identifier_spans(text, AUTOMATON)
    ] == expected


@pytest.mark.parametrize(
    "piece", ["1", "1.", "a@", "a", ":a", "+1", "tel ", "://x", "1 A St "]
)
def test_scans_repetitive_input_in_linear_time(piece):
    start_time = time.process_time()
    find_identifier_spans(piece * 100_000 + "@b.c", AUTOMATON)
    assert time.process_time() - start_time < 5


def test_detection_and_redaction_handle_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "😀 kim@1.2.3.4 or +1 555 010 0100" + " word" * 200_000]
    docs = make_documents(spark, texts, personal_data="own", _spans="own")
    expected_spans = [("email", 2, 13), ("ip", 6, 13), ("phone", 17, 32)]
    assert column(find_personal_data(docs), "personal_data") == [[]] * len(
        EDGE_CASE_TEXTS
    ) + [expected_spans]
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert column(redacted_df, "text") == [
        *EDGE_CASE_TEXTS,
        "😀 <EMAIL> or <PHONE>" + " word" * 200_000,
    ]
    assert find_personal_data(docs.limit(0)).isEmpty()


def test_job_matches_reference_regexes_on_sample_data(spark, sample_dir):
    findings_by_id = {
        row.doc_id: row for row in personal_data_findings(spark, sample_dir).collect()
    }
    for doc in read_sample_rows(sample_dir, "documents"):
        row = findings_by_id[doc["doc_id"]]
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in _find_spans_by_regex(doc["text"])
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            serialized_spans.count(kind) for kind in FORMAT_BASED_KINDS
        )

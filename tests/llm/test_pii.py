"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callplan.llm import queries
from callplan.llm.pii import PiiScanner, detect_pii
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    sort_rows,
)
from tests.support import rows

SCANNER = PiiScanner()


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_pii_scan(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=3000)
@given(
    st.lists(
        st.sampled_from(
            [*"@.+- (a0é😀٣", "1.", "255.", "256", "0000", "+1 ", "b@c.d", "4242 "]
        ),
        max_size=30,
    )
)
def test_anchor_expansion_matches_regex_scan(fragments):
    text = "".join(fragments)
    assert SCANNER.find(text) == reference_pii_scan(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 TODAY",
            [("account", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83WEST12345698765432", []),
        (
            "SSN 000-12-3456, account no. 12345678",
            [("account", "000-12-3456"), ("account", "12345678")],
        ),
        ("see https://ann:pw@localhost/a.", [("url", "https://ann:pw@localhost/a")]),
        ("see https://example.org/a?page=2 on account of the key points", []),
        (
            'token = "0123abcd0123abcd" AKIA' + "A1" * 8,
            [("secret", "0123abcd0123abcd"), ("secret", "AKIA" + "A1" * 8)],
        ),
        ("1.2.3.4.5.6.7.8 999.1.1.1.1", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
        ("7" * 50_000 + ".1.1.1 " + "a" * 50_000 + "@" * 50_000, []),
    ],
    ids=range(8),
)
def test_span_boundaries_and_validation(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in SCANNER.find(text)
    ] == expected


def test_sample_matches_reference(spark, sample_dir, sample_documents):
    results_by_doc = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in sample_documents:
        spans = reference_pii_scan(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind in queries.BASE_PII_KINDS
        ]
        assert results_by_doc[doc_id][:6] == (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        assert results_by_doc[doc_id].spans.startswith(serialized_spans)


def test_overlapping_spans_are_redacted_together(spark):
    row = detect_pii(
        make_corpus(spark, [(1, "😀 root@10.0.0.1 or +1 (555) 555-0100!")])
    ).first()
    assert [tuple(span) for span in row.pii_spans] == [
        ("email", 2, 15),
        ("ip", 7, 15),
        ("phone", 19, 36),
    ]
    assert row.redacted == "😀 <EMAIL> or <PHONE>!"


def test_edge_case_rows_are_not_redacted(odd, empty):
    result_df = detect_pii(odd.withColumn("redacted", odd.doc_id))
    assert rows(result_df, "doc_id", "redacted") == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert_conflicting_columns_preserved(result_df)
    assert detect_pii(empty).isEmpty()

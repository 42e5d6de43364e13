"""Tests for PII detection against a regex reference. All personal data here is synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.pii import find_spans, mask_pii
from tallyhouse.llm.queries import personal_data
from tests.llm.support import documents, make_edge_case_rows
from tests.support.compare import assert_same_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_terms = [
        2 * d - 9 * (d > 4) if i % 2 else d
        for i, d in enumerate(extract_digits(text)[::-1])
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(extract_digits(s)) <= 15),
}
TEXT_FRAGMENTS = [
    *"@.+- ()_%aé٣😀\n01",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "007",
    "0000 0000",
    "+1 (555) 01",
]


def find_pii_with_regex(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=6, max_size=25).map("".join))
def test_parsers_match_regex_reference(text):
    assert [
        span for span in find_spans(text) if span[0] in PATTERNS
    ] == find_pii_with_regex(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('api_key = "abcd1234efgh" ok', [("secret", "abcd1234efgh")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC X",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("my SSN is 123-45-6789.", [("ssn", "123-45-6789")]),
        ("Account no. 00123456", [("account", "00123456")]),
        ("ftp://joe:pw@localhost/x", [("login", "joe:pw")]),
        ("from 2001:db8::8a2e:7334, then", [("ipv6", "2001:db8::8a2e:7334")]),
        ("tel:555-010-0199.", [("local_phone", "555-010-0199")]),
        ("at 12 Old Mill Road, near", [("street", "12 Old Mill Road")]),
        ("IBAN GB83 WEST 1234 5698 7654 32, SSN 000-12-3456, monkey: abcd1234efgh", []),
        (
            "a token of thanks on the road at 12:30:45, std::face, https://example.org/1.2.3",
            [],
        ),
    ],
)
def test_detects_additional_pii_types_from_context(text, expected):
    assert [
        (pii_type, text[start:end]) for pii_type, start, end in find_spans(text)
    ] == expected


@pytest.mark.parametrize(
    "unit", "a a@ 1 +1 999. :a :// key= tel: IBAN IBAN1 ACCOUNT9".split()
)
def test_scans_adversarial_input_in_linear_time(unit):
    assert find_spans(unit * 100_000) == []


def test_pii_report_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (1, "😀 a@b.co 10.0.0.1, 4111 1111 1111 1111, +1 555 010 0199 c@d.e"),
        *make_edge_case_rows(),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_pii_with_regex(text or "")
        )
        counts = map(serialized_spans.count, PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert expected[0][1:5] == (2, 1, 1, 1)
    assert_same_rows(personal_data(spark, str(tmp_path)), expected)


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    docs_df = documents(
        spark, [(1, "é +1 10.20.30.40, x@y.z!"), *make_edge_case_rows()]
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    masked_df = mask_pii(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    expected = [(1, "é <PHONE>, <EMAIL>!"), *make_edge_case_rows()]
    expected = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    ]
    assert_same_rows(masked_df.select("doc_id", "text", "n_chars"), expected)
    assert mask_pii(documents(spark, [])).collect() == []

"""PII detection and redaction tests. All addresses, numbers and accounts are synthetic or published examples."""

import re
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    read_texts,
)
from tokensieve.llm import queries
from tokensieve.llm.pii import (
    find_personal_data,
    find_spans,
    redact,
    redact_personal_data,
)


def passes_luhn(digits: str) -> bool:
    products = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(int(digit) for product in products for digit in str(product)) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text, digits: 9 <= len(digits) <= 15,
    ),
}
FRAGMENTS = [
    *"@.+-_ (\n)a0é\U0001f600",
    "12",
    "255",
    "256",
    "1.2.",
    "a@b.c",
    "+49 30",
    "4111111111111111",
    " version ",
]


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1000, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_patterns_in_any_context(text):
    assert [
        span[:3] for span in find_spans(text) if span.kind in REFERENCE_RULES
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("to a@b.org_c@d.org", "to [EMAIL][EMAIL]"),
        (
            "pay 4111 1111 1111 1111, not 4111 1111 1111 1112",
            "pay [CARD], not 4111 1111 1111 1112",
        ),
        ("from 192.0.2.001 and 192.0.2.256", "from [IP] and 192.0.2.256"),
        ("ring +1 (202) 555-0143.", "ring [PHONE]."),
        (
            "GB82 WEST 1234 5698 7654 32 or GB83WEST12345698765432",
            "[IBAN] or GB83WEST12345698765432",
        ),
        ("at 2001:db8::8a2e:370:7334 by 12:30:45", "at [IPV6] by 12:30:45"),
        ("SSN: 078-05-1120", "SSN: [SSN]"),
        ("see 078-05-1120", "see 078-05-1120"),
        (
            "routing 123456780, routing 123456781",
            "routing [BANK_ROUTING], routing 123456781",
        ),
        ("call 202-555-0143", "call [LOCAL_PHONE]"),
        ("call about order 202-555-0143", "call about order 202-555-0143"),
        ("me@192.0.2.1 wrote", "[EMAIL] wrote"),
    ],
)
def test_redaction_uses_checksums_and_context(text, expected):
    assert redact(text, find_spans(text)) == expected


def test_context_raises_or_lowers_score():
    low, neutral, high = (
        find_spans(f"{word} 192.0.2.1")[0].score
        for word in ("version", "the", "server")
    )
    assert low < neutral < high


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a.", "+1 ", "a@", "f:", "0" * 5000 + "."]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * (200_000 // len(unit)) + " @")
    assert time.process_time() - start_time < 5


def test_redacts_pii_and_preserves_edge_case_rows(spark):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (50, "\U0001f600 ann@example.org")], clashing=True
    )
    rows = redact_personal_data(find_personal_data(docs)).collect()
    expected = [
        *((*row, []) for row in EDGE_CASE_ROWS),
        (50, "\U0001f600 [EMAIL]", [("email", 2, 17)]),
    ]
    assert_same_rows(
        [(row.doc_id, row.text, [span[:3] for span in row.spans]) for row in rows],
        expected,
    )
    assert_passed_through(rows)
    assert find_personal_data(make_documents(spark, [])).collect() == []


def test_report_matches_reference_patterns(spark, medium):
    expected = []
    for doc_id, text in read_texts(medium):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.personal_data_spans(spark, medium).collect(), expected)

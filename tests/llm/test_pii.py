"""Tests for PII detection and masking. All names, numbers and keys are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from fareline.llm import queries
from fareline.llm.pii import find_personal_data, mask_personal_data, train_detector
from fareline.llm.weak_supervision import estimate_reliabilities, train_span_classifier
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_prose,
    collect_records,
)

PII_REDACTION_CASES = {
    "write to jo.doe@mail.example.org today": "write to [EMAIL] today",
    "write to jo (at) example (dot) org today": "write to [EMAIL] today",
    "😀 from 192.0.2.17 with 4111 1111 1111 1111": "😀 from [IP] with [CARD]",
    "call +1 (202) 555-0143 or (202) 555-0188": "call [PHONE] or [PHONE]",
    "overlapping 192.0.2.17@example.org": "overlapping [EMAIL]",
    'token = "3f9a1c77b2e04d58a6c1f0937be24d11"': 'token = "[SECRET]"',
    "her number is 219-09-9999, born 12.03.1984": "her number is [ID_NUMBER], born [DATE_OF_BIRTH]",
    "pay to GB82 WEST 1234 5698 7654 32 soon": "pay to [IBAN] soon",
    "we met Maria Lopez and Dr. Quillfeather": "we met [NAME] and Dr. [NAME]",
    "she lives at 12 Larkspur Street now": "she lives at [ADDRESS] now",
}
NON_PII_TEXTS = [
    "commit 3f9a1c77b2e04d58a6c1f0937be24d11",
    "order 20231234567 was released 12.03.1984",
    "Licensed under the General Public License, version 3.",
    "not 300.1.2.3, 4111 1111 1111 1112, +1 23 or 000-000-0000",
    "in New York, 12 Angry Men had 12345678 views",
]


def is_luhn_valid(digits):
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


def find_reference_spans(text):
    """Yield the expected high-confidence spans, using regexes written for clarity over speed."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    for pii_type, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 13 <= len(digits) <= 19
                    and is_luhn_valid(digits)
                )
                or (pii_type == "phone" and 9 <= len(digits) <= 15)
            ):
                yield pii_type, *match.span()


@pytest.fixture(scope="module")
def detector(spark):
    lines = [*PII_REDACTION_CASES, *NON_PII_TEXTS] * 20
    texts = (
        f"{generate_prose(n, 9)} {line} {generate_prose(-n, 9).lower()}"
        for n, line in enumerate(lines)
    )
    return train_detector(make_documents_df(spark, enumerate(texts)))


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    estimates = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimates == pytest.approx(reliabilities, abs=0.02)


def test_classifier_detects_spans_when_all_labelers_abstain():
    votes = np.array([[1]] * 90 + [[0]] * 10 + [[-1]] * 100)
    features = np.array([[1, 2]] * 90 + [[3, 4]] * 110)
    model = train_span_classifier(votes, features, np.array([0.9]))
    positive_score, negative_score = model.probabilities(
        np.zeros((2, 1)), features[[0, -1]]
    )
    assert positive_score > 0.5 > negative_score


def test_masks_pii_without_false_positives(spark, detector, no_docs):
    expected = {
        **PII_REDACTION_CASES,
        **dict(zip(NON_PII_TEXTS, NON_PII_TEXTS, strict=True)),
    }
    docs_df = make_documents_df(spark, [(1, text, text) for text in expected])
    for model in (detector, train_detector(no_docs)):
        assert (
            dict(
                collect_multiset(
                    mask_personal_data(docs_df, model), "lang", "text"
                ).keys()
            )
            == expected
        )


def test_high_confidence_spans_match_reference_patterns(spark, detector):
    rng = Random(4)
    fragments = [
        *"@@...+- (é",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2",
        "4111 1111",
        "5550123",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(4000)]
    detected_types = set()
    for row in collect_records(
        find_personal_data(make_documents_df(spark, enumerate(texts)), detector)
    ):
        high_confidence_spans = [
            tuple(span.values())[:3] for span in row["spans"] if span["certain"]
        ]
        assert high_confidence_spans == list(find_reference_spans(row["text"]))
        detected_types.update(pii_type for pii_type, *_ in high_confidence_spans)
    assert len(detected_types) == 4


def test_masks_long_repetitive_text_without_catastrophic_backtracking(spark, detector):
    long_prefixes = [
        fragment * 300_000 for fragment in ("a", "7", "1.", "a1", "0 ", "+1", "Ab ")
    ]
    docs_df = make_documents_df(
        spark,
        enumerate(f"{prefix}; @ 1.2.3; jo@example.org" for prefix in long_prefixes),
    )
    masked_rows = collect_records(mask_personal_data(docs_df, detector))
    assert all(row["text"].endswith("[EMAIL]") for row in masked_rows)


def test_edge_case_rows_pass_through_unchanged(odd_docs, no_docs):
    model = train_detector(odd_docs)
    masked_df = mask_personal_data(odd_docs, model)
    assert masked_df.columns == odd_docs.columns
    assert collect_multiset(masked_df, "doc_id", "text", "masked") == collect_multiset(
        odd_docs, "doc_id", "text", "masked"
    )
    rows = collect_records(find_personal_data(odd_docs, model))
    assert [row["spans"] for row in rows] == [[]] * len(EDGE_CASE_ROWS)
    assert collect_records(find_personal_data(no_docs, model)) == []


def test_personal_data_query_counts_high_confidence_spans_and_includes_secrets(
    spark, generated_extract
):
    docs_df = queries.read_table(spark, generated_extract, "documents")
    rows = collect_records(
        queries.personal_data(spark, generated_extract).join(docs_df, "doc_id")
    )
    assert len(rows) == docs_df.count()
    for row in rows:
        high_confidence_spans = [
            "%s:%d:%d" % span for span in find_reference_spans(row["text"])
        ]
        assert (
            row["base_sha256"]
            == sha256(",".join(high_confidence_spans).encode()).hexdigest()
        )
        for pii_type in ("email", "ip", "card", "phone"):
            assert row[f"n_{pii_type}"] == sum(
                span.startswith(pii_type) for span in high_confidence_spans
            )
        secret_spans = [
            "secret:%d:%d" % m.span(1)
            for m in re.finditer(r'token = "(\w+)"', row["text"])
        ]
        assert row["spans"] == ",".join(high_confidence_spans + secret_spans)

"""Tests for rule-based PII detection, the label model and the classifier. All names and numbers are fictitious."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchgauge.llm.pii.detection import redact, train_classifier
from batchgauge.llm.pii.label_model import LabelModel
from batchgauge.llm.pii.patterns import find_candidates, sort_spans
from batchgauge.llm.queries import personal_data_spans, read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card_number(value):
        digits = extract_digits(value)[::-1]
        return (
            14 <= len(digits) <= 19
            and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def classifier(spark, sample_corpus):
    return train_classifier(read_corpus_table(spark, sample_corpus))


FRAGMENTS = [
    *"@.+-_ ()a1é٣",
    "a@b.c",
    "255.",
    "256.",
    "0007.",
    "1.2.3",
    "4111111111111111",
    "0" * 7,
    "+49 30 123",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_high_confidence_spans_match_reference_patterns(text):
    assert sort_spans(
        [
            span
            for span, is_high_confidence in find_candidates(text)
            if is_high_confidence
        ]
    ) == reference_pii_spans(text)


def test_detects_all_reference_spans_in_sample_corpus_with_few_extras(
    spark, sample_corpus
):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, sample_corpus).collect()
    }
    num_docs_with_extra_spans = 0
    for document in read_sample_rows(sample_corpus):
        row, spans = rows_by_id[document["doc_id"]], [
            "{}:{}:{}".format(*span) for span in reference_pii_spans(document["text"])
        ]
        assert row[1:5] == tuple(
            map(",".join(spans).count, ("email", "ip", "card", "phone"))
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        num_docs_with_extra_spans += row.spans != ",".join(spans)
    assert num_docs_with_extra_spans <= 2


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < accuracies, labels, -labels) * (
        rng.random((20_000, 4)) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and model.prevalence == pytest.approx(0.3, abs=0.02)
    model_accuracy = ((model.probability(votes) > 0.5) == (labels[:, 0] > 0)).mean()
    assert model_accuracy > ((votes.sum(axis=1) > 0) == (labels[:, 0] > 0)).mean()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Dear Mary Smith, welcome.", [("name", "Mary Smith")]),
        ("Please call (212) 555-0187 today", [("phone", "(212) 555-0187")]),
        (
            "write to jo.doe [at] example [dot] com",
            [("email", "jo.doe [at] example [dot] com")],
        ),
        (
            "IBAN DE89 3704 0044 0532 0130 00 please",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("Her SSN is 219-09-9999.", [("ssn", "219-09-9999")]),
        ("He was born 1984-03-07.", [("birth_date", "1984-03-07")]),
        ("He lives at 12 Maple Street", [("address", "12 Maple Street")]),
        ("Released 2021-03-07 under the Apache License in New York", []),
        ("order 4111111111111112, version 1.2.3.400, hash ab4111111111111112cd", []),
    ],
)
def test_classifier_resolves_ambiguous_candidates(classifier, text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span, _ in classifier.spans(text)
    ] == expected


def test_classifier_learns_context_not_covered_by_labeling_functions(spark):
    full_names = [
        f"{first} {last}"
        for first in ("Mary", "John", "Anna", "Hans")
        for last in ("Smith", "Weber", "Jones")
    ]
    texts = [
        f"patient {full_names[i % 12]} {generate_text(i, 1)}; item Green Lamp {generate_text(-i, 1)}"
        for i in range(300)
    ]
    weights = train_classifier(make_documents_df(spark, texts)).weights
    assert weights["name:before=patient"] > 0 > weights["name:before=item"]


def test_redact_handles_edge_cases_long_texts_and_duplicates(spark, classifier):
    adversarial_text = (
        "a" * 200_000
        + "@ "
        + "7" * 200_000
        + " +1"
        + "(" * 100_000
        + " 1.1.1."
        + "9" * 5000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"{adversarial_text} 🙂 x@example.org",
        *["+378282246310005 or 10.0.0.1"] * 2,
    ]
    redacted_df = (
        make_documents_df(spark, texts)
        .withColumn("kind", F.lit(1))
        .withColumn("text", redact("text", classifier))
    )
    assert [row.text for row in redacted_df.collect()] == [
        *EDGE_CASE_TEXTS,
        f"{adversarial_text} 🙂 <EMAIL>",
        *["<PHONE> or <IP>"] * 2,
    ]

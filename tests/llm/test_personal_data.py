"""Finding personal data. Every name, address, number and key here is made up for the tests."""

import hashlib
import random
import string

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tillbook.llm.personal_data import train_span_model, mask_spans, with_pii_spans
from tillbook.llm.queries import personal_data_report
from tillbook.llm.weak_supervision import Evidence, fit_span_model

MASKING_CASES = {
    "😀 write to a.b@example.org, é": "😀 write to <email>, é",
    "from 192.0.2.7 not 192.0.2.777": "from <ip> not 192.0.2.777",
    "4111 1111 1111 1111 but not 4111 1111 1111 1112": "<card> but not 4111 1111 1111 1112",
    "ring +1 (202) 555-0143 or (202) 555-0199.": "ring <phone> or <local_phone>.",
    "both at once +4222222222222 here": "both at once <phone> here",
    "SSN 123-45-6789, order 000-12-3456": "SSN <national_id>, order 000-12-3456",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "<secret>"',
    "fixed in commit 0123456789abcdef0123456789abcdef": "fixed in commit 0123456789abcdef0123456789abcdef",
    "she lives at 12 Made Up Street now": "she lives at <address> now",
    "Dear Jane Doe, ask Dr. Nobody": "Dear <name>, ask <name>",
    "the General Public License, version 3, of 29 June 2007": "the General Public License, version 3, of 29 June 2007",
}


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(9)
    fragments = [
        *"a.@+- ()é😀\n019",
        "a@b.c",
        "1.2.3.4",
        "255.",
        "256",
        "0000000000255",
    ]
    fragments += ["4111111111111111", "+1 202 555 0143"]
    texts = [
        *EDGE_CASE_TEXTS,
        *MASKING_CASES,
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)),
    ]
    actual = collect_by_doc_id(
        personal_data_report(spark, {"documents": make_documents_df(spark, texts)})
    )
    for doc_id, text in enumerate(texts):
        spans = plain.find_base_pii_spans(text)
        expected = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans) for kind in plain.BASE_PATTERNS
        ]
        assert actual[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(expected).encode()).hexdigest(),
        ), text
        assert [
            span for span in actual[doc_id].spans.split(",") if span in expected
        ] == expected


def test_classifier_adds_spans_and_leaves_clean_text_unchanged(spark):
    expected = MASKING_CASES | {
        text: text
        for text in [
            *EDGE_CASE_TEXTS,
            *(generate_text("aa", 80, seed) for seed in range(9)),
        ]
    }
    docs = with_conflicting_columns(
        documents(spark, [(None, text, None, None) for text in expected] * 2)
    )
    annotated = with_pii_spans(docs, train_span_model(docs))
    assert annotated.columns == docs.columns
    assert (
        annotated.selectExpr("text", mask_spans("text", "spans")).collect()
        == list(expected.items()) * 2
    )


def test_long_runs_and_many_spans_do_not_overflow_stack_or_hang(spark):
    texts = [
        "1" * 100_000,
        "1 " * 50_000,
        "a" * 100_000 + "@",
        "a@b" + ".c" * 50_000,
        "é a@b.c " * 5000,
    ]
    annotated = with_pii_spans(
        make_documents_df(spark, texts), train_span_model(make_documents_df(spark, []))
    )
    actual = annotated.selectExpr("size(spans)", "array_max(spans.end)").collect()
    assert actual == [(0, None), (0, None), (0, None), (1, 100_003), (5000, 39_999)]


def test_recovers_per_shape_accuracies_from_unlabelled_votes():
    rng = np.random.default_rng(0)
    shapes = np.arange(200_000) % 2
    accuracies = np.array([[0.95, 0.85, 0.7, 0.6], [0.65, 0.995, 0.9, 0.8]])
    base_rates = np.array([0.3, 0.7])
    labels = np.where(rng.random(len(shapes)) < base_rates[shapes], 1, -1)[:, None]
    is_correct = rng.random((len(labels), 4)) < accuracies[shapes]
    has_vote = rng.random((len(labels), 4)) < 0.7
    predictive_feature = (labels > 0) ^ (rng.random(labels.shape) < 0.05)
    spans = np.column_stack(
        [shapes, np.where(is_correct, labels, -labels) * has_vote, predictive_feature]
    )
    unique_spans, counts = np.unique(spans, axis=0, return_counts=True)
    model = fit_span_model(
        Evidence(unique_spans[:, 0], unique_spans[:, 1:5], unique_spans[:, 5:], counts),
        2,
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.base_rates == pytest.approx(base_rates, abs=0.02)
    assert (model.weights[:, -1] > 0.1).all()


def test_precision_and_recall_on_injected_names_addresses_and_secrets(spark):
    rng = random.Random(8)
    # Each example is (prefix, span template, PII kind); the kind is None for negative examples.
    positives = [
        ("signed ", "Maria {word}", "name"),
        ("we met ", "Dr. {word}", "name"),
        ("by ", "Hans {word}", "name"),
    ]
    positives += [
        ("lives at ", "{n} {word} Street", "address"),
        ("near ", "{n} {word} Road", "address"),
    ]
    positives += [
        ("password: ", "{key}", "secret"),
        ("with ", "ghp_{key}", "secret"),
        ("token=", "{digest}", "secret"),
    ]
    negatives = [
        ("the ", "{word} River", None),
        ("in ", "{n} {word} Games", None),
        ("commit ", "{digest}", None),
    ]
    negatives += [("file ", "{digest}", None)]
    texts, expected = [], set()
    for doc_id in range(1500):
        prefix, template, kind = rng.choice(positives + negatives * 8)
        fields = {
            "word": generate_text("aa", 1, doc_id)[:-1],
            "n": rng.randint(1, 999),
            "digest": rng.randbytes(16).hex(),
        }
        span = template.format(
            **fields,
            key="".join(rng.choices(string.ascii_letters + string.digits, k=30)),
        )
        left_context = f"{generate_text('bb', 20, doc_id).lower()} {prefix}"
        texts.append(f"{left_context}{span} and so on")
        expected |= (
            {(doc_id, kind, len(left_context), len(left_context + span))}
            if kind
            else set()
        )
    docs = make_documents_df(spark, texts)
    spans = with_pii_spans(docs, train_span_model(docs)).selectExpr(
        "doc_id", "inline(spans)"
    )
    actual = set(spans.select("doc_id", "kind", "start", "end").collect())
    for kind in ("name", "address", "secret"):
        n_correct, n_predicted, n_expected = (
            sum(span[1] == kind for span in span_set)
            for span_set in (actual & expected, actual, expected)
        )
        assert (
            n_correct >= 0.95 * n_predicted and n_correct >= 0.95 * n_expected > 0
        ), kind

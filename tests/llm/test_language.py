"""Language identification: Kneser-Ney smoothing, accuracy on unseen texts, and rejection."""

import random
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tillbook.llm import language
from tillbook.llm.kneser_ney import extract_char_ngrams, estimate, compute_surprisals
from tillbook.llm.language import fit_language_models, with_language
from tillbook.llm.queries import document_languages
from tillbook.llm.tables import DOCUMENTS

KNOWN_LANGUAGES = ("aa", "bb", "cc")
LABELLED_DOCS = [
    (n, generate_text(KNOWN_LANGUAGES[n % 3], 60, n), KNOWN_LANGUAGES[n % 3], None)
    for n in range(300)
]


@pytest.fixture(scope="module")
def languages(spark):
    unusable = [
        (None, None, "aa", None),
        (1, "123", "digits", None),
        (2, generate_text("dd", 99, 0), None, None),
    ]
    return fit_language_models(
        with_conflicting_columns(
            documents(spark, LABELLED_DOCS + LABELLED_DOCS[:5] + unusable)
        )
    )


def ngram_probabilities(text: str, order: int, ngrams: list[str]) -> np.ndarray:
    train_ngrams, ngram_indices, _ = extract_char_ngrams(pa.array([text]), order)
    query_ngrams = np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)
    return np.exp2(
        -next(
            compute_surprisals(
                [estimate(train_ngrams, np.bincount(ngram_indices))], query_ngrams
            )
        )
    )


def test_bigram_probability_matches_hand_computed_value():
    # The bigrams are " a", "ab" twice, "ba" and "b ", so the continuation count is 1 for b and 2 for a.
    discount = 3 / (3 + 2 * 1)
    lower_discount = 2 / (2 + 2 * 1)
    continuation = (1 - lower_discount) / 4 + lower_discount * 3 / 4 / (
        sys.maxunicode + 1
    )
    assert ngram_probabilities("Abab!", 2, ["ab"])[0] == pytest.approx(
        (2 - discount) / 2 + discount / 2 * continuation
    )


@pytest.mark.parametrize("context", ["ung", " ge", "zzu", "qqq"])
def test_conditional_probabilities_sum_to_one(context):
    text = generate_text("bb", 300, 0)
    alphabet = sorted(set(text.lower()) - {"."})
    *seen, unseen = ngram_probabilities(
        text, 4, [context + letter for letter in [*alphabet, "中"]]
    )
    assert sum(seen) + unseen * (sys.maxunicode + 1 - len(alphabet)) == pytest.approx(
        1, abs=1e-5
    )


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, languages):
    unseen_texts = [
        generate_text(KNOWN_LANGUAGES[n % 3], 20 + n, 1000 + n) for n in range(60)
    ]
    unknown_lang_texts = [
        generate_text("dd", 50, 1),
        "the quick brown fox jumps over the lazy dog",
    ]
    actual = collect_by_doc_id(
        with_language(
            make_documents_df(spark, unseen_texts + unknown_lang_texts), languages
        )
    )
    assert list(languages.models) == sorted(languages.limits) == list(KNOWN_LANGUAGES)
    assert all(
        actual[n].lang_pred == KNOWN_LANGUAGES[n % 3]
        and actual[n].score > 0.9
        and not actual[n].rejected
        for n in range(60)
    )
    assert all(
        actual[n].lang_pred in KNOWN_LANGUAGES
        and actual[n].score < 0.1
        and actual[n].rejected
        for n in (60, 61)
    )


def test_handles_edge_case_rows(spark, languages):
    mostly_bb = generate_text("aa", 2000, 0) + generate_text("bb", 4000, 0) * 50
    texts = [None, "", "12 + 34", "́", mostly_bb, "ka", "ka"]
    predictions = with_language(
        with_conflicting_columns(
            documents(spark, [(None, text, "cc", None) for text in texts])
        ),
        languages,
    )
    rows = predictions.drop("text").collect()
    assert [
        (row.lang_pred, row.score, row.entropy, row.rejected) for row in rows[:4]
    ] == [("und", 0, None, True)] * 4
    assert [row.lang_pred for row in rows[4:]] == ["bb", "aa", "aa"]
    assert rows[5] == rows[6] and rows[5].row == rows[5]["a.b c"] == "mine"


def test_entropies_match_reference_model(spark):
    unseen_texts = [
        generate_text(lang, 30, 777) for lang in (*KNOWN_LANGUAGES, "dd")
    ] + ["Ka-ki, 12 KO!"]
    actual = collect_by_doc_id(
        with_language(
            make_documents_df(spark, unseen_texts),
            fit_language_models(documents(spark, LABELLED_DOCS)),
        )
    )
    models = {
        lang: plain.fit_kneser_ney(
            [row[1] for row in LABELLED_DOCS if row[2] == lang], 4
        )
        for lang in KNOWN_LANGUAGES
    }
    for doc_id, text in enumerate(unseen_texts):
        (entropy, lang), (next_best, _), _ = sorted(
            (entropy_fn(text), lang) for lang, entropy_fn in models.items()
        )
        assert actual[doc_id].lang_pred == lang
        assert (actual[doc_id].entropy, actual[doc_id].margin) == pytest.approx(
            (entropy, next_best - entropy), abs=1e-5
        )


def test_small_sample_is_balanced_and_covers_every_language(spark):
    rng = random.Random(3)
    ideographs = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(12_000))
    rows = [
        *LABELLED_DOCS,
        (300, ideographs, "zh", None),
        *((None, "qx", f"x{n}", None) for n in range(200)),
    ]
    docs = documents(spark, rows)
    sample = language._sample_per_language(docs.select("lang", "text"), 30_000)
    sizes = dict(
        sample.selectExpr("lang", "octet_length(text) AS size")
        .groupBy("lang")
        .sum()
        .collect()
    )
    assert (
        len(sizes) == 204
        and sizes.pop("zh") == 36_000
        and sum(sizes.values()) <= 30_000
    )
    assert all(sizes[lang] > 0.9 * 30_000 / 3 for lang in KNOWN_LANGUAGES)
    predictions = with_language(
        docs, fit_language_models(docs, max_sample_bytes=30_000)
    )
    # Labels x0 to x199 have identical models, so the tie is broken by label name.
    assert predictions.filter("lang_pred != IF(text = 'qx', 'x0', lang)").isEmpty()


def test_without_labels_only_letterless_texts_are_rejected(spark):
    docs = make_documents_df(spark, ["some words", "42"])
    predictions = with_language(docs, fit_language_models(docs)).select(
        "lang_pred", "rejected"
    )
    assert predictions.collect() == [("und", False), ("und", True)]


def test_held_out_labels_do_not_leak_into_training(spark):
    held_out = {
        doc_id
        for doc_id, *_ in LABELLED_DOCS
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    rows = [
        (doc_id, text, "leak" if doc_id in held_out else lang, None)
        for doc_id, text, lang, _ in LABELLED_DOCS
    ]
    actual = collect_by_doc_id(
        document_languages(spark, {"documents": documents(spark, rows)})
    )
    assert all(
        actual[doc_id][1:3] == (doc_id in held_out, lang)
        for doc_id, _, lang, _ in LABELLED_DOCS
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).join(
        DOCUMENTS.read(spark, sample_dir), "doc_id"
    )
    accuracy, rejection_rate = (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))", "avg(int(rejected))")
        .first()
    )
    assert accuracy > 0.98 and rejection_rate < 0.02

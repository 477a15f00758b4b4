"""Tests for base quality counts and distance-based filtering of low-quality text."""

import random
from string import ascii_letters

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
from tillbook.llm import quality
from tillbook.llm.quality import check_quality, jensen_shannon
from tillbook.llm.queries import quality_verdicts


def test_base_counts_match_reference(spark):
    rng = random.Random(10)
    fragments = ["a ", "b ", "A ", "a b c\n", "\n", "\r", " ", "#|", "é😀", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(400)),
    ]
    texts += [
        " ".join(f"w{n}" for n in range(count)) + " x" * repeats
        for count in (49, 50)
        for repeats in (0, 50, 51)
    ]
    texts += [generate_text("aa", 30_000, 0) * 2]
    # Use enough distinct n-grams to cause 32-bit hash collisions.
    texts += [" ".join(f"w{n % 400_000}" for n in range(500_000))]
    actual = collect_by_doc_id(
        quality_verdicts(spark, {"documents": make_documents_df(spark, texts)})
    )
    for doc_id, text in enumerate(texts):
        expected = plain.compute_quality_counts(text)
        base_failed = (
            expected["n_words"] < 50
            or 2 * expected["n_repeat_words"] > expected["n_words"]
        )
        assert actual[doc_id][1:7] == (*expected.values(), base_failed), text
        assert not (base_failed and actual[doc_id].kept)


def test_word_normalization_matches_per_word_strip(spark):
    rng = random.Random(4)
    punctuation = ".,;:!?'\"()“”‘’«»¡¿"
    texts = [
        "".join(rng.choices([*punctuation, *"aÉ-‚‛„\xa0   \n\t"], k=rng.randint(0, 14)))
        for _ in range(3000)
    ]
    texts += [f"a{'.' * 200_000}b {'(' * 200_000}c{')' * 200_000}"]
    for text, actual in (
        make_documents_df(spark, texts)
        .selectExpr("text", quality._distinct_words("text"))
        .collect()
    ):
        assert sorted(actual) == sorted(
            {word.decode().strip(punctuation) for word in text.lower().encode().split()}
            - {""}
        )


def test_jensen_shannon_matches_reference(spark):
    pairs = [([1, 0], [0, 7]), ([2, 4, 0], [1, 2, 0]), ([5, 0, 9, 1], [3, 3, 1, 0])]
    distance_exprs = (
        jensen_shannon(*(f"array{tuple(counts)}" for counts in pair)) for pair in pairs
    )
    expected = [plain.jensen_shannon(*pair) for pair in pairs]
    assert list(spark.range(1).selectExpr(*distance_exprs).first()) == pytest.approx(
        expected, abs=1e-7
    )


def test_keeps_prose_and_rejects_low_quality_text(spark):
    clean_docs = [
        (generate_text(lang, 55 + 9 * seed, seed), lang)
        for lang in ("aa", "dd")
        for seed in range(40)
    ]
    clean_docs += [
        (generate_text("dd", 200, 99), None),
        (generate_text("aa", 200, 99), "rare"),
        clean_docs[0],
    ]
    # Build synthetic low-quality samples by corrupting clean prose.
    clean_text = generate_text("aa", 400, 100)
    keywords = " ".join(word for word in clean_text.split() if len(word) > 3)
    numbers = " ".join(map(str, range(300)))
    low_quality_texts = [
        clean_text.upper(),
        clean_text.replace(" ", "#$ "),
        keywords,
        numbers,
        generate_text("bb", 400, 0),
        "too short",
        None,
    ]
    rows = [(None, text, lang, "clean") for text, lang in clean_docs] + [
        (None, text, "aa", "junk") for text in low_quality_texts
    ]
    results = check_quality(
        with_conflicting_columns(documents(spark, rows)), keep_text=True
    ).collect()
    assert len(results) == len(rows)
    assert [row.text for row in results if row.kept != (row.source == "clean")] == []
    assert {(row.words, row.terms, row.row) for row in results} == {("mine",) * 3}


def test_falls_back_to_base_rules_without_reference_distribution(spark):
    result_df = check_quality(
        make_documents_df(spark, [generate_text("aa", 90, 0), "short"])
    )
    assert sorted(result_df.select("doc_id", "kept", "word_distance").collect()) == [
        (0, True, None),
        (1, False, None),
    ]


def test_verdicts_agree_with_sample_labels(spark, sample_dir):
    labelled_df = quality_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    verdicts_df = labelled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept)"
    )
    keep_rates = dict(verdicts_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.2


def test_distances_and_verdicts_match_reference(spark):
    rng = random.Random(7)
    rows = [
        (generate_text(lang, 60 + 7 * seed, seed), lang)
        for lang in ("aa", "bb", "dd")
        for seed in range(12)
    ]
    for text, lang in rows[::2]:
        corrupt = rng.choice([str.upper, "{}x".format, "({})".format, "{}#7".format])
        corruption_rate = rng.random()
        rows.append(
            (
                " ".join(
                    corrupt(word) if rng.random() < corruption_rate else word
                    for word in text.split()
                ),
                lang,
            )
        )
    # All words have the same document frequency here, so ties are broken lexicographically.
    rows += [
        (" ".join(f"w{n}" for n in [*range(60), *[rng.randrange(60)] * 9]), "ties")
        for _ in range(6)
    ]
    actual = collect_by_doc_id(
        check_quality(documents(spark, [(n, *row, None) for n, row in enumerate(rows)]))
    )
    for doc_id, distances in enumerate(plain.compute_quality_distances(rows)):
        assert (
            actual[doc_id].character_distance,
            actual[doc_id].word_distance,
        ) == pytest.approx(distances, abs=1e-6)
        assert actual[doc_id].kept == (max(distances) <= 0.2)
    assert 5 < sum(not row.kept for row in actual.values()) < 20


def test_builds_references_for_many_languages_and_keeps_rare_language_prose(spark):
    ascii_to_cjk = str.maketrans(
        {letter: chr(0x4E00 + ord(letter.lower())) for letter in ascii_letters}
        | {".": "。"}
    )
    rows = [
        (generate_text("aa", 60, seed).replace("a", chr(0x4E00 + n)), f"l{n}")
        for n in range(300)
        for seed in range(5)
    ]
    rare_language_rows = [
        (generate_text("bb", 150, seed), "bb") for seed in range(4)
    ] + [(generate_text("aa", 90, 0).translate(ascii_to_cjk), "zh")]
    low_quality_rows = [(generate_text("cc", 150, 0).upper(), "cc")]
    docs_df = documents(
        spark,
        [
            (n, *row, None)
            for n, row in enumerate(rows + rare_language_rows + low_quality_rows)
        ],
    )
    actual = sorted(check_quality(docs_df).collect())
    assert [row.word_distance is None for row in actual] == [False] * 1500 + [True] * 6
    assert [row.kept for row in actual] == [True] * 1505 + [False]

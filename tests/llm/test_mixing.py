"""Source mixing meets its per-source targets and samples the documents with the lowest Pareto ranks."""

import random
from collections import Counter
from statistics import mean

import pytest

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    table,
    with_conflicting_columns,
)
from tillbook.llm import frames
from tillbook.llm.mixing import sample_mixture
from tillbook.llm.queries import source_mix

WEIGHTS_SCHEMA = "source string, weight double"


def test_targets_are_capped_redistributed_and_met(spark, monkeypatch):
    rng = random.Random(4)
    # Sorted by code point, nulls last. The last two non-null names sort in the opposite order in UTF-16.
    n_docs = {"": 3, "B": 400, "a": 60, "blank": 2, "￮": 25, "😀": 200, None: 70}
    sources = [source for source, count in n_docs.items() for _ in range(count)]
    rows = [
        (n, "w " * rng.randint(0, 90) * (source != "blank"), None, source)
        for n, source in enumerate(sources)
    ]
    actual = collect_by_doc_id(source_mix(spark, {"documents": documents(spark, rows)}))

    assert all(
        actual[doc_id].size == len(plain.words(text)) for doc_id, text, *_ in rows
    )
    sizes = {
        source: sum(row.size for row in actual.values() if row.source == source)
        for source in n_docs
    }
    for source, target in plain.compute_source_targets(
        sizes, dict(zip(n_docs, (5, 2, 1) * 3))
    ).items():
        source_rows = [row for row in actual.values() if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 and row.copies <= 3
            for row in source_rows
            if row.size
        )

    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    assert (
        collect_by_doc_id(
            source_mix(
                spark, {"documents": documents(spark, rows[::-1]).repartition(5)}
            )
        )
        == actual
    )


def test_pareto_sampling_selects_lowest_ranks_and_matches_inclusion_probabilities(
    spark,
):
    docs = documents(spark, [(n, "one two", None, "s") for n in range(4000)])
    mix = sample_mixture(
        docs,
        table(spark, WEIGHTS_SCHEMA, [("s", 1.0)]),
        share=1.4,
        preference="IF(doc_id % 2 = 0, 1, 3)",
    )
    copies = {row.doc_id: row.copies for row in mix.allocation().collect()}
    inclusion_probs = (0.2, 0.6)
    ranks = {
        row.doc_id: row.draw
        / (1 - row.draw)
        / (inclusion_probs[row.doc_id % 2] / (1 - inclusion_probs[row.doc_id % 2]))
        for row in mix.measured.collect()
    }
    assert [copies[doc_id] for doc_id in sorted(ranks, key=ranks.get)] == [2] * 1600 + [
        1
    ] * 2400
    for parity, prob in enumerate(inclusion_probs):
        assert mean(
            copies[doc_id] - 1 for doc_id in range(parity, 4000, 2)
        ) == pytest.approx(prob, abs=0.03)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, text, None, None)
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "long " * 200_000]
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*rows, (1, "no weight", None, "a"), (2, "zero weight", None, "b")]
        )
    )
    mixed = sample_mixture(
        docs,
        table(spark, WEIGHTS_SCHEMA, [(None, 0.1), ("b", 0.0)]),
        share=9,
        max_copies=2,
    ).apply(docs)
    assert mixed.columns == docs.columns
    expected = Counter((text, "mine") for _, text, *_ in rows * 2 if plain.words(text))
    assert Counter((row.text, row.size) for row in mixed.collect()) == expected

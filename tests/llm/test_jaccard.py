"""The Jaccard similarity join finds the same links as a brute-force comparison of all pairs."""

import random
from functools import partial

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm import frames, shared_shingles, tiles, trie
from tillbook.llm.jaccard import drop_near_duplicates, find_similarity_groups
from tillbook.llm.queries import near_duplicate_groups
from tillbook.sources import workspace


def collect_similarity_groups(spark, texts: dict, **options) -> dict:
    docs = documents(
        spark, [(doc_id, text, None, None) for doc_id, text in texts.items()]
    )
    return {
        row[0]: row[1:]
        for row in find_similarity_groups(
            with_conflicting_columns(docs), **options
        ).collect()
    }


def generate_near_duplicate_texts(rng: random.Random) -> dict:
    """Generate duplicates, near-duplicates around the threshold, edit chains and shared passages, keyed by random ids."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "X", "É", "é"]
    passage = generate_text("cc", 70, 0)
    for seed, n_copies in enumerate([120, 30, 8, 3, 2, 2]):
        original = generate_text("aa", 40 + 30 * seed, seed).split()
        for _ in range(n_copies):
            copy = list(original)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(
                    ["this", "that", f"own{rng.random()}"]
                )
            texts.append(" ".join(copy))
    chain_words = generate_text("bb", 400, 0).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{passage} {generate_text('dd', rng.choice([0, 4, 11, 12, 22, 23, 60]), n)}"
        for n in range(50)
    ]
    return dict(
        zip(
            rng.sample(range(-(2**62), 2**62 - 1), len(texts)),
            rng.sample(texts, len(texts)),
        )
    )


def test_groups_match_brute_force(spark):
    texts = generate_near_duplicate_texts(random.Random(7))
    assert collect_similarity_groups(spark, texts) == plain.compute_similarity_groups(
        texts
    )


def test_groups_match_brute_force_with_many_tiles_salted_joins_and_custom_threshold(
    splitting, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_LISTS", 16)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    texts = generate_near_duplicate_texts(random.Random(8))
    assert collect_similarity_groups(
        splitting, texts, width=2, percent=88
    ) == plain.compute_similarity_groups(texts, width=2, percent=88)


@pytest.mark.parametrize("percent", [30, 75])
def test_skew_handling_preserves_groups_and_link_counts(spark, monkeypatch, percent):
    monkeypatch.setattr(tiles, "BLOCK_LISTS", 4)
    monkeypatch.setattr(tiles, "CROWDED_BLOCKS", 1)
    texts = generate_near_duplicate_texts(random.Random(percent))
    expected = plain.compute_similarity_groups(texts, percent=percent)
    assert collect_similarity_groups(spark, texts, percent=percent) == expected
    assert collect_similarity_groups(
        spark, texts, percent=percent, count_links=False
    ) == {key: row[:2] for key, row in expected.items()}


def crowd(n_copies: int, n_edits: int) -> dict:
    """Generate a 200-word text and near-duplicates that each replace ``n_edits`` words with a document-specific word."""
    rng = random.Random(11)
    original = [f"w{n}" for n in range(200)]
    edits = [
        (),
        *(rng.sample(range(len(original)), n_edits) for _ in range(n_copies - 1)),
    ]
    return {
        doc_id: " ".join(
            f"own{doc_id}" if i in edit_positions else word
            for i, word in enumerate(original)
        )
        for doc_id, edit_positions in enumerate(edits)
    }


@pytest.fixture
def n_sent(monkeypatch) -> list[int]:
    """Reduce the block size and record how many lists each pass sends to tiles."""
    counts = []

    def make_tiles_spy(make_tiles, df):
        counts.append(make_tiles(df).selectExpr("explode(members.node)").count())
        return make_tiles(df)

    monkeypatch.setattr(tiles, "BLOCK_LISTS", 16)
    monkeypatch.setattr(tiles, "_tiles", partial(make_tiles_spy, tiles._tiles))
    return counts


@pytest.mark.parametrize(("n_edits", "count_links"), [(2, True), (5, False)])
def test_large_near_duplicate_group_takes_linear_work(
    spark, n_sent, n_edits, count_links
):
    n_copies = 1600
    actual = collect_similarity_groups(
        spark, crowd(n_copies, n_edits), count_links=count_links
    )
    assert set(actual.values()) == {(196, 0, n_copies - 1) if count_links else (196, 0)}
    # Pairing all blocks would replicate each document to 100 tiles.
    assert sum(n_sent) < 5 * n_copies


def test_shuffle_volume_scales_linearly_for_loosely_similar_group(spark, n_sent):
    shuffle_counts = []
    for n_copies in (600, 1200):
        docs = documents(
            spark, [(*row, None, None) for row in crowd(n_copies, 5).items()]
        )
        actual = near_duplicate_groups(spark, {"documents": docs})
        assert sorted(actual.collect()) == [
            (doc_id, 196, 0) for doc_id in range(n_copies)
        ]
        shuffle_counts.append(sum(n_sent))
        n_sent.clear()
    assert 0 < shuffle_counts[1] < 2.3 * shuffle_counts[0]


def test_groups_match_brute_force_with_many_sparse_buckets(spark, monkeypatch):
    monkeypatch.setattr(shared_shingles, "BUCKET_TEXT_BYTES", 300)
    texts = generate_near_duplicate_texts(random.Random(9))
    assert collect_similarity_groups(spark, texts) == plain.compute_similarity_groups(
        texts
    )


def test_recomputes_lost_cached_blocks_and_shuffle_outputs(spark, monkeypatch):
    context = spark.sparkContext._jsc
    environment = context.sc().env()

    def stage_after_executor_loss(stage, df):
        for rdd_id in context.getPersistentRDDs().keySet().toArray():
            environment.blockManager().master().removeRdd(rdd_id, True)
        environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
        return stage(df)

    monkeypatch.setattr(
        workspace, "stage", partial(stage_after_executor_loss, workspace.stage)
    )
    texts = generate_near_duplicate_texts(random.Random(10))
    assert collect_similarity_groups(spark, texts) == plain.compute_similarity_groups(
        texts
    )


@pytest.mark.parametrize("seed", range(20))
def test_trie_finds_similar_pairs_whose_first_common_element_is_owned(
    monkeypatch, seed
):
    monkeypatch.setattr(trie, "MAX_PROBE_CELLS", 100)
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 6, 9)
    owned = rng.random(9) < 0.7
    set_ids = np.arange(40)
    paths = [
        np.sort(rng.choice(9, rng.integers(1, 10), replace=False)) for _ in set_ids
    ]
    sizes = np.array([weights[path].sum() + rng.integers(3) for path in paths])
    actual = trie.find_similar_sets(
        trie.WeightedSets(paths, sizes, weights, owned), set_ids, set_ids, 60
    )
    intersections = {
        (a, b): np.intersect1d(paths[a], paths[b]) for a in set_ids for b in set_ids
    }
    assert sorted((member, probe) for member, probes in actual for probe in probes) == [
        (a, b)
        for (a, b), common in intersections.items()
        if 160 * weights[common].sum() >= 60 * (sizes[a] + sizes[b])
        and owned[common[0]]
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(120_004)]
    texts = {
        1: " ".join(words),
        2: " ".join(words[:90_004]),
        3: " ".join(words[30_001:]),
    }
    assert collect_similarity_groups(spark, texts) == {
        1: (120_000, 1, 1),
        2: (90_000, 1, 1),
        3: (89_999, 3, 0),
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text("aa", 50, 0)
    rows = [
        (5, text),
        (5, text),
        (5, None),
        (9, f"{text} more"),
        (None, "no id"),
        (2, None),
        (3, None),
        (4, "own"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(*row, None, None) for row in rows])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated.collect()) == [
        (2, None),
        (3, None),
        (4, "own"),
        (5, text),
    ]

"""Banded HyperMinHash finds the classes that comparing all pairs finds. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tillbook.llm import frames, near_dedup
from tillbook.llm.batches import splitmix64
from tillbook.llm.hyper_minhash import HyperMinHash
from tillbook.llm.near_dedup import deduplicate_by_minhash, minhash_clusters
from tillbook.llm.sketch_tiles import Linking, pairwise_overlaps


def build_sketches(
    layout: HyperMinHash, sets: list[range]
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array(list(map(len, sets)))
    hashes = np.concatenate(
        [
            np.sort(splitmix64(np.arange(members.start, members.stop)))
            for members in sets
        ]
    )
    return (
        layout.sketches(np.repeat(np.arange(len(sets)), sizes), hashes, len(sets)),
        sizes,
    )


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> str:
    replacements = {
        i: f"e{rng.randrange(10**9)}" for i in rng.sample(range(len(words)), n_edits)
    }
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))


def random_words(count: int, rng: random.Random) -> list[str]:
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def brute_force_dedup(texts: dict, width: int, percent: int) -> list[tuple]:
    groups = plain.compute_similarity_groups(texts, width, percent)
    return sorted(
        (doc_id, size, root, doc_id == root)
        for doc_id, (size, root, _) in groups.items()
    )


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Reduce the block size and record the number of tile assignments in each pass."""
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 40 * near_dedup.NODE_WEIGHT)
    monkeypatch.setattr(near_dedup, "CROWD_NODES", 8)
    monkeypatch.setattr(near_dedup, "NODES_PER_GUEST", 12)
    counts, original_links = [], Linking.links

    class LinkingSpy(Linking):
        def links(self, assignments, node_features):
            counts.append(assignments.count())
            return original_links(
                Linking(self.width, self.percent, self.layout),
                assignments,
                node_features,
            )

    monkeypatch.setattr(near_dedup, "Linking", LinkingSpy)
    return counts


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 0x03_0B_00_00_00_00_00_00
    larger_hash = 0x03_F0_00_00_00_00_00_00
    (sketch,) = HyperMinHash(mantissa_bits=4).sketches(
        np.zeros(2, int), np.array([min_hash, larger_hash], np.uint64), 1
    )
    assert np.flatnonzero(sketch).tolist() == [3] and sketch[3] == (4 + 1) << 4 | 0b0110


@pytest.mark.parametrize("size", [300, 20_000])
@pytest.mark.parametrize("shift", [1, 1 / 3, 1 / 9, 0])
def test_jaccard_estimate_is_unbiased_with_frequent_collisions(size, shift):
    layout = HyperMinHash(mantissa_bits=1)
    shift_size = int(shift * size)
    sets = [
        range(start + offset, start + offset + size)
        for start in range(0, 120 * size, 2 * size)
        for offset in (0, shift_size)
    ]
    estimates, _ = layout.estimates(*build_sketches(layout, sets))
    assert estimates.diagonal(1)[::2].mean() == pytest.approx(
        (size - shift_size) / (size + shift_size), abs=0.012
    )


@pytest.mark.parametrize("n_common", [8, 80, 2400])
def test_pairs_at_threshold_share_a_band_and_pass_sketch_filter(n_common):
    layout, size = HyperMinHash(), n_common * 9 // 8
    sets = [
        range(start + offset, start + offset + size)
        for start in range(0, 800 * size, 2 * size)
        for offset in (0, size // 9)
    ]
    sketches, sizes = build_sketches(layout, sets)
    keys = layout.band_keys(sketches, 0.8)
    assert (keys[::2] == keys[1::2]).any(axis=1).all() and not (
        keys[2::2] == keys[1:-1:2]
    ).any()
    assert layout.may_link(sketches, sizes, 0.8).diagonal(1)[::2].all()


def test_overlaps_are_exact_for_rare_and_frequent_members():
    rng = random.Random(4)
    sets = [
        {
            *rng.sample(range(2500), 2000),
            *rng.sample(range(-900, 0), rng.randrange(200)),
        }
        for _ in range(40)
    ]
    actual = pairwise_overlaps(
        np.array([member for members in sets for member in members]),
        np.array(list(map(len, sets))),
    )
    assert actual.tolist() == [[len(left & right) for right in sets] for left in sets]


@pytest.mark.parametrize(
    ("width", "percent", "broadcast_bytes"), [(2, 80, 2**25), (5, 75, 0)]
)
def test_clusters_match_brute_force(
    spark, visits, monkeypatch, width, percent, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(13)
    base_words = random_words(30 * width, rng)
    passage = random_words(40, rng)
    chain_words = random_words(400, rng)
    texts = [
        apply_random_edits(base_words, rng.choice([1, 2, 2, 3, 3, 4]), rng)
        for _ in range(200)
    ]
    texts += [
        " ".join(passage + random_words(rng.randint(4, 20), rng)) for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 46]) for start in range(0, 350, 5)]
    texts += [
        apply_random_edits(words, n, rng)
        for words in (random_words(30, rng) for _ in range(40))
        for n in (0, 1, 2, 2)
    ]
    texts += texts[::9] + [text.upper() for text in texts[::50]]
    rng.shuffle(texts)
    actual = minhash_clusters(make_documents_df(spark, texts), width, percent)
    assert sorted(actual.collect()) == brute_force_dedup(
        dict(enumerate(texts)), width, percent
    )
    assert len(visits) == 2


def test_replication_is_bounded_for_large_cluster_and_shared_passage(spark, visits):
    rng = random.Random(5)
    article = random_words(150, rng)
    passage = random_words(60, rng)
    texts = [apply_random_edits(article, 3, rng) for _ in range(2000)] + [
        apply_random_edits(article, 14, rng) for _ in range(2)
    ]
    texts += [" ".join(passage + random_words(20, rng)) for _ in range(2000)]
    actual = minhash_clusters(make_documents_df(spark, texts), 2, 80)
    assert [row.component_id for row in sorted(actual.collect())] == [0] * 2000 + list(
        range(2000, len(texts))
    )
    assert sum(visits) < 4 * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = generate_text("aa", 200_000, 0)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "X",
                "a b",
                "a b a b",
                "b a b",
                long_text,
                f"{long_text} end",
            ],
            -3,
        )
    )
    rows = [(doc_id, text, None, None) for doc_id, text in texts.items()]
    docs = with_conflicting_columns(
        documents(
            spark, [*rows, *rows[:9], (None, "x", None, None), (0, "a", None, None)]
        )
    )
    expected = brute_force_dedup(texts, 2, 80)
    assert sorted(minhash_clusters(docs, 2, 80).collect()) == expected
    deduplicated = deduplicate_by_minhash(docs, 2, 80)
    assert deduplicated.columns == docs.columns
    assert sorted(deduplicated.select("doc_id", "size").collect()) == [
        (row[0], "mine") for row in expected if row[3]
    ]

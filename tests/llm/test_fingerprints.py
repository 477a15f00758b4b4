"""Tests that fingerprints give unbiased Jaccard similarity estimates for shingle sets, even when most bins are empty."""

from itertools import count
from statistics import mean

import pytest
import xxhash

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillbook.llm.fingerprints import MinHash, fingerprint_to_hex, with_fingerprints


def estimate_similarities(
    spark, layout: MinHash, pairs: list[tuple[str, str]]
) -> list[float]:
    pairs_df = table(spark, "a string, b string", pairs).coalesce(2)
    fingerprints_df = pairs_df.select(
        *(layout.fingerprint(name).alias(name) for name in "ab")
    )
    return [
        row[0] for row in fingerprints_df.select(layout.similarity("a", "b")).collect()
    ]


def reference_fingerprint(text: str, bins: int) -> list[int]:
    """Compute the low byte of each MinHash bin, one shingle and one bin at a time."""
    golden_gamma = 0x9E3779B97F4A7C15

    def splitmix64(value: int) -> int:
        value = (value + golden_gamma) % 2**64
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    min_hashes = {}
    for shingle in plain.shingles(text):
        value = splitmix64(
            sum(
                xxhash.xxh3_64_intdigest(w.encode()) * golden_gamma ** (4 - i)
                for i, w in enumerate(shingle)
            )
        )
        min_hashes[value * bins >> 64] = min(
            value, min_hashes.get(value * bins >> 64, value)
        )
    probes = (
        (bin_index, (splitmix64(probe) % bins for probe in count(bin_index, bins)))
        for bin_index in range(bins)
    )
    source_bins = [
        (
            bin_index
            if bin_index in min_hashes
            else next(filter(min_hashes.__contains__, probe_sequence))
        )
        for bin_index, probe_sequence in probes
    ]
    return [
        splitmix64(min_hashes[source_bin] ^ splitmix64(bin_index)) % 256
        for bin_index, source_bin in enumerate(source_bins)
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        "Two words",
        *(generate_text("bb", n_words, 0) for n_words in (6, 40, 900)),
    ]
    docs = documents(spark, [(n, text, None, None) for n, text in enumerate(texts)])
    for row in with_fingerprints(docs, MinHash(bins=64, bits=8)).collect():
        fingerprint_bytes = b"".join(
            word.to_bytes(8, "little", signed=True) for word in row.fingerprint
        )
        assert list(fingerprint_bytes) == reference_fingerprint(row.text, 64)


@pytest.mark.parametrize(
    "layout",
    [MinHash(), MinHash(bins=1024, bits=1), MinHash(bins=200, bits=32)],
    ids=str,
)
def test_estimates_approximate_exact_jaccard_similarity(spark, layout):
    splits = [
        (n * tenths // 10, n - n * tenths // 10)
        for n in (10, 30, 300, 3000) * 3
        for tenths in range(11)
    ]
    pairs = [
        tuple(
            f"{generate_text('aa', n_common, seed)} {generate_text(lang, n_unique, seed)}"
            for lang in ("bb", "cc")
        )
        for seed, (n_common, n_unique) in enumerate(splits)
    ]
    exact_similarities = [plain.jaccard(*map(plain.shingles, pair)) for pair in pairs]
    errors = [
        estimate - exact
        for estimate, exact in zip(
            estimate_similarities(spark, layout, pairs), exact_similarities
        )
    ]
    assert max(map(abs, errors)) < 0.14
    assert abs(mean(errors)) < 0.01


def test_single_shingles_do_not_collide_and_long_texts_are_not_truncated(spark):
    prefix = generate_text("aa", 60_000, 0)
    pairs = [(f"word{n}", f"term{n}") for n in range(200)] + [
        (prefix, f"{prefix} {generate_text('bb', 60_000, 0)}")
    ]
    *unrelated_similarities, prefix_similarity = estimate_similarities(
        spark, MinHash(), pairs
    )
    assert max(unrelated_similarities) < 0.1
    assert prefix_similarity == pytest.approx(0.5, abs=0.12)


def test_equal_shingle_sets_have_equal_fingerprints(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two three four five six",
        "one  TWO three\nfour five six ",
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text, None, None) for text in texts])
    )
    fingerprints_df = with_fingerprints(docs)
    assert fingerprints_df.columns == docs.columns
    rows = fingerprints_df.select("text", fingerprint_to_hex("fingerprint")).collect()
    distinct_pairs = {
        (frozenset(plain.shingles(text)), fingerprint_hex)
        for text, fingerprint_hex in rows
    }
    assert len(rows) == len(texts)
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len({fingerprint_hex for _, fingerprint_hex in distinct_pairs})
    )
    assert {len(fingerprint_hex) for _, fingerprint_hex in distinct_pairs} == {256}


def test_rejects_layout_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        MinHash(bins=10, bits=4)

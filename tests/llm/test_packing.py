"""Pieces match the tokenizer's ids, and packing assigns each piece exactly once using a near-minimal number of sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    table,
    make_documents_df,
    with_conflicting_columns,
)
from tillbook.llm.packing import assemble_sequences, pack_pieces
from tillbook.llm.patterns import fit_patterns, non_negative_least_squares, plan_layouts
from tillbook.llm.pieces import tokenize_and_split
from tillbook.llm.queries import PACKING_TOKENIZER, packed_pieces
from tillbook.llm.tables import DOCUMENTS, resolve_tokenizer_path


def get_library_pieces(tokenizer_name: str, texts: dict, max_length: int) -> set[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = set()
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece = ids[start : start + max_length]
            pieces.add((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return pieces


def validate_and_count_sequences(rows: list, max_length: int) -> int:
    """Assert that offsets and sequence ids are contiguous and no sequence exceeds ``max_length``; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_length and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(5))
def test_non_negative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(30, 20))
    target = rng.normal(size=30)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        (solution >= 0).all()
        and (neg_gradient < 1e-8).all()
        and np.allclose(neg_gradient * solution, 0)
    )


def test_fitted_patterns_outperform_greedy_packing():
    # Greedy longest-first packing would pair the length-4 pieces and need 117 sequences.
    assert fit_patterns({4: 100, 3: 200}, 10, 10) == [((4, 3, 3), 100)]
    assert plan_layouts({4: 100, 3: 200}, 10) == [(100, Counter({4: 1, 3: 2}))]


def test_repacks_sequences_underfilled_by_rounding():
    rng = random.Random(2)
    lengths = [min(4096, 1 + int(rng.lognormvariate(6.4, 0.9))) for _ in range(10_000)]
    assert (
        sum(layout.repeats for layout in plan_layouts(Counter(lengths), 4096))
        <= 1.001 * sum(lengths) / 4096
    )


def test_small_inputs_pack_within_one_sequence_of_optimum():
    rng = random.Random(1)
    cases = [[rng.randint(5, 40) for _ in range(11)] for _ in range(25)]
    sequence_counts = [
        sum(layout.repeats for layout in plan_layouts(Counter(lengths), 64))
        for lengths in cases
    ]
    excess = Counter(
        n - plain.min_sequence_count(lengths, 64)
        for n, lengths in zip(sequence_counts, cases)
    )
    assert excess.keys() <= {0, 1} and excess[0] >= 20


@settings(max_examples=60, deadline=None)
@given(st.data(), st.sampled_from([1, 2, 7, 64, 300]))
def test_layouts_preserve_length_histogram(data, capacity):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**12), max_size=12)
    )
    packed_counts = Counter()
    for repeats, pieces in plan_layouts(histogram, capacity):
        assert repeats > 0 and 0 < sum(pieces.elements()) <= capacity
        packed_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert packed_counts == histogram


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(spark, name):
    rng = random.Random(5)
    fragments = [
        *"aEéÉßµªÿİΣJ̌ .,!?'\n\x1c 1😀",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(lang, 900, 0) for lang in SYLLABLES),
        "a " * 63,
        "a " * 64,
        "z" * 9000,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(2000)
    ]
    pieces = tokenize_and_split(
        with_conflicting_columns(make_documents_df(spark, texts)),
        resolve_tokenizer_path(name),
        max_length=64,
    )
    assert set(pieces.collect()) == get_library_pieces(name, dict(enumerate(texts)), 64)


def test_tokenizer_with_cross_word_normalizer_receives_full_text(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    path = str(tmp_path / "joining.json")
    tokenizer.normalizer = normalizers.Sequence(
        [tokenizer.normalizer, normalizers.Replace("ice cream", "gelato")]
    )
    tokenizer.save(path)
    pieces = tokenize_and_split(make_documents_df(spark, ["more ice cream"]), path)
    assert set(pieces.collect()) == get_library_pieces(path, {0: "more gelato"}, 4096)


def test_packs_every_row_including_duplicates(spark):
    rng = random.Random(6)
    rows = [(n, rng.randint(1, 200)) for n in range(2000)] + [(None, 37)] * 1000
    pieces = table(spark, "serial bigint, length int", rows).selectExpr(
        "*", "'mine' AS row", "'mine' AS offset"
    )
    packed = pack_pieces(pieces, 200).collect()
    assert Counter(row[:3] for row in packed) == Counter((*row, "mine") for row in rows)
    assert (
        validate_and_count_sequences(packed, 200)
        <= 1.02 * sum(length for _, length in rows) / 200
    )


def test_pieces_round_trip_through_assembled_sequences(spark):
    docs = documents(
        spark, [(n % 40, generate_text("aa", n % 40, 0), None, None) for n in range(60)]
    )
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), max_length=48
    )
    actual = Counter(
        (doc_id, piece, row.token_ids[4 * offset : 4 * (offset + length)])
        for row in assemble_sequences(pack_pieces(pieces, 48)).collect()
        for doc_id, piece, offset, length in row.pieces
    )
    assert actual == Counter(pieces.select("doc_id", "piece", "token_ids").collect())


def test_raises_on_out_of_range_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, "length int", [(0,), (5,), (11,), (None,)]), 10)


def test_sample_data_packs_within_one_percent_of_lower_bound(spark, sample_dir):
    texts = dict(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect())
    expected = get_library_pieces(PACKING_TOKENIZER, texts, 4096)
    packed = packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in packed) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        validate_and_count_sequences(packed, 4096)
        <= 1 + 1.01 * sum(row.length for row in packed) / 4096
    )

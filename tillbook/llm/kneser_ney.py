"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). A set
of n-grams is represented as a matrix with one row of code points per n-gram.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.batches import GOLDEN_GAMMA, to_code_points

# Sorted hashes and their corresponding values.
LookupTable = tuple[np.ndarray, np.ndarray]

# One entry per order, starting at 1: discounted n-gram probabilities and context back-off weights.
CharacterModel = list[tuple[LookupTable, LookupTable]]

# Clip the discount estimated from the counts of counts to this range, because small samples yield 0 or 1.
_DISCOUNT_RANGE = (0.1, 0.9)
_SPACE = ord(" ")


def extract_char_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the n-gram ending at each character, and each text's length.

    Letters are lowercased and each run of other characters collapses to one space. Texts with no letters are
    treated as empty.
    """
    padding = " " * (order - 1)
    padded = [
        f"{padding}{text if any(map(str.isalpha, text)) else ''} "
        for text in texts.to_pylist()
    ]
    offsets = np.cumsum([0, *map(len, padded[:-1])])
    symbols = _normalise_code_points(to_code_points("".join(padded) + " "))
    is_target = (symbols != _SPACE) | (np.roll(symbols, 1) != _SPACE)
    keep_mask = is_target.copy()
    keep_mask[-1] = keep_mask[offsets[:, None] + np.arange(order - 1)] = True

    windows = sliding_window_view(symbols[keep_mask], order)
    positions = np.flatnonzero(is_target[keep_mask][order - 1 :])
    encoded = pa.array(_hash_ngrams(windows)[positions]).dictionary_encode()
    ngram_indices = encoded.indices.to_numpy().astype(np.intp)
    unique_positions = np.empty(len(encoded.dictionary), np.intp)
    unique_positions[ngram_indices] = positions
    return (
        windows[unique_positions],
        ngram_indices,
        np.add.reduceat(is_target, offsets, dtype=np.int64),
    )


def estimate(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Fit a model from distinct ``ngrams`` and their positive ``counts``."""
    levels = []
    while ngrams.shape[1]:
        n_singletons = (counts == 1).sum()
        n_doubletons = (counts == 2).sum()
        discount = np.clip(
            n_singletons / max(1, n_singletons + 2 * n_doubletons), *_DISCOUNT_RANGE
        )
        contexts, context_indices, n_successors = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_indices, counts)
        hashes = _hash_ngrams(ngrams)
        sort_order = hashes.argsort()
        probabilities = ((counts - discount) / context_totals[context_indices]).astype(
            np.float32
        )
        backoff_weights = (discount * n_successors / context_totals).astype(np.float32)
        levels.append(
            (
                (hashes[sort_order], probabilities[sort_order]),
                (contexts, backoff_weights),
            )
        )
        # Lower orders use continuation counts: the number of distinct characters that precede each n-gram.
        _, first_indices, counts = np.unique(
            _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices, 1:]
    return levels[::-1]


def compute_surprisals(
    models: Iterable[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """For each model, yield the surprisal in bits of the last character of each n-gram."""
    suffixes = [ngrams[:, -length:] for length in range(1, ngrams.shape[1] + 1)]
    lookup_keys = [
        [
            np.unique(_hash_ngrams(part), return_inverse=True)
            for part in (suffix, suffix[:, :-1])
        ]
        for suffix in suffixes
    ]
    for model in models:
        interpolated = np.full(len(ngrams), 1 / (sys.maxunicode + 1))
        for (probabilities, backoff_weights), (ngram_keys, context_keys) in zip(
            model, lookup_keys
        ):
            interpolated = (
                _look_up(probabilities, *ngram_keys, missing=0)
                + _look_up(backoff_weights, *context_keys, missing=1) * interpolated
            )
        yield -np.log2(interpolated)


def _look_up(
    table: LookupTable,
    unique_hashes: np.ndarray,
    inverse_indices: np.ndarray,
    missing: float,
) -> np.ndarray:
    hashes, values = table
    positions = np.minimum(hashes.searchsorted(unique_hashes), len(hashes) - 1)
    return np.where(hashes[positions] == unique_hashes, values[positions], missing)[
        inverse_indices
    ]


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes


def _normalise_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters, keep combining marks, and replace everything else with spaces."""
    alphabet = np.flatnonzero(np.bincount(code_points))
    table = np.zeros(alphabet[-1] + 1, np.uint32)
    table[alphabet] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
        for c in map(chr, alphabet)
    ]
    return table.take(code_points)

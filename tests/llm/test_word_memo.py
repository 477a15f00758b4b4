"""Tests that the word cache matches uncached encoding and stays within its size limit."""

from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm import word_memo
from tillbook.llm.word_memo import WordCache


def reversed_bytes(word: str) -> bytes:
    return word.encode()[::-1]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("abé😀", max_size=4))),
    st.integers(40, 2000),
    st.sampled_from([hash, len]),
)
def test_eviction_and_hash_collisions_do_not_change_results(
    batches, max_bytes, hash_fn
):
    cache = WordCache(reversed_bytes, max_bytes)
    with patch.object(word_memo, "hash", hash_fn):
        for words in batches:
            assert cache.of_each(pa.array(words, pa.string())).to_pylist() == list(
                map(reversed_bytes, words)
            )
            assert cache.n_bytes <= max_bytes


def test_long_words_do_not_evict_early_entries():
    cache_misses = []
    common_words = [f"w{n}" for n in range(100)]

    def record_and_encode(word: str) -> bytes:
        cache_misses.append(word)
        return reversed_bytes(word)

    cache = WordCache(record_and_encode, 1 << 20)
    for batch in range(20):
        cache.of_each(
            pa.array(
                [
                    *common_words,
                    *common_words,
                    *(f"{batch}-{n}{'語' * 2000}" for n in range(50)),
                ]
            )
        )
        assert cache.n_bytes <= 1 << 20
    assert len(cache_misses) == len(set(cache_misses)) == 1100

"""A memory-bounded cache of word encodings."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Holds about 400,000 words of prose. A dict of Python objects would need several times the memory.
MAX_CACHE_BYTES = 16 << 20


class WordCache:
    """A cache of ``encode`` results, stored in flat arrays with a sorted hash index.

    When it exceeds ``max_bytes``, the newest entries are evicted, since common words tend to appear early.
    Lookups always compare the full word, so neither eviction nor hash collisions can change a result.
    """

    def __init__(
        self, encode: Callable[[str], bytes], max_bytes: int = MAX_CACHE_BYTES
    ):
        self.encode, self.max_bytes = encode, max_bytes
        # Row 0 is a null sentinel with the maximum hash, so a binary search always returns a valid index.
        self.words = pa.nulls(1, pa.string())
        self.encoded = pa.nulls(1, pa.binary())
        self.hashes = np.array([np.iinfo(np.int64).max])
        self.rows = np.zeros(1, np.int32)

    @property
    def n_bytes(self) -> int:
        """The total size of the cache arrays in bytes."""
        return sum(
            array.nbytes for array in (self.words, self.encoded, self.hashes, self.rows)
        )

    def of_each(self, words: pa.Array) -> pa.Array:
        """Return the encoding of each word, computing and caching any misses. ``words`` must not contain nulls."""
        dict_array = words.dictionary_encode()
        unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, unique_words), np.int64, len(unique_words))
        row_indices = self.rows[self.hashes.searchsorted(hashes)]
        is_miss = (
            pc.not_equal(self.words.take(row_indices), dict_array.dictionary)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        new_encodings = pa.array(
            list(map(self.encode, unique_words[is_miss])), pa.binary()
        )
        encoded = pc.replace_with_mask(
            self.encoded.take(row_indices), is_miss, new_encodings
        )
        self._remember(
            dict_array.dictionary.filter(is_miss), new_encodings, hashes[is_miss]
        )
        return encoded.take(dict_array.indices)

    def _remember(self, words: pa.Array, encoded: pa.Array, hashes: np.ndarray) -> None:
        sort_indices = hashes.argsort()
        insert_positions = self.hashes.searchsorted(hashes[sort_indices])
        self.hashes = np.insert(self.hashes, insert_positions, hashes[sort_indices])
        self.rows = np.insert(
            self.rows, insert_positions, len(self.words) + sort_indices
        )
        self.words = pa.concat_arrays([self.words, words])
        self.encoded = pa.concat_arrays([self.encoded, encoded])
        while self.n_bytes > self.max_bytes and (
            n_retained := len(self.words) * 9 // 10
        ):
            is_retained = self.rows < n_retained
            self.hashes, self.rows = self.hashes[is_retained], self.rows[is_retained]
            self.words, self.encoded = (
                self.words[:n_retained],
                self.encoded[:n_retained],
            )

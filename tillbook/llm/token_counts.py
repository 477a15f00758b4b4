"""Count tokens for a SentencePiece byte-pair encoding (BPE) model, vectorized over all words in a batch.

No piece spans a word and the spaces after it, so a text splits into pre-tokens that merge
independently. The distinct pre-tokens of a batch are concatenated into one ragged array. Each pass
merges the lowest-rank pair of every pre-token at once and drops those with no mergeable pair. The
token count is the number of remaining symbols.
"""

import heapq
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from tillbook.llm.batches import to_code_points, map_texts

# A pre-token of n symbols may need n passes, so those longer than this use an equivalent heap-based merge.
MAX_VECTORIZED_SYMBOLS = 256

# Sentinel that never merges. It terminates each pre-token and represents out-of-vocabulary characters.
_UNMERGEABLE_SYMBOL = 0
_SPACE_MARK = "▁"
_UTF8_LIMITS = (0x80, 0x800, 0x10000)


def with_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of SentencePiece tokens in each row's full ``text``, without a shuffle.

    BOS and EOS tokens are not counted, and control token names are treated as ordinary text. A null or
    empty text has 0 tokens. Every row is counted independently, including duplicates and rows with nulls
    in other columns. Empty input produces empty output.
    """
    lookup_tables = docs.sparkSession.sparkContext.broadcast(_load_model(model_path))
    return docs.withColumn(
        "n_tokens",
        map_texts(
            lambda texts: _BpeMerger(**lookup_tables.value).count(texts),
            "text",
            "bigint",
        ),
    )


def _load_model(path: str) -> dict:
    """Build the lookup tables for a model file. Their size is bounded by the model's vocabulary."""
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
    normal_pieces = (entry for entry in model.pieces if entry.type == entry.NORMAL)
    scores = {
        entry.piece.replace(_SPACE_MARK, " "): entry.score for entry in normal_pieces
    }
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if not (trainer.model_type == trainer.BPE and trainer.byte_fallback):
        raise ValueError(f"{path} is not a byte-pair model with byte fallback.")
    if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
        raise ValueError(
            f"{path} rewrites text before it merges, which is not supported."
        )
    if any(entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces):
        raise ValueError(
            f"{path} has user-defined or unused pieces, which are not supported."
        )
    if any(" " in piece.lstrip(" ") for piece in scores) or not scores.keys() >= set(
        "".join(scores)
    ):
        raise ValueError(
            f"{path} has pieces that span words or hold characters that are not pieces."
        )

    symbols = {
        piece: symbol for symbol, piece in enumerate(scores, _UNMERGEABLE_SYMBOL + 1)
    }
    alphabet = {
        ord(piece): symbol for piece, symbol in symbols.items() if len(piece) == 1
    }
    by_character = np.full(max(alphabet) + 2, _UNMERGEABLE_SYMBOL)
    by_character[list(alphabet)] = list(alphabet.values())
    merges = sorted(
        (symbols[piece[:split]] << 32 | symbols[piece[split:]], symbol)
        for piece, symbol in symbols.items()
        for split in range(1, len(piece))
        if piece[:split] in symbols and piece[split:] in symbols
    )
    return {
        "prefix": " " if normalizer.add_dummy_prefix else "",
        "by_character": by_character,
        "pairs": np.array([pair for pair, _ in merges]),
        "merged": np.array([symbol for _, symbol in merges]),
        "ranks": np.unique(
            [np.inf, *(-score for score in scores.values())], return_inverse=True
        )[1],
    }


class _BpeMerger:
    """Applies BPE merges, lowest rank first, replacing each of the sorted ``pairs`` with its symbol in ``merged``."""

    def __init__(
        self,
        prefix: str,
        by_character: np.ndarray,
        pairs: np.ndarray,
        merged: np.ndarray,
        ranks: np.ndarray,
    ):
        self.prefix = prefix
        self.by_character = by_character
        self.pairs = pairs
        self.merged = merged
        self.ranks = ranks

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pre_tokens, offsets = self._pre_tokens(texts)
        distinct = pre_tokens.dictionary_encode()
        counts = self._count_each(distinct.dictionary)[distinct.indices.to_numpy()]
        return pa.array(np.diff(np.append(0, np.cumsum(counts))[offsets]))

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading spaces, and the offsets of the texts in that array."""
        encoded = [
            (text and self.prefix + text.replace(_SPACE_MARK, " ")).encode()
            for text in texts.to_pylist()
        ]
        joined = b"".join(encoded)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        is_space = np.frombuffer(joined, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
        )
        return pre_tokens, np.searchsorted(offsets, text_offsets)

    def _count_each(self, pre_tokens: pa.Array) -> np.ndarray:
        lengths = pc.utf8_length(pre_tokens).to_numpy() + 1
        ends = np.cumsum(lengths)
        code_points = to_code_points(
            " ".join([*pre_tokens.to_numpy(zero_copy_only=False), ""])
        )
        symbols = self.by_character.take(code_points, mode="clip")
        symbols[ends - 1] = _UNMERGEABLE_SYMBOL

        is_short = lengths <= MAX_VECTORIZED_SYMBOLS
        counts = np.zeros(len(lengths), np.int64)
        counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for i in np.flatnonzero(~is_short):
            counts[i] = self._merge_alone(
                symbols[ends[i] - lengths[i] : ends[i]].tolist()
            )
        # Byte fallback: an out-of-vocabulary character remains one symbol, but encodes to one token per UTF-8 byte.
        unknown = np.flatnonzero(
            (symbols == _UNMERGEABLE_SYMBOL) & (code_points >= _UTF8_LIMITS[0])
        )
        np.add.at(
            counts,
            ends.searchsorted(unknown, "right"),
            np.searchsorted(_UTF8_LIMITS, code_points[unknown], "right"),
        )
        return counts

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge all sequences concatenated in ``symbols`` at once and return the final symbol count of each."""
        counts = lengths - 1
        active = np.arange(len(lengths))
        pair_symbols = self._join(symbols, np.roll(symbols, -1))
        while len(active):
            # Pack the position into the low bits so that the minimum is the leftmost pair of the lowest rank.
            rank_keys = self.ranks[pair_symbols] << 32 | np.arange(len(symbols))
            best_positions = (
                np.minimum.reduceat(rank_keys, np.cumsum(lengths) - lengths)
                & 0xFFFFFFFF
            )
            can_merge = pair_symbols[best_positions] != _UNMERGEABLE_SYMBOL
            positions = best_positions[can_merge]
            symbols[positions] = pair_symbols[positions]
            pair_symbols[positions] = self._join(
                symbols[positions], symbols[positions + 2]
            )
            pair_symbols[positions - 1] = self._join(
                symbols[positions - 1], symbols[positions]
            )
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            pair_symbols = pair_symbols[keep_mask]
            lengths = lengths[can_merge] - 1
            active = active[can_merge]
            counts[active] -= 1
        return counts

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        positions = np.minimum(self.pairs.searchsorted(pair_keys), len(self.pairs) - 1)
        return np.where(
            self.pairs[positions] == pair_keys,
            self.merged[positions],
            _UNMERGEABLE_SYMBOL,
        )

    def _merge_alone(self, symbols: list[int]) -> int:
        """Merge one long sequence using a linked list and a heap of pairs, and return its final symbol count."""
        n_symbols = len(symbols) - 1
        prev_pos = list(range(-1, n_symbols))
        next_pos = [*range(1, n_symbols + 1), 0]
        heap = []

        def get_pair(position: int) -> int:
            return symbols[position] << 32 | symbols[next_pos[position]]

        def push_pair(position: int) -> None:
            if (pair := get_pair(position)) in self._by_pair:
                heapq.heappush(heap, (self._by_pair[pair][0], position, pair))

        for pos in range(n_symbols):
            push_pair(pos)
        while heap:
            _, pos, queued_pair = heapq.heappop(heap)
            if queued_pair == get_pair(pos):
                symbols[pos], symbols[next_pos[pos]] = (
                    self._by_pair[queued_pair][1],
                    _UNMERGEABLE_SYMBOL,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                n_symbols -= 1
                push_pair(prev_pos[pos])
                push_pair(pos)
        return n_symbols

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(
                self.pairs.tolist(),
                zip(self.ranks[self.merged].tolist(), self.merged.tolist()),
            )
        )

"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import json
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillbook.llm.batches import map_batches, iter_text_slices, sanitise_text
from tillbook.llm.word_memo import WordCache

_ID_BYTES = 4
_PIECES_SCHEMA = pa.schema(
    {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"

# Word-by-word encoding requires exactly this preprocessing: apply NFC normalization, lowercase, drop
# whitespace, and split into runs of letters, single digits and runs of other characters.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _PRE_TOKEN_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 4096,
    end_id: int = 1,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each row's full ``text`` with a Tokenizers file, append ``end_id``, and split every ``max_length`` ids.

    Returns the columns in ``keep``, ``piece`` (zero-based index), ``start`` (token offset), ``length`` and
    ``token_ids`` (little-endian unsigned 32-bit integers), without a shuffle. A null or empty text yields one
    piece containing only ``end_id``. Every row is treated as a document, including duplicates and rows with a
    null id. Other columns are ignored, and an empty input returns no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    texts = docs.select(*keep, sanitise_text("text").alias("text"))
    schema = f"{texts.drop('text').schema.toDDL()}, piece int, start bigint, length bigint, token_ids binary"
    return map_batches(
        texts, partial(_tokenize_batches, shared, max_length, end_id), schema
    )


def tokenize_and_split_copies(
    docs: DataFrame, tokenizer_path: str, max_length: int = 4096, end_id: int = 1
) -> DataFrame:
    """Like ``tokenize_and_split``, but encode duplicate (``doc_id``, ``text``) rows once and number them by ``copy``."""
    doc_counts = docs.groupBy("doc_id", "text").count()
    pieces = tokenize_and_split(
        doc_counts, tokenizer_path, max_length, end_id, keep=("doc_id", "count")
    )
    return pieces.selectExpr(
        "* EXCEPT (count)", "explode(sequence(0, int(count) - 1)) AS copy"
    )


def _tokenize_batches(
    shared: Broadcast, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # A worker retains a broadcast value while its tasks use it, so cache the encoder there to reuse it across tasks.
    if "encode" not in shared.value:
        shared.value["encode"] = _build_encoder(shared.value["definition"])
    encode = shared.value["encode"]
    packed_end_id = _pack_ids([end_id])
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            pieces = []
            for row_index, ids in enumerate(
                encode(batch["text"][row_slice]), row_slice.start
            ):
                ids += packed_end_id
                for piece_index, start in enumerate(
                    range(0, len(ids) // _ID_BYTES, max_length)
                ):
                    piece = ids[start * _ID_BYTES : (start + max_length) * _ID_BYTES]
                    pieces.append(
                        (row_index, piece_index, start, len(piece) // _ID_BYTES, piece)
                    )
            row_indices, *piece_columns = zip(*pieces)
            output_batch = batch.drop_columns("text").take(list(row_indices))
            for field, column in zip(_PIECES_SCHEMA, piece_columns):
                output_batch = output_batch.append_column(
                    field, pa.array(column, field.type)
                )
            yield output_batch


def _build_encoder(tokenizer_json: str) -> Callable[[pa.Array], list[bytes]]:
    """Build a function that encodes texts as packed token ids."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.Array) -> list[bytes]:
        return [_encode_full_text(tokenizer, text) for text in texts.to_pylist()]

    # Word-by-word encoding is unsafe if an added token looks like a plain word or contains whitespace.
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(
        not token.strip(_LETTERS + _PUNCTUATION) or token.split() != [token]
        for token in added_tokens
    ):
        return encode_full_texts
    config = json.loads(tokenizer_json)
    is_wordwise = all(
        config.get(step) == expected
        for step, expected in _WORDWISE_TOKENIZER_CONFIG.items()
    )
    return (
        _build_word_encoder(tokenizer)
        if is_wordwise and not config["model"].get("dropout")
        else encode_full_texts
    )


def _encode_full_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], list[bytes]]:
    """Build an encoder that tokenizes each distinct word once, for tokenizers that ignore case and drop whitespace.

    The stem of a plain word (its letters) is a single pre-token, so it is passed directly to the tokenizer's
    model. Trailing punctuation and all other words go through the full tokenizer pipeline.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    tokenize = tokenizer.model.tokenize
    byte_level_map = (
        {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in _LETTERS
        }
        if pre_tokenizer
        else {}
    )

    def encode_stem(stem: str) -> bytes:
        return _pack_ids(
            [
                token.id
                for token in tokenize(
                    stem if stem.isascii() else stem.translate(byte_level_map)
                )
            ]
        )

    stem_cache = WordCache(encode_stem)
    remainder_cache = WordCache(partial(_encode_full_text, tokenizer))

    def encode(texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        is_plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words.dictionary, _PUNCTUATION)), ""
        )
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(words.dictionary, _LETTERS), words.dictionary
        )
        ids = pc.binary_join_element_wise(
            stem_cache.of_each(stems), remainder_cache.of_each(remainders), b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    return encode


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)

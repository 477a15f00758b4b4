"""Tests that token counts match the SentencePiece library."""

import random

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tillbook.llm.queries import COUNTING_TOKENIZER, token_counts
from tillbook.llm.tables import resolve_tokenizer_path
from tillbook.llm.token_counts import with_token_counts


def test_token_counts_match_sentencepiece(spark):
    rng = random.Random(1)
    fragments = [
        *"abet ▁\n\r.=-0é中😀𝔘ࠀ\x7f\x80",
        "  ",
        "the",
        "ing",
        "<s>",
        "<unk>",
        "<0x41>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(lang, 200, 0) for lang in SYLLABLES),
        *("".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)),
        *(
            fragment * repeats + "z"
            for fragment in (" ", "a", "ab", "=", "😀")
            for repeats in (*range(40), 254, 255, 256, 20_000)
        ),
        "".join(rng.choices("acgt", k=50_000)),
        generate_text("bb", 5000, 1) * 60,
    ]
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    actual = collect_by_doc_id(
        token_counts(spark, {"documents": make_documents_df(spark, texts)})
    )
    for doc_id, text in enumerate(text or "" for text in texts):
        n_tokens = len(tokenizer.encode(text))
        assert actual[doc_id][1:] == (
            len(text.encode()),
            n_tokens,
            n_tokens > 4096,
        ), text[:80]


def test_preserves_duplicate_rows_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "the cat", None, None)] * 2)
    )
    result_df = with_token_counts(docs_df, resolve_tokenizer_path(COUNTING_TOKENIZER))
    assert result_df.columns == docs_df.columns
    assert [(row.n_tokens, row.row) for row in result_df.collect()] == [(2, "mine")] * 2


def test_rejects_non_bpe_model(spark, tmp_path):
    (tmp_path / "other.model").write_bytes(
        sentencepiece_model_pb2.ModelProto().SerializeToString()
    )
    with pytest.raises(ValueError, match="not a byte-pair model"):
        with_token_counts(
            make_documents_df(spark, ["a"]), str(tmp_path / "other.model")
        )

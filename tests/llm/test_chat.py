"""Formatted conversations read back exactly. All turns here are made up for the tests."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tillbook.functions.sql import to_aliased_columns
from tillbook.llm.chat import (
    END,
    LINE_FEED_TOKEN,
    SEPARATOR_TOKEN,
    START_TOKEN,
    format_conversations,
    extract_loss_mask_texts,
    parse_turns,
    compute_round_trip_digests,
)
from tillbook.llm.tables import CONVERSATIONS


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_format_turns(turns: list[tuple[str, str]]) -> str:
    escaped = ([re.sub(r"<(?=[|\\])", r"<\\", part) for part in turn] for turn in turns)
    return "".join(
        START_TOKEN
        + role.replace("\n", LINE_FEED_TOKEN)
        + "\n"
        + SEPARATOR_TOKEN.join(text for _, text in role_turns)
        + END
        for role, role_turns in groupby(escaped, lambda turn: turn[0])
    )


def test_formats_example_conversation(spark):
    turns = [
        (7, 3, "assistant", "b<|"),
        (7, 1, "user", "hé😀"),
        (7, 2, "assistant", "a"),
    ]
    (row,) = format_conversations(table(spark, CONVERSATIONS.schema, turns)).collect()
    assert (
        row.text
        == "<|im_start|>user\nhé😀<|im_end|>\n<|im_start|>assistant\na<|im_sep|>b<\\|<|im_end|>\n"
    )
    assert (row.conv_id, row.part, row.n_turns, row.n_messages) == (7, 0, 3, 2)
    assert [row.text[start:end] for start, end in row.loss_spans] == ["a", "b<\\|"]


@pytest.mark.parametrize("max_turns", [512, 16, 1])
def test_turns_and_loss_mask_texts_round_trip(spark, max_turns):
    rng = random.Random(2)
    fragments = [
        START_TOKEN,
        SEPARATOR_TOKEN,
        END,
        LINE_FEED_TOKEN,
        *"<|\\>\n😀a",
        "<\\|",
        "assistant\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(200)),
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "",
        "two\nlines<|",
        LINE_FEED_TOKEN,
        "<\n",
    ]
    turns = [
        (
            rng.choice([None, *[0] * 20, *range(40)]),
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            text,
        )
        for text in texts * 2
    ]
    turns += [*turns[:20], (99, 0, "assistant", "long <| " * 100_000)]
    parts_df = format_conversations(
        with_conflicting_columns(table(spark, CONVERSATIONS.schema, turns)),
        max_turns=max_turns,
    )
    parsed_columns = to_aliased_columns(
        turns=parse_turns("text", "open_role"),
        loss=extract_loss_mask_texts("text", "loss_bytes"),
    )
    rows = parts_df.select("*", *parsed_columns).collect()
    digests = {
        row.conv_id: row[1:] for row in compute_round_trip_digests(parts_df).collect()
    }

    assert all(0 < row.n_turns == len(row.turns) <= max_turns for row in rows)
    assert all(row.text.count(START_TOKEN) == row.n_messages for row in rows)
    for row in rows:
        byte_span_texts = [
            row.text.encode()[start:end].decode() for start, end in row.loss_bytes
        ]
        assert [row.text[start:end] for start, end in row.loss_spans] == byte_span_texts
    for conv_id in {turn[0] for turn in turns}:
        expected_turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for c, n, role, text in turns
            if c == conv_id
        )
        actual_parts = sorted(
            (row for row in rows if row.conv_id == conv_id), key=lambda row: row.part
        )
        assert [row.part for row in actual_parts] == list(
            range(-(-len(expected_turns) // max_turns))
        )
        assert [turn for row in actual_parts for turn in row.turns] == [
            turn[2:] for turn in expected_turns
        ]
        assert [text for row in actual_parts for text in row.loss] == [
            turn[3] for turn in expected_turns if turn[2] == "assistant"
        ]
        expected_text = reference_format_turns([turn[2:] for turn in expected_turns])
        assert "".join(row.text for row in actual_parts) == expected_text
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in expected_turns)
        loss_text = "".join(
            text for *_, role, text in expected_turns if role == "assistant"
        )
        assert digests[conv_id] == (
            len(expected_turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(expected_text),
        )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, CONVERSATIONS.schema, [])).collect() == []

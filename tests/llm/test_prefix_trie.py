"""The peeled trie equals one built from the root down. All turns here are made up for the tests."""

import random

import pytest

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tillbook.llm import turns as numbering
from tillbook.llm.prefix_trie import build_prefix_trie, with_last_turn
from tillbook.llm.tables import CONVERSATIONS


def make_shuffled_turn_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return random.Random(0).sample(rows, len(rows))


def generate_branching_conversations(
    n_conversations: int, max_turns: int
) -> dict[int, list[tuple]]:
    """Generate conversations that each extend a prefix of an earlier one with zero or more turns."""
    rng = random.Random(12)
    conversations = {0: [("user", "hi")]}
    for conv_id in rng.sample(range(-(10**4), 10**6), n_conversations):
        prefix = rng.choice(list(conversations.values()))[: rng.randint(1, max_turns)]
        new_turns = [
            (rng.choice(["user", "bot"]), rng.choice(["a", "é😀", ""]))
            for _ in range(rng.choice([0, 1, 2, 5]))
        ]
        conversations[conv_id] = prefix + new_turns
    return conversations


def test_trie_with_last_turn_matches_hand_computed_nodes(spark):
    conversations = {
        7: [("u", "hé"), ("a", "x")],
        10: [("u", "hé")],
        9: [("u", "hé")],
        8: [("u", "hé"), ("u", "x")],
    }
    turns = table(spark, CONVERSATIONS.schema, make_shuffled_turn_rows(conversations))
    nodes = sorted(
        with_last_turn(build_prefix_trie(turns), turns).drop("ends_sha256").collect()
    )
    assert nodes == [
        (7, 0, None, 4, 1, 2, 9, None, None),
        (7, 1, 7, 4, 2, 2, 9, "u", "hé"),
        (7, 2, 7, 1, 0, 1, 0, "a", "x"),
        (8, 2, 7, 1, 0, 1, 0, "u", "x"),
    ]


@pytest.mark.parametrize("band_turns", [4096, 5])
def test_branching_trie_with_many_duplicate_conversations(spark, band_turns):
    conversations = generate_branching_conversations(2500, 11)
    conversations |= dict.fromkeys(
        range(2**62, 2**62 + 1500), [("user", "hi"), ("bot", "a")]
    )
    actual = build_prefix_trie(
        table(spark, CONVERSATIONS.schema, make_shuffled_turn_rows(conversations)),
        band_turns=band_turns,
    )
    assert sorted(actual.collect()) == plain.build_trie_nodes(conversations)


def test_conversations_with_long_shared_prefixes(spark, monkeypatch):
    monkeypatch.setattr(numbering, "MAX_WINDOW_TURNS", 100)
    long_conv = [("user", str(i % 7)) for i in range(2500)]
    conversations = generate_branching_conversations(50, 4) | {
        5: long_conv,
        4: long_conv[:2000],
        3: [*long_conv[:1500], ("bot", "x")],
        6: long_conv,
    }
    actual = build_prefix_trie(
        table(spark, CONVERSATIONS.schema, make_shuffled_turn_rows(conversations)),
        band_turns=1000,
    )
    assert sorted(actual.collect()) == plain.build_trie_nodes(conversations)


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, -1, 0, 1]),
            rng.choice([None, "", "x"]),
            rng.choice(texts),
        )
        for _ in range(150)
    ]
    rows += [
        *rows[:20],
        (100, 0, "ab", "c"),
        (101, 0, "a", "bc"),
        (102, 0, "x", ""),
        (103, 0, "", "x"),
    ]
    conv_ids = table(spark, "conv_id bigint", [(-5,), (None,), (100,), (777,), (777,)])
    actual = build_prefix_trie(
        with_conflicting_columns(table(spark, CONVERSATIONS.schema, rows)),
        with_conflicting_columns(conv_ids),
    )
    assert sorted(actual.collect()) == plain.build_trie_nodes(
        plain.conversations(rows) | {-5: [], 777: []}
    )


def test_empty_turns_produce_root_only_if_conversations_exist(spark):
    empty_turns = table(spark, CONVERSATIONS.schema, [])
    assert build_prefix_trie(empty_turns).collect() == []
    assert build_prefix_trie(
        empty_turns, spark.range(2).toDF("conv_id")
    ).collect() == plain.build_trie_nodes({0: [], 1: []})

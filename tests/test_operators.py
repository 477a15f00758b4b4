"""The generic operators match their single-task reference implementations while keeping task sizes bounded."""

from itertools import accumulate, pairwise
from random import Random

import pytest

from tests.comparing import assert_same_rows
from tillbook.operators import ordering
from tillbook.operators.automaton import run_state_machine
from tillbook.operators.components import connected_components
from tillbook.operators.ordering import (
    AFTER,
    BEFORE,
    THROUGH,
    order_by_range,
    order_by_sequence,
)
from tillbook.operators.spreading import explode_range, with_group_totals

SCHEMA = "key bigint, position bigint, value bigint"

# Position ranges that fit in one block, span several blocks, and put each row in its own block.
POSITIONS = {
    "short": range(1000),
    "long": range(-8000, 8000),
    "whole range": range(-(2**63), 2**63, 2**45 + 1),
}


def generate_keyed_sequences(positions: range) -> list[tuple]:
    rng = Random(3)
    return sorted(
        (key, position, rng.choice([None, None, None, rng.randrange(-9, 10)]))
        for key, n_rows in enumerate([300, 40, 2, 1])
        for position in rng.sample(positions, n_rows)
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    results = []
    for key, position, value in rows:
        non_null = [
            (pos, val)
            for other_key, pos, val in rows
            if other_key == key and val is not None
        ]
        before = [val for pos, val in non_null if pos < position]
        after = [val for pos, val in non_null if pos > position]
        nearest = (before[-1] if before else None, after[0] if after else None)
        extremes = (max(before, default=None), min(after, default=None))
        results.append(
            (
                key,
                position,
                value,
                *nearest,
                sum(before) + (value or 0),
                len(after),
                *extremes,
            )
        )
    return results


MEASURES = {
    "previous": BEFORE.nearest("value"),
    "following": AFTER.nearest("value"),
    "total": THROUGH.sum("value"),
    "n_left": AFTER.count("value IS NOT NULL"),
    "highest": BEFORE.max("value"),
    "lowest": AFTER.min("value"),
}


@pytest.mark.parametrize(
    ("extent", "n_levels"), [("short", 0), ("long", 1), ("whole range", 1)]
)
def test_running_aggregates_by_sequence(splitting, extent, n_levels):
    rows = generate_keyed_sequences(POSITIONS[extent])
    df = splitting.createDataFrame(rows + rows[::3], SCHEMA)
    order = order_by_sequence(df, "key", "position")
    assert len(order.levels) == n_levels
    assert_same_rows(
        order.running(order.gather(df), **MEASURES).drop(*order.levels),
        brute_force(rows),
    )


def test_key_with_many_blocks_uses_multilevel_summaries(spark):
    n_rows = 2**ordering.LEVEL_BITS + 5
    df = spark.range(n_rows).selectExpr(
        "0L AS key", f"(id - 70000) * {2**40} AS position", "id AS value"
    )
    order = order_by_sequence(df, "key", "position")
    assert len(order.levels) == 3
    result_df = order.running(
        df, n_before=BEFORE.count(), following=AFTER.nearest("value")
    )
    assert (
        result_df.filter(
            f"n_before = value AND coalesce(following, {n_rows}) = value + 1"
        ).count()
        == n_rows
    )
    assert (
        run_state_machine(df, order, "(state + 1) % 3", 3)
        .filter("state = value % 3")
        .count()
        == n_rows
    )


def test_running_aggregates_by_range(spark):
    rows = generate_keyed_sequences(POSITIONS["whole range"])
    df, order = order_by_range(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["position"]
    )
    assert df.filter("key = 0").select(*order.levels).distinct().count() > 1
    assert_same_rows(
        order.running(df, **MEASURES).drop(*order.levels, order.position),
        brute_force(rows),
    )


def test_hot_key_with_duplicates_is_split_into_bounded_blocks(spark):
    df = spark.range(300_000).selectExpr(
        "0L AS key", "IF(id < 100000, 5, id) AS position", "1 AS value"
    )
    order = order_by_sequence(df, "key", "position")
    sizes = order.pack(df).selectExpr("max(size(_rows))", "sum(size(_rows))").first()
    assert tuple(sizes) == (2**ordering.BLOCK_BITS, 200_001)


@pytest.mark.parametrize("extent", POSITIONS)
def test_history_dependent_state_machine_matches_sequential_run(splitting, extent):
    rows = generate_keyed_sequences(POSITIONS[extent])
    df = splitting.createDataFrame(rows + rows[::3], SCHEMA)
    transition_expr = "int(pmod(state * 3 + coalesce(item.value, 1), 7))"
    result_df = run_state_machine(
        df, order_by_sequence(df, "key", "position"), transition_expr, 7
    )
    expected = []
    for key in range(4):
        group = [row for row in rows if row[0] == key]
        states = accumulate(
            group,
            lambda state, row: (state * 3 + (1 if row[2] is None else row[2])) % 7,
            initial=0,
        )
        expected += [
            (*row, *transition) for row, transition in zip(group, pairwise(states))
        ]
    assert_same_rows(
        result_df.select("key", "position", "value", "state", "next_state"), expected
    )


def test_explode_range_distributes_long_range_across_partitions(spark):
    df = spark.createDataFrame(
        [(1, 3, 5), (2, 4, 3), (3, 1, None), (4, 1, 100_000)],
        "key int, low int, high int",
    )
    exploded_df = explode_range(df, "n", "low", "high").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert_same_rows(
        exploded_df.groupBy("key").sum("n"), [(1, 12), (4, 100_000 * 100_001 // 2)]
    )
    assert (
        exploded_df.groupBy("task").count().selectExpr("max(count)").first()[0] < 35_000
    )


def test_explode_range_sorts_without_shuffling_output(spark):
    df = spark.createDataFrame([(2, 2), (1, 9000), (0, 1)], "key int, high int")
    rows = (
        explode_range(df, "n", "1", "high", sort_by=["key"])
        .select("key", "n")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (0, 1),
        *((1, n) for n in range(1, 9001)),
        (2, 1),
        (2, 2),
    ]


def test_group_totals_match_window_aggregates(spark):
    df = spark.range(500).selectExpr("least(id, 20) AS key", "id")
    salted_df = with_group_totals(
        df, ["key"], "id", size=("sum", "1"), lowest=("min", "id")
    )
    windowed_df = df.selectExpr(
        "*", "count(*) OVER (PARTITION BY key)", "min(id) OVER (PARTITION BY key)"
    )
    assert_same_rows(salted_df, windowed_df)


def test_results_match_when_keys_exceed_inline_and_broadcast_limits(
    splitting, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_NAMED_KEYS", 1)
    monkeypatch.setattr(ordering, "MAX_BROADCAST_KEYS", 1)
    rows = generate_keyed_sequences(POSITIONS["long"])
    df = splitting.createDataFrame(rows, SCHEMA)
    order = order_by_sequence(df, "key", "position")
    assert order.levels and not order.large_keys
    assert_same_rows(
        order.running(df, **MEASURES).drop(*order.levels), brute_force(rows)
    )
    assert_same_rows(
        order.only_keys(df, splitting.range(2).toDF("key")),
        [row for row in rows if row[0] < 2],
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = Random(5).sample(range(100, 400), 300)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)]
    edges += [(99, leaf) for leaf in range(10, 60)] + [(2, -1)] * 2
    expected = (
        [(node, 100) for node in range(101, 400)]
        + [(node, 10) for node in [*range(11, 60), 99]]
        + [(2, -1)]
    )
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "node bigint, root bigint")),
        expected,
    )

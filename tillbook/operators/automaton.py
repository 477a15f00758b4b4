"""Run a finite state machine over sequences of any length, inside the JVM.

Blocks are processed in parallel: each one computes its exit state for every possible entry
state. These transition tables form a shorter sequence, which is evaluated recursively to find
each block's actual entry state.
"""

from pyspark.sql import DataFrame

from tillbook.operators.ordering import Ordering

# Appending to an array copies it, so a block's states are accumulated in chunks of this size.
_RUN = 128

# Entry states that converge within this many items share a single pass over the rest of the block.
_HEAD = 32


def run_state_machine(
    df: DataFrame, order: Ordering, transition_expr: str, n_states: int
) -> DataFrame:
    """Return each distinct row with the ``state`` before it and the ``next_state`` after it.

    States are numbered from 0, the initial state for every key. ``transition_expr`` is the SQL expression
    for the next state, in terms of ``state`` and the struct ``item``, which holds the row's columns.
    """
    blocks = order.pack(df).selectExpr(*order.block, "sort_array(_rows) AS items")
    entry_expr = "0"
    if order.levels:
        exit_states = _with_exit_states(
            order.only_large(blocks), transition_expr, n_states
        ).selectExpr(*order.block, "exits")
        entry_states = run_state_machine(
            exit_states, order.of_blocks, "item.exits[state]", n_states
        )
        blocks = order.join_blocks(
            blocks, entry_states.selectExpr(*order.block, "state AS _entry")
        )
        entry_expr = "coalesce(_entry, 0)"
    return (
        blocks.selectExpr(
            *order.block,
            "items",
            f"{_state_sequence(entry_expr, transition_expr)} AS trail",
        )
        .selectExpr(*order.block, "trail", "posexplode_outer(items) AS (place, item)")
        .selectExpr(
            *order.block,
            "item.*",
            "trail[place] AS state",
            "trail[place + 1] AS next_state",
        )
    )


def _with_exit_states(
    blocks: DataFrame, transition_expr: str, n_states: int
) -> DataFrame:
    """Add ``exits``, an array of the block's exit states indexed by entry state."""

    def build_fold_expr(items: str) -> str:
        return f"aggregate({items}, entry, (state, item) -> {transition_expr})"

    head = f"slice(items, 1, {_HEAD})"
    tail = f"slice(items, {_HEAD + 1}, size(items))"
    head_states_expr = (
        f"transform(sequence(0, {n_states - 1}), entry -> {build_fold_expr(head)})"
    )
    exit_map_expr = f"map_from_entries(transform(array_distinct(midway), entry -> struct(entry, {build_fold_expr(tail)})))"
    exits_expr = _let_binding(
        "ends", exit_map_expr, "transform(midway, reached -> ends[reached])"
    )
    return blocks.selectExpr("*", f"{head_states_expr} AS midway").selectExpr(
        "*", f"{exits_expr} AS exits"
    )


def _state_sequence(entry_expr: str, transition_expr: str) -> str:
    """Build SQL for the array of states visited over a block's ``items``, starting with ``entry_expr``."""
    chunk_states_expr = f"""aggregate(slice(items, first, {_RUN}), slice(trail, -1, 1), (run, item) ->
        array_append(run, {_let_binding("state", "element_at(run, -1)", transition_expr)}))"""
    return f"""aggregate(sequence(1, size(items), {_RUN}), array({entry_expr}), (trail, first) ->
        concat(trail, slice({chunk_states_expr}, 2, {_RUN})))"""


def _let_binding(name: str, value: str, expression: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``expression``."""
    return f"transform(array({value}), {name} -> {expression})[0]"

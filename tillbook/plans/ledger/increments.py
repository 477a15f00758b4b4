"""Incremental updates to stored states and ledgers as new commands arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.sql import columns
from tillbook.operators import states
from tillbook.operators.lateness import nullify_late_balances, reject_late_commands
from tillbook.operators.ledger import (
    COMMAND_KEY,
    LEDGER_COLUMNS,
    deduplicate_and_parse_commands,
    price_commands,
    session_order,
    settle_commands,
)
from tillbook.operators.ordering import Ordering
from tillbook.operators.states import SAVED_COLUMNS, STATE_COLUMNS
from tillbook.sources.outputs import ChangeSet, OutputFolder
from tillbook.sources.tables import COMMANDS, OPENING_STATE, Source
from tillbook.sources.workspace import checkpoint, stage_partitioned

_VALUE_COLUMNS = LEDGER_COLUMNS[len(COMMAND_KEY) :]

# Classifies how a command's row differs between the full replay and the live ledger.
_CHANGE_TYPE = f"""CASE
    WHEN live.status != status OR NOT (live.reason <=> reason) THEN 'outcome'
    WHEN NOT (live <=> struct({", ".join(_VALUE_COLUMNS)})) THEN 'figures'
    ELSE 'nothing'
END"""


def audit_state(spark: SparkSession, source: Source) -> DataFrame:
    """List invariant violations in each saved state's balance, base rate, code list and annual rate.

    Returns one row per session and violation, and none for a valid state. Foreign rates are not audited.
    """
    return states.list_violations(OPENING_STATE.read(spark, source))


def ledger_increment(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    hexadecimal: bool = False,
) -> DataFrame:
    """Incrementally apply the commands above each saved session's ``last_seq`` and report the result per session.

    Returns one row per session in either table, with its new state and its ``action``: 'inserted', 'updated',
    'unchanged', or 'quarantined' if the saved state fails the audit or has no ``last_seq``.

    The run upserts 'states', appends to 'ledger', and writes invalid states and their commands to
    'quarantined_states' and 'quarantined_commands'. A later run on the same ``out_dir`` resumes from
    the stored states. States and ledger are published atomically, so no command is applied twice.
    """
    output = OutputFolder(spark, out_dir)
    current_states = checkpoint(
        _current_states(
            OPENING_STATE.read(spark, source), output.merged("states", ["session_id"])
        )
    )
    commands = COMMANDS.read(spark, source)
    order = session_order(commands)
    with output.new_run() as run:
        ledger = run.write(
            "ledger",
            states.resume_from_states(
                commands, order, current_states, hexadecimal=hexadecimal
            ),
        )
        merged_states = checkpoint(
            _merge_states(current_states, states.closing_states(ledger))
        )
        state_changes = ChangeSet(
            _states_to_upsert(current_states, merged_states), ["session_id"]
        )
        run.write_all(
            states=state_changes, **states.quarantine(current_states, commands, order)
        )
    return merged_states.drop("annual_rate")


def late_command_restatement(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Replay all commands in order, including late arrivals, and return those whose outcome differs from the live ledger.

    The 'ledger' in ``out_dir`` is initialized from the live ledger. Rows that differ in the full replay
    are then upserted into it. The operation is idempotent: a second run writes nothing.
    """
    commands = COMMANDS.read(spark, source)
    replayed = session_order(commands).apart(commands, _replay_with_live_values)
    compared = stage_partitioned(
        replayed.withColumns(columns(change=_CHANGE_TYPE)), "change", n_values=3
    )

    output = OutputFolder(spark, out_dir)
    stored_ledger = output.merged("ledger", COMMAND_KEY)
    if stored_ledger is None:
        with output.new_run("live") as run:
            run.upsert("ledger", compared.select(*COMMAND_KEY, "live.*"), COMMAND_KEY)
        changed_rows = compared.filter("change != 'nothing'")
    else:
        joined = compared.join(
            _as_struct(stored_ledger, COMMAND_KEY, "stored"), COMMAND_KEY, "left"
        )
        changed_rows = joined.filter(
            f"NOT (stored <=> struct({', '.join(LEDGER_COLUMNS)}))"
        )
    corrections = changed_rows.selectExpr(*LEDGER_COLUMNS)
    if not corrections.isEmpty():
        with output.new_run("restatement") as run:
            run.upsert("ledger", corrections, COMMAND_KEY)

    return compared.filter("change = 'outcome'").selectExpr(
        *COMMAND_KEY,
        "live.reason <=> 'LATE_COMMAND' AS was_late",
        "live.status AS old_status",
        "live.reason AS old_reason",
        "status AS new_status",
        "reason AS new_reason",
        "balance_after AS new_balance_after",
    )


def _replay_with_live_values(commands: DataFrame, order: Ordering) -> DataFrame:
    """Return the full replay of ``commands``, with each command's live ledger values in the ``live`` struct."""
    parsed = deduplicate_and_parse_commands(commands, order, "received_at")
    live_ledger = nullify_late_balances(
        settle_commands(
            price_commands(reject_late_commands(parsed, order), order), order
        )
    )
    live_ledger = _as_struct(live_ledger, COMMAND_KEY, "live", _VALUE_COLUMNS)
    return settle_commands(price_commands(parsed, order), order).join(
        live_ledger.hint("merge"), COMMAND_KEY
    )


def _current_states(
    opening_states: DataFrame, stored_states: DataFrame | None
) -> DataFrame:
    """Return each session's audited state with flattened rates, preferring the stored state to the opening state."""
    current_states = opening_states.selectExpr("*", "false AS is_stored")
    if stored_states is not None:
        current_states = stored_states.selectExpr("*", "true AS is_stored").unionByName(
            current_states.join(stored_states, "session_id", "left_anti")
        )
    return states.audit_states(current_states)


def _merge_states(current_states: DataFrame, closing_states: DataFrame) -> DataFrame:
    """Return each session's merge ``action`` and resulting flattened state, which is null if quarantined."""
    join_keys = ["session_id"]
    joined = _as_struct(current_states, join_keys, "old").join(
        _as_struct(closing_states, join_keys, "new"), join_keys, "full"
    )
    action_expr = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN NOT old.is_sound THEN 'quarantined'
        WHEN new IS NULL THEN 'unchanged'
        ELSE 'updated'
    END"""
    state_exprs = {
        name: f"CASE WHEN new IS NOT NULL THEN new.{name} WHEN old.is_sound THEN old.{name} END"
        for name in STATE_COLUMNS
        if name not in join_keys
    }
    return joined.withColumns(columns(action=action_expr, **state_exprs)).drop(
        "old", "new"
    )


def _states_to_upsert(current_states: DataFrame, merged_states: DataFrame) -> DataFrame:
    """Return inserted and updated states, plus valid opening states that are not yet stored.

    Invalid states are excluded because storing them would shadow their corrected versions in later runs.
    """
    changed_states = states.with_rate_list(
        merged_states.filter("action IN ('inserted', 'updated')")
    )
    unstored_states = current_states.filter("is_sound AND NOT is_stored").join(
        changed_states, "session_id", "left_anti"
    )
    return changed_states.selectExpr(*SAVED_COLUMNS).union(
        unstored_states.selectExpr(*SAVED_COLUMNS)
    )


def _as_struct(
    df: DataFrame, join_keys: list[str], alias: str, fields: Sequence[str] = ("*",)
) -> DataFrame:
    """Select ``join_keys`` and pack ``fields`` into a struct named ``alias`` to avoid column name collisions in a join."""
    return df.selectExpr(*join_keys, f"struct({', '.join(fields)}) AS {alias}")

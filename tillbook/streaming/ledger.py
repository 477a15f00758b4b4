"""Streaming updates to the ledger and balances.

Regular sessions are processed from their state in RocksDB, and long sessions through block replay. The
published tables receive only each batch's changes, and are never read back for a regular session.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.commands import HAS_INSUFFICIENT_FUNDS
from tillbook.functions.sql import columns, to_aliased_columns
from tillbook.operators import states
from tillbook.operators.lateness import (
    ON_TIME,
    nullify_late_balances,
    reject_late_commands,
)
from tillbook.operators.ledger import LEDGER_COLUMNS, parse_commands, session_order
from tillbook.operators.ordering import Ordering
from tillbook.operators.validation import RAW_FIELDS, filter_invalid
from tillbook.plans.publishing import REJECT_COLUMNS
from tillbook.sources.outputs import ChangeSet, Run, bucket_expr
from tillbook.sources.tables import COMMANDS, Source
from tillbook.sources.workspace import checkpoint, stage
from tillbook.streaming.keyed import KeyedBatch, run_keyed_stream
from tillbook.streaming.machines import CorrectedBalanceMachine, LiveLedgerMachine
from tillbook.streaming.runner import AVAILABLE_NOW, TriggerConfig

RECEIVED_MICROS_EXPR = "unix_micros(received_at) AS received"

# To correct balances, a state snapshot is stored for each segment of 2**12 positions in a long session.
SEGMENT_BITS = 12

_SESSION_KEY = ["session_id"]
_SEGMENT_KEY = ["session_id", "stretch"]
_SESSION_PARTITION = bucket_expr("session_id")


def stream_ledger(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    hexadecimal: bool = False,
) -> DataFrame:
    """Update the ledger as commands arrive, rejecting those received after a command with a higher ``seq``.

    Batches must arrive in ``received_at`` order, with ties broken by ``seq``.
    Appends to 'ledger' and 'rejects', and upserts each session's name, balance and rates into 'states'.
    The stored ledger keeps the raw input and the state after each command as an audit trail.
    """
    deliveries = COMMANDS.read_stream(spark, source, pace.files_per_batch)
    commands = parse_commands(
        deliveries, *RAW_FIELDS, RECEIVED_MICROS_EXPR, hexadecimal=hexadecimal
    )
    output = run_keyed_stream(
        commands,
        LiveLedgerMachine(),
        _append_to_ledger,
        out_dir,
        pace,
        hexadecimal=hexadecimal,
    )
    return output.appended("ledger").selectExpr(*LEDGER_COLUMNS)


def stream_balances(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    hexadecimal: bool = False,
) -> DataFrame:
    """Maintain each session's balance, applying commands in ``seq`` order regardless of arrival order.

    Upserts into 'balances'. A regular session is replayed only if a command arrives out of order. A long session
    is replayed from the segment containing its lowest new ``seq``, using the 'stretches' and 'long_commands' tables.
    """
    commands = parse_commands(
        COMMANDS.read_stream(spark, source, pace.files_per_batch),
        hexadecimal=hexadecimal,
    )
    output = run_keyed_stream(
        commands,
        CorrectedBalanceMachine(),
        _upsert_corrected_balances,
        out_dir,
        pace,
        hexadecimal=hexadecimal,
    )
    return output.merged("balances", _SESSION_KEY)


def compute_live_outcomes(
    batch: KeyedBatch, run: Run, *extra_columns: str
) -> tuple[DataFrame, ChangeSet]:
    """Return a ``LiveLedgerMachine`` batch's ledger rows, with ``state`` and ``extra_columns``, and its updated states."""
    ledger = batch.rows.filter("status IS NOT NULL").select(
        *LEDGER_COLUMNS, "state", *extra_columns
    )
    closing_states = batch.states.filter("is_sound")
    if batch.long_rows is not None:
        replayed = stage(
            _replay_live(batch.long_rows, batch.saved_states, *extra_columns)
        )
        long_states = states.closing_states(
            replayed.filter(ON_TIME),
            resumed_after="max(resumed_after)",
            is_sound="true",
        )
        state_fields = ", ".join(
            f"state.{name}" for name in ledger.select("state.*").columns
        )
        ledger = ledger.unionByName(
            replayed.drop("resumed_after").withColumns(
                columns(state=f"struct({state_fields})")
            )
        )
        closing_states = closing_states.unionByName(batch.save_states(long_states))
    return ledger, ChangeSet(
        closing_states.select(states.STATE_COLUMNS), _SESSION_KEY, compacts=False
    )


def _replay_live(
    commands: DataFrame, saved_states: DataFrame, *extra_columns: str
) -> DataFrame:
    def compute_outcomes(subset: DataFrame, ordering: Ordering) -> DataFrame:
        with_state = states.with_saved_state(
            ordering.gather(subset), ordering, saved_states
        )
        pending = with_state.filter(
            "saved.is_sound AND (seq <= saved.resumed_after) IS NOT TRUE"
        )
        pending = pending.selectExpr(
            "*", "saved.resumed_after", "received AS received_at"
        )
        return states.replay_with_states(
            reject_late_commands(pending, ordering),
            ordering,
            *extra_columns,
            "resumed_after",
        )

    return nullify_late_balances(
        session_order(commands).apart(commands, compute_outcomes)
    )


def _append_to_ledger(batch: KeyedBatch, run: Run) -> None:
    ledger, state_changes = compute_live_outcomes(batch, run, *RAW_FIELDS)
    run.write_all(
        ledger=ledger,
        rejects=filter_invalid(ledger).selectExpr(*REJECT_COLUMNS),
        states=state_changes,
    )


def _upsert_corrected_balances(batch: KeyedBatch, run: Run) -> None:
    accounts = batch.states
    if batch.long_rows is not None:
        accounts = accounts.unionByName(
            _correct_long_sessions(batch.long_rows, run).select(accounts.columns)
        )
    run.upsert(
        "balances", states.with_holder_label(accounts), _SESSION_KEY, compacts=False
    )


def _correct_long_sessions(commands: DataFrame, run: Run) -> DataFrame:
    """Store the new commands of long sessions, and return the updated states of those sessions.

    Each segment records which runs stored its commands, so a replay reads only the output of those runs.
    """
    new_commands = commands.selectExpr(
        "*", f"shiftright(seq, {SEGMENT_BITS}) AS stretch", f"{run.number} AS run"
    )
    affected_sessions = new_commands.groupBy("session_id").agg(
        *to_aliased_columns(first_stretch="min(stretch)")
    )
    stored_segments = run.output.look_up(
        "stretches",
        _SEGMENT_KEY,
        affected_sessions.select(_SESSION_KEY),
        _SESSION_PARTITION,
    )
    if stored_segments is None:
        replayed_segments = current_segments = _replay_segments(new_commands, None)
    else:
        stored_segments = checkpoint(
            stored_segments.join(affected_sessions, "session_id")
        )
        unchanged_segments = stored_segments.filter("stretch < first_stretch").drop(
            "first_stretch"
        )
        stale_segments = stored_segments.filter("stretch >= first_stretch")
        run_numbers = {
            number
            for (number,) in stale_segments.selectExpr("explode(runs)")
            .distinct()
            .collect()
        }
        commands_to_replay = new_commands
        stored_commands = run.output.appended_by("long_commands", run_numbers)
        if stored_commands is not None:
            commands_to_replay = stage(
                new_commands.unionByName(
                    stored_commands.join(stale_segments, _SEGMENT_KEY, "left_semi")
                )
            )
        replayed_segments = _replay_segments(
            commands_to_replay, _get_latest_states(unchanged_segments)
        )
        current_segments = replayed_segments.unionByName(unchanged_segments)
    run.write_all(
        long_commands=new_commands,
        stretches=ChangeSet(replayed_segments, _SEGMENT_KEY, _SESSION_PARTITION),
    )
    return _get_latest_states(current_segments)


def _replay_segments(commands: DataFrame, saved_states: DataFrame | None) -> DataFrame:
    """Replay validated ``commands`` and return each segment's closing state, rejected overdraft count and ``runs``."""

    def compute_outcomes(subset: DataFrame, ordering: Ordering) -> DataFrame:
        with_state = states.with_saved_state(
            ordering.gather(subset), ordering, saved_states
        )
        return states.replay_with_states(with_state, ordering, "stretch", "run")

    ledger = session_order(commands).apart(commands, compute_outcomes)
    aggregates = {
        "n_refused": f"count_if({HAS_INSUFFICIENT_FUNDS})",
        "runs": "collect_set(run)",
    }
    return checkpoint(states.closing_states(ledger, "stretch", **aggregates))


def _get_latest_states(segments: DataFrame) -> DataFrame:
    """Return each session's state after its last segment, with rejected overdrafts summed across all its segments."""
    latest_exprs = {
        name: f"max_by({name}, stretch)"
        for name in states.STATE_COLUMNS
        if name not in _SESSION_KEY
    }
    return segments.groupBy(_SESSION_KEY).agg(
        *to_aliased_columns(**latest_exprs, n_refused="sum(n_refused)")
    )

"""Stream replies to session commands, resuming each session from its saved state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import states
from tillbook.operators.ledger import COMMAND_KEY, parse_commands, session_order
from tillbook.operators.printing import PRINTED_COLUMNS, replies
from tillbook.operators.validation import RAW_FIELDS
from tillbook.sources.outputs import ChangeSet, Run
from tillbook.sources.tables import COMMANDS, OPENING_STATE, Source
from tillbook.streaming.keyed import KeyedBatch, run_keyed_stream
from tillbook.streaming.ledger import RECEIVED_MICROS_EXPR, compute_live_outcomes
from tillbook.streaming.machines import LiveLedgerMachine
from tillbook.streaming.runner import AVAILABLE_NOW, TriggerConfig

_TIMESTAMP_COLUMNS = (
    "timestamp_micros(entered) AS entered_at",
    "timestamp_micros(received) AS received_at",
)
_RAW_COMMAND_COLUMNS = (*COMMAND_KEY, "op", *RAW_FIELDS, *_TIMESTAMP_COLUMNS)


def stream_session_replies(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    hexadecimal: bool = False,
) -> DataFrame:
    """Reply to each incoming command with its confirmation, exchange amount, interest table or error.

    Each session resumes from its opening state and uses its own annual rate. The first batch validates those
    states and loads them into the state store. Batches must arrive ordered by ``received_at``, then ``seq``.
    A late command produces one row without text. Commands already included in the opening state, and all
    commands for a session with an invalid state, produce no reply.

    Appends to 'replies' and 'quarantined_commands', and upserts 'states' and 'quarantined_states'.
    """
    audited = states.audit_states(OPENING_STATE.read(spark, source))
    initial_states = audited.selectExpr(
        *states.STATE_COLUMNS, "last_seq AS resumed_after", "is_sound"
    )
    raw_commands = COMMANDS.read_stream(spark, source, pace.files_per_batch)
    timestamp_exprs = ("unix_micros(entered_at) AS entered", RECEIVED_MICROS_EXPR)
    commands = parse_commands(
        raw_commands, *RAW_FIELDS, *timestamp_exprs, hexadecimal=hexadecimal
    )
    state_machine = LiveLedgerMachine(terms=["annual_rate"])
    write_batch = partial(_write_replies, audited)
    return run_keyed_stream(
        commands,
        state_machine,
        write_batch,
        out_dir,
        pace,
        initial_states,
        hexadecimal=hexadecimal,
    ).appended("replies")


def _write_replies(audited: DataFrame, batch: KeyedBatch, run: Run) -> None:
    quarantined = batch.rows.filter("status IS NULL").selectExpr(*_RAW_COMMAND_COLUMNS)
    if batch.long_rows is not None:
        invalid_sessions = batch.saved_states.filter("NOT is_sound").select(
            "session_id"
        )
        quarantined = quarantined.union(
            session_order(batch.long_rows)
            .only_keys(batch.long_rows, invalid_sessions)
            .selectExpr(*_RAW_COMMAND_COLUMNS)
        )
    ledger, closing_states = compute_live_outcomes(
        batch, run, *PRINTED_COLUMNS, "currency_raw", "currency2_raw"
    )
    tables = {
        "replies": replies(ledger),
        "states": closing_states,
        "quarantined_commands": quarantined,
    }
    if not run.output.runs:
        tables["quarantined_states"] = ChangeSet(
            states.unsound_states(audited), ["session_id"]
        )
    run.write_all(**tables)

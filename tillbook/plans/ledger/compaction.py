"""Command log compaction that preserves each session's final state."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.domain import FOREIGN_CODES, MOVEMENT_OPS
from tillbook.functions.commands import is_successful_op, is_rate_update
from tillbook.functions.sql import look_up, when
from tillbook.operators.ledger import COMMAND_KEY, replay, session_order
from tillbook.operators.ordering import AFTER
from tillbook.operators.validation import RAW_FIELDS
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import COMMANDS, Source
from tillbook.sources.workspace import stage

_PARSED_COLUMNS = ["code", "amount", "holder_name"]
_SURVIVING_MOVEMENT = f"{is_successful_op(*MOVEMENT_OPS)} AND n_wipes = 0"


def command_log_compaction(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Retain only the commands that determine each session's final holder, balance and rates.

    ``kept_as`` is 'holder' for the latest registration, 'movement' for the deposits and withdrawals applied
    since, 'current_rate' for a currency's latest rate, and 'used_rate' for an earlier rate that priced a
    retained movement. Publishes the retained commands unchanged to 'commands' and the rest to 'archive'.
    """
    commands = COMMANDS.read(spark, source)
    order = session_order(commands)
    raw_columns = [*RAW_FIELDS, "entered_at", "received_at"]
    ledger = replay(
        commands,
        *raw_columns,
        *_PARSED_COLUMNS,
        order=order,
        n_wipes=AFTER.count(is_successful_op("register")),
    )
    next_event_aggs = {
        f"next_{event}_{code}": AFTER.min(
            when(f"{condition} AND code = '{code}'", "seq")
        )
        for event, condition in {
            "write": is_rate_update(),
            "use": _SURVIVING_MOVEMENT,
        }.items()
        for code in FOREIGN_CODES
    }
    retention_reason = f"""CASE
        WHEN {is_successful_op("register")} AND n_wipes = 0 THEN 'holder'
        WHEN {_SURVIVING_MOVEMENT} THEN 'movement'
        WHEN {is_rate_update()} AND {_next_event_seq("write")} IS NULL THEN 'current_rate'
        WHEN {is_rate_update()} AND {_next_event_seq("use")} < {_next_event_seq("write")} THEN 'used_rate'
    END"""
    with_next_events = order.running(order.hold(ledger), **next_event_aggs)
    classified = stage(
        with_next_events.selectExpr(
            *commands.columns, *_PARSED_COLUMNS, f"{retention_reason} AS kept_as"
        )
    )
    retained = classified.filter("kept_as IS NOT NULL")
    archived = classified.filter("kept_as IS NULL")
    with OutputFolder(spark, out_dir).new_run() as run:
        run.write_all(
            commands=retained.select(commands.columns),
            archive=archived.select(commands.columns),
        )
    return retained.select(*COMMAND_KEY, "op", "kept_as", *_PARSED_COLUMNS)


def _next_event_seq(event: str) -> str:
    """Return a SQL expression for the ``seq`` of the next ``event`` in the row's currency."""
    return (
        f"({look_up('code', {code: f'next_{event}_{code}' for code in FOREIGN_CODES})})"
    )

"""Request processing for sessions resumed from a saved state."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.commands import is_op, is_successful_op
from tillbook.operators import states
from tillbook.operators.ledger import COMMAND_KEY, session_order
from tillbook.operators.schedules import compound_daily
from tillbook.operators.validation import filter_invalid
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import COMMANDS, OPENING_STATE, Source
from tillbook.sources.workspace import checkpoint

_FIGURE_COLUMNS = ["src", "dst", "converted", "annual_rate", "interest", "balance"]


def resumed_session_answers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Process exchange and interest requests, resuming each session from its saved balance, rates and annual rate.

    An exchange or a rejected request yields one row with ``day`` 0, and an interest schedule one row per day.
    Commands at or below a state's ``last_seq`` are skipped, as are all commands of a session with an invalid state.

    Publishes 'exchanges', 'interest', 'rejects', 'quarantined_states' and 'quarantined_commands'.
    """
    audited_states = checkpoint(states.audit_states(OPENING_STATE.read(spark, source)))
    commands = COMMANDS.read(spark, source)
    order = session_order(commands)
    ledger = states.resume_from_states(
        commands, order, audited_states, "code", "code2", "converted", "n_days"
    )
    requests = checkpoint(ledger.filter(is_op("exchange", "show_interest")))
    request_columns = [*COMMAND_KEY, "op"]
    exchanges = requests.filter(is_successful_op("exchange")).selectExpr(
        *request_columns, "code AS src", "code2 AS dst", "converted"
    )
    interest_terms = requests.filter(is_successful_op("show_interest")).selectExpr(
        *request_columns,
        "balance_before AS balance_php",
        "state.annual_rate",
        "n_days AS term_days",
    )
    with OutputFolder(spark, out_dir).new_run() as run:
        written = run.write_all(
            exchanges=exchanges,
            interest=compound_daily(interest_terms, *request_columns, "annual_rate"),
            rejects=filter_invalid(requests).select(*request_columns, "reason"),
            **states.quarantine(audited_states, commands, order),
        )
    results = written["interest"]
    for table in ("exchanges", "rejects"):
        results = results.unionByName(
            written[table].selectExpr("*", "0 AS day"), allowMissingColumns=True
        )
    return results.select(*COMMAND_KEY, "day", "op", "reason", *_FIGURE_COLUMNS)

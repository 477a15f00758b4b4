"""Full replay of all commands from the initial state, and publication of the resulting tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.interest import DEFAULT_ANNUAL_RATE
from tillbook.functions.sql import literal, to_aliased_columns
from tillbook.operators.ledger import LEDGER_COLUMNS, replay
from tillbook.operators.printing import PRINTED_COLUMNS, statements
from tillbook.operators.schedules import requested_schedules
from tillbook.operators.session_rates import exchanges, final_rates, rate_table
from tillbook.operators.states import final_accounts, list_violations, with_holder_label
from tillbook.operators.validation import RAW_FIELDS, filter_invalid
from tillbook.plans.publishing import REJECT_COLUMNS
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import COMMANDS, Source
from tillbook.sources.workspace import stage


def ledger_replay(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    hexadecimal: bool = False,
) -> DataFrame:
    """Replay each session's commands in order, returning each command's outcome and the balance before and after.

    Returns one row per distinct command. Its ``status`` is 'applied', 'rejected' with a ``reason``, 'read' for
    exchanges and interest requests, or 'noop' for a PHP rate update. Commands are ordered by ``seq`` only.
    With ``hexadecimal``, values like '0x1A' are accepted for amounts, rates and menu numbers.

    Publishes 'ledger', which retains the raw input as an audit trail, and 'rejects'.
    """
    with OutputFolder(spark, out_dir).new_run() as run:
        ledger = run.write(
            "ledger",
            replay(COMMANDS.read(spark, source), *RAW_FIELDS, hexadecimal=hexadecimal),
        )
        run.write("rejects", filter_invalid(ledger).selectExpr(*REJECT_COLUMNS))
    return ledger.selectExpr(*LEDGER_COLUMNS)


def closing_balances(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    hexadecimal: bool = False,
) -> DataFrame:
    """Return each session's final holder and balance. Publishes 'balances'."""
    accounts = final_accounts(
        replay(COMMANDS.read(spark, source), "holder_name", hexadecimal=hexadecimal)
    )
    with OutputFolder(spark, out_dir).new_run() as run:
        return run.write("balances", with_holder_label(accounts))


def close_books(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    hexadecimal: bool = False,
) -> DataFrame:
    """Publish all output tables from a single replay and return their row and session counts as control totals.

    The tables are 'ledger', 'rejects', 'balances', 'rates', 'exchanges', 'interest' and 'statements'.
    Final states that violate an invariant are written to 'violations'. All tables are published atomically.
    """
    commands = COMMANDS.read(spark, source)
    ledger = stage(
        replay(
            commands,
            *PRINTED_COLUMNS,
            "code2",
            "src_rate",
            "dst_rate",
            hexadecimal=hexadecimal,
        )
    )
    tables = {
        "ledger": ledger.selectExpr(*LEDGER_COLUMNS),
        "rejects": filter_invalid(ledger).selectExpr(*LEDGER_COLUMNS),
        "balances": with_holder_label(final_accounts(ledger)),
        "rates": rate_table(ledger),
        "exchanges": exchanges(ledger),
        "interest": requested_schedules(ledger),
        "statements": statements(ledger),
    }
    with OutputFolder(spark, out_dir).new_run() as run:
        written = run.write_all(**tables)
        final_states = written["balances"].join(final_rates(ledger), "session_id")
        run.write(
            "violations",
            list_violations(
                final_states.selectExpr("*", f"{DEFAULT_ANNUAL_RATE} AS annual_rate")
            ),
        )
    counts = to_aliased_columns(
        n_rows="count(*)", n_sessions="count(DISTINCT session_id)"
    )
    control_totals = (
        df.select(*to_aliased_columns(output_name=literal(name)), *counts)
        for name, df in written.items()
    )
    return reduce(DataFrame.union, control_totals)

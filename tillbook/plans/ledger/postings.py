"""Account postings by command type: registrations, deposits and withdrawals."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.domain import MOVEMENT_OPS
from tillbook.functions.commands import FUNDS_CHECKED, is_op, is_successful_op
from tillbook.functions.sql import when
from tillbook.operators.balances import with_carried_balance
from tillbook.operators.ledger import (
    COMMAND_KEY,
    filter_balance_commands,
    deduplicate_and_parse_commands,
    price_commands,
    replay,
    session_order,
)
from tillbook.operators.ordering import AFTER, THROUGH, Ordering
from tillbook.plans.publishing import publish_with_quarantine
from tillbook.sources.tables import COMMANDS, Source
from tillbook.sources.workspace import checkpoint


def register_accounts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Return each registration with its generation, the balance it cleared and the next registration's ``seq``.

    Publishes valid rows to 'registrations' and rows with a blank name to 'quarantine'.
    """
    commands = filter_balance_commands(COMMANDS.read(spark, source))
    next_registration = AFTER.min(when(is_successful_op("register"), "seq"))
    ledger = replay(
        commands, "generation", "holder_name", "name_raw", next_seq=next_registration
    )
    attempts = checkpoint(
        ledger.filter(is_op("register")).withColumnRenamed(
            "balance_before", "cleared_php"
        )
    )
    output_columns = [
        *COMMAND_KEY,
        "generation",
        "holder_name",
        "cleared_php",
        "next_seq",
    ]
    published = publish_with_quarantine(
        attempts,
        out_dir,
        "registrations",
        output_columns,
        [*COMMAND_KEY, "name_raw", "reason"],
    )
    return published.filter("reason IS NULL").selectExpr(*output_columns)


def amount_in_php(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each deposit and withdrawal to PHP at its session's rate, with a ``reason`` if conversion fails.

    The balance is not checked, so a withdrawal that would overdraw it has a PHP amount and a null ``reason``.
    """
    commands = COMMANDS.read(spark, source).filter(is_op(*MOVEMENT_OPS, "record_rate"))
    order = session_order(commands)
    movements = price_commands(
        deduplicate_and_parse_commands(commands, order), order
    ).filter(is_op(*MOVEMENT_OPS))
    return movements.selectExpr(
        *COMMAND_KEY, "op", "code", "amount", "src_rate AS rate", "amount_php", "reason"
    )


def deposits(spark: SparkSession, source: Source) -> DataFrame:
    """Return deposits in PHP, with running and final deposit totals per registration.

    One row per applied deposit. ``generation`` is the number of earlier registrations in the session, starting
    at 0. Withdrawals do not reduce the totals. Amounts are summed strictly in ``seq`` order,
    and a generation's total is its last running sum.
    """
    commands = COMMANDS.read(spark, source).filter(
        is_op("deposit", "record_rate", "register")
    )
    return session_order(commands).apart(commands, _deposits_with_totals)


def withdrawals(spark: SparkSession, source: Source) -> DataFrame:
    """Check each withdrawal against the running balance and report the shortfall if it is rejected.

    One row per withdrawal that passes validation and has a rate. The comparison uses no tolerance.
    """
    ledger = replay(
        filter_balance_commands(COMMANDS.read(spark, source)), "code", "amount"
    )
    return ledger.filter(FUNDS_CHECKED).selectExpr(
        *COMMAND_KEY,
        "code",
        "amount",
        "amount_php",
        "reason IS NULL AS accepted",
        "balance_before",
        "balance_after",
        "IF(reason IS NULL, 0, amount_php - balance_before) AS shortfall_php",
    )


def _deposits_with_totals(commands: DataFrame, order: Ordering) -> DataFrame:
    priced = price_commands(
        deduplicate_and_parse_commands(commands, order), order
    ).filter(is_successful_op("deposit"))
    output_columns = [*COMMAND_KEY, "generation", "code", "amount", "amount_php"]
    generation_order = order.within("generation")
    if order.levels:
        # A window would sum each block first, which changes floating-point rounding. The fold sums sequentially.
        fold_exprs = [
            "generation AS period",
            "0D AS opening",
            "1D AS growth",
            "amount_php AS movement",
        ]
        balances = with_carried_balance(
            priced.selectExpr(*output_columns, *order.levels, *fold_exprs), order
        )
        running_totals = checkpoint(
            balances.selectExpr(*output_columns, "carried + amount_php AS running_php")
        )
    else:
        running_totals = generation_order.running(
            priced, running_php=THROUGH.sum("amount_php")
        )
    totals = generation_order.running(running_totals, last_php=AFTER.max("running_php"))
    return totals.selectExpr(
        *output_columns, "running_php", "coalesce(last_php, running_php) AS total_php"
    )

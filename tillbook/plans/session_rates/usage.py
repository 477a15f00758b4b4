"""Reports on session exchanges, currency usage and recovery from missing rates."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.domain import AMOUNT_OPS
from tillbook.functions.commands import is_op, is_rate_update
from tillbook.functions.currency import extract_unset_currency
from tillbook.functions.sql import columns, to_aliased_columns, when
from tillbook.operators.ledger import (
    COMMAND_KEY,
    deduplicate_and_parse_commands,
    price_commands,
    session_order,
)
from tillbook.operators.ordering import AFTER, THROUGH
from tillbook.operators.session_rates import exchanges
from tillbook.operators.validation import check_commands
from tillbook.sources.tables import COMMANDS, Source, build_currency_table

# Maps each count column to its usage type; an exchange also counts toward its target currency.
_USAGE_COUNT_OPS = {
    "n_deposits": "deposit",
    "n_withdrawals": "withdraw",
    "n_rate_entries": "record_rate",
    "n_exchanges_from": "exchange",
    "n_exchanges_to": "target",
}


def convert_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Price each exchange command at its session's rates as of that command.

    A same-currency exchange still requires a rate. The balance is not checked.
    """
    commands = COMMANDS.read(spark, source).filter(is_op("exchange", "record_rate"))
    order = session_order(commands)
    return exchanges(
        price_commands(deduplicate_and_parse_commands(commands, order), order)
    )


def currency_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the currency list in menu order, with counts of the valid commands and sessions that use each."""
    usage_events = (
        check_commands(COMMANDS.read(spark, source).filter(is_op(*AMOUNT_OPS)))
        .selectExpr(
            *COMMAND_KEY,
            "inline(array(struct(op AS use, code), struct('target' AS use, code2 AS code)))",
        )
        .filter("code IS NOT NULL")
        .distinct()
    )
    count_aggs = {
        name: f"count_if(use = '{usage_type}')"
        for name, usage_type in _USAGE_COUNT_OPS.items()
    }
    usage_counts = usage_events.groupBy("code").agg(
        *to_aliased_columns(**count_aggs, n_sessions="count(DISTINCT session_id)")
    )
    return build_currency_table(spark).join(usage_counts, "code", "left").fillna(0)


def unset_rate_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """For each command rejected for a missing rate, find the session's next update of that rate.

    ``n_between`` counts the commands in between. Both it and the rate are null if there is no later update.
    """
    commands = COMMANDS.read(spark, source)
    order = session_order(commands)
    priced = price_commands(
        deduplicate_and_parse_commands(commands, order), order, step=THROUGH.count()
    )
    code_expr = f"IF({is_rate_update()}, code, {extract_unset_currency('reason')})"
    update_expr = when(is_rate_update(), "struct(seq, step, amount AS rate)")
    events = priced.withColumns(columns(code=code_expr, write=update_expr)).filter(
        "code IS NOT NULL"
    )
    with_next_update = order.within("code").running(
        events, remedy=AFTER.nearest("write")
    )
    return with_next_update.filter("write IS NULL").selectExpr(
        *COMMAND_KEY,
        "op",
        "code",
        "remedy.seq AS recorded_seq",
        "remedy.rate",
        "remedy.step - step - 1 AS n_between",
    )

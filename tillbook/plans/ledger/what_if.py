"""What-if scenarios that replay the ledger with bank rates or with interest."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.domain import MOVEMENT_OPS
from tillbook.functions.commands import (
    EVENT_TIME,
    HAS_INSUFFICIENT_FUNDS,
    is_op,
    is_successful_op,
)
from tillbook.functions.currency import lookup_rate, rate_unset_error
from tillbook.functions.interest import DEFAULT_ANNUAL_RATE, growth_factor
from tillbook.functions.sql import columns, to_aliased_columns
from tillbook.functions.utc import utc_date
from tillbook.operators.bank_rates import good_quotes, with_bank_rates
from tillbook.operators.ledger import (
    COMMAND_KEY,
    deduplicate_and_parse_commands,
    price_commands,
    replay,
    session_order,
    settle_commands,
)
from tillbook.operators.ordering import BEFORE, Ordering
from tillbook.sources.tables import COMMANDS, RATE_QUOTES, Source
from tillbook.sources.workspace import stage


def ledger_at_bank_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each session's booked balance and outcomes with a replay at the bank's rates.

    Each deposit and withdrawal is repriced at the bank rate as of its event time, or rejected if there is none.
    The balance is then recomputed, which may change the outcome of other withdrawals.
    """
    commands = COMMANDS.read(spark, source).selectExpr("*", f"{EVENT_TIME} AS acted_at")
    order = session_order(commands)
    booked = stage(
        replay(commands, "code", "amount", "generation", "acted_at", order=order).drop(
            "balance_before"
        )
    )

    balance_commands = booked.filter(
        f"{is_op(*MOVEMENT_OPS)} AND code IS NOT NULL OR {is_successful_op('register')}"
    ).selectExpr(
        *COMMAND_KEY,
        "op",
        "code",
        "amount",
        "acted_at",
        "reason IS NULL AS was_applied",
        "generation - int(op = 'register') AS period",
    )
    quotes = good_quotes(RATE_QUOTES.read(spark, source))
    fx_movements = with_bank_rates(
        balance_commands.filter("code != 'PHP'"), "acted_at", COMMAND_KEY, quotes
    )
    with_rates = fx_movements.unionByName(
        balance_commands.filter("code IS NULL OR code = 'PHP'"),
        allowMissingColumns=True,
    )
    pricing_columns = columns(
        amount_php=f"amount * {lookup_rate('code')}",
        reason=rate_unset_error("code", lookup_rate("code")),
        opening="0D",
    )
    repriced = settle_commands(
        order.hold(with_rates.withColumns(pricing_columns)), order, "was_applied"
    )

    changes = repriced.groupBy("session_id").agg(
        *to_aliased_columns(
            repriced_php="max_by(balance_after, seq)",
            n_newly_rejected="count_if(was_applied AND reason IS NOT NULL)",
            n_newly_applied="count_if(NOT was_applied AND reason IS NULL)",
        )
    )
    closing_balances = booked.groupBy("session_id").agg(
        *to_aliased_columns(booked_php="max_by(balance_after, seq)")
    )
    zero_fill_exprs = {name: f"coalesce({name}, 0)" for name in changes.columns[1:]}
    return closing_balances.join(changes, "session_id", "left").withColumns(
        columns(**zero_fill_exprs)
    )


def ledger_with_interest(spark: SparkSession, source: Source) -> DataFrame:
    """Replay each session with daily compound interest credited, so that it can fund later withdrawals.

    Interest accrues by the terminal's date, and only when that date advances past the latest one seen so far.
    """
    commands = COMMANDS.read(spark, source).selectExpr(
        "*", f"{utc_date('entered_at')} AS entry_date"
    )
    session_aggs = to_aliased_columns(
        balance_php="max_by(balance_after, seq)",
        interest_php="sum(credited_php)",
        n_refused=f"count_if({HAS_INSUFFICIENT_FUNDS})",
    )
    return (
        session_order(commands)
        .apart(commands, _settle_with_interest)
        .groupBy("session_id")
        .agg(*session_aggs)
    )


def _settle_with_interest(commands: DataFrame, order: Ordering) -> DataFrame:
    priced = price_commands(
        deduplicate_and_parse_commands(commands, order, "entry_date"),
        order,
        kept_date=BEFORE.max("entry_date"),
    )
    growth_expr = f"IF(entry_date > kept_date, {growth_factor(DEFAULT_ANNUAL_RATE, 'datediff(entry_date, kept_date)')}, 1D)"
    return settle_commands(priced, order, growth=growth_expr)

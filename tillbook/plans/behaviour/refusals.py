"""Reports on rejected commands: counts, streaks and retry outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.commands import FUNDS_CHECKED
from tillbook.functions.currency import reason_category
from tillbook.functions.sql import to_aliased_columns, when
from tillbook.operators.ledger import (
    COMMAND_KEY,
    filter_balance_commands,
    replay,
    session_order,
)
from tillbook.operators.ordering import AFTER
from tillbook.operators.validation import filter_invalid
from tillbook.sources.tables import COMMANDS, Source

MIN_STREAK = 2


def rejection_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count rejected commands and their sessions by operation and reason; unknown operations count as 'invalid'.

    The denominator of ``share_of_op`` is all commands of that operation, including accepted ones.
    """
    outcomes = (
        replay(COMMANDS.read(spark, source))
        .groupBy(
            *to_aliased_columns(op="IF(reason = 'INVALID_OP', 'invalid', op)"), "reason"
        )
        .agg(
            *to_aliased_columns(
                n_rejected="count(*)", n_sessions="count(DISTINCT session_id)"
            )
        )
    )
    return filter_invalid(
        outcomes.selectExpr(
            "*", "n_rejected / sum(n_rejected) OVER (PARTITION BY op) AS share_of_op"
        )
    )


def retry_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count what follows each type of rejection: a successful retry, a failed retry, another op or session end.

    The session's next command is a retry if it has the same op. Missing-rate reasons are grouped into one
    category, and rejections for unknown ops are excluded.
    """
    commands = COMMANDS.read(spark, source)
    order = session_order(commands)
    ledger = order.hold(
        replay(commands, order=order).selectExpr(*COMMAND_KEY, "op", "reason")
    )
    with_next_command = order.running(
        ledger,
        next_op=AFTER.nearest("coalesce(op, '')"),
        next_fails=AFTER.nearest("reason IS NOT NULL"),
    )
    outcome_aggs = to_aliased_columns(
        n_rejected="count(*)",
        n_fixed="count_if(next_op = op AND NOT next_fails)",
        n_failed_again="count_if(next_op = op AND next_fails)",
        n_moved_on="count_if(next_op != op)",
        n_left="count_if(next_op IS NULL)",
    )
    return (
        with_next_command.filter("reason != 'INVALID_OP'")
        .groupBy("op", *to_aliased_columns(reason=reason_category("reason")))
        .agg(*outcome_aggs)
    )


def overdraft_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find streaks of withdrawals rejected for insufficient funds, grouped by the next accepted withdrawal.

    Returns one row per streak of at least two rejections. Only an accepted withdrawal ends a streak;
    ``ended_by_seq`` is null while the streak is still open.
    """
    commands = filter_balance_commands(COMMANDS.read(spark, source))
    order = session_order(commands)
    attempts = (
        replay(commands, order=order)
        .filter(FUNDS_CHECKED)
        .selectExpr(*COMMAND_KEY, "reason", "amount_php")
    )
    return (
        filter_invalid(
            order.running(
                order.hold(attempts),
                ended_by_seq=AFTER.min(when("reason IS NULL", "seq")),
            )
        )
        .groupBy("session_id", "ended_by_seq")
        .agg(
            *to_aliased_columns(
                first_seq="min(seq)",
                last_seq="max(seq)",
                n_refused="count(*)",
                largest_php="max(amount_php)",
            )
        )
        .filter(f"n_refused >= {MIN_STREAK}")
        .selectExpr(
            "session_id",
            "first_seq",
            "last_seq",
            "n_refused",
            "largest_php",
            "ended_by_seq",
        )
    )

"""FIFO matching of withdrawals to the deposits that funded them.

Within each registration period, the running totals of deposits and of withdrawals are sorted together. Each
interval between two consecutive totals then belongs to one deposit and at most one withdrawal, so the
matching needs only a sort, with no queue or range join.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.domain import MOVEMENT_OPS
from tillbook.functions.commands import is_successful_op
from tillbook.functions.numbers import is_finite
from tillbook.functions.sql import to_aliased_columns, when
from tillbook.operators.ledger import filter_balance_commands, replay, session_order
from tillbook.operators.ordering import AFTER, BEFORE, THROUGH, order_by_range
from tillbook.sources.tables import COMMANDS, Source
from tillbook.sources.workspace import checkpoint

_PERIOD_KEY = ["session_id", "generation"]


def withdrawal_funding(spark: SparkSession, source: Source) -> DataFrame:
    """Split each deposit into the portions that were 'withdrawn', 'wiped' by a registration, or are still 'held'.

    ``out_seq`` is the command that consumed the portion. Periods whose deposits sum to infinity are excluded.
    """
    boundaries, order = order_by_range(
        _cumulative_movements(COMMANDS.read(spark, source)),
        _PERIOD_KEY,
        ["reached", "seq"],
    )
    deposit_seq, withdrawal_seq = (
        when(f"op = '{op}'", "seq") for op in ("deposit", "withdraw")
    )
    intervals = order.running(
        boundaries,
        begun=BEFORE.max("reached"),
        next_deposit=AFTER.min(deposit_seq),
        next_withdrawal=AFTER.min(withdrawal_seq),
    ).selectExpr(
        "session_id",
        "wiped_at",
        f"least({deposit_seq}, next_deposit) AS deposit_seq",
        f"least({withdrawal_seq}, next_withdrawal) AS taken_at",
        "reached - coalesce(begun, 0) AS part_php",
    )
    status_expr = "CASE WHEN taken_at IS NOT NULL THEN 'withdrawn' WHEN wiped_at IS NOT NULL THEN 'wiped' ELSE 'held' END"
    # Rounding error in the two running totals can allocate a tiny fraction of a withdrawal to a later deposit.
    return (
        intervals.filter(
            "part_php > 0 AND deposit_seq IS NOT NULL AND (taken_at < deposit_seq) IS NOT TRUE"
        )
        .groupBy(
            "session_id",
            "deposit_seq",
            *to_aliased_columns(
                out_seq="coalesce(taken_at, wiped_at)", fate=status_expr
            ),
        )
        .agg(*to_aliased_columns(part_php="sum(part_php)"))
    )


def _cumulative_movements(commands: DataFrame) -> DataFrame:
    """Return applied deposits and withdrawals, with the running total per op and period in ``reached``."""
    commands = filter_balance_commands(commands)
    order = session_order(commands)
    ledger = replay(
        commands,
        "generation",
        order=order,
        wiped_at=AFTER.min(when(is_successful_op("register"), "seq")),
    )
    deposit_amount, withdrawal_amount = (
        when(f"op = '{op}'", "amount_php") for op in ("deposit", "withdraw")
    )
    running_totals = order.within("generation").running(
        order.hold(ledger.filter(is_successful_op(*MOVEMENT_OPS))),
        paid_in=THROUGH.sum(deposit_amount),
        paid_out=THROUGH.sum(withdrawal_amount),
        to_come=AFTER.sum(deposit_amount),
    )
    running_total_expr = "IF(op = 'deposit', paid_in, paid_out) AS reached"
    finite_totals = running_totals.filter(is_finite("(paid_in + to_come)"))
    return checkpoint(
        finite_totals.selectExpr(
            *_PERIOD_KEY, "seq", "op", "wiped_at", running_total_expr
        )
    )

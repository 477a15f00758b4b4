"""Interest calculations for session balances."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.domain import BALANCE_OPS
from tillbook.functions.commands import is_op
from tillbook.functions.interest import DEFAULT_ANNUAL_RATE, one_day_interest
from tillbook.functions.numbers import is_finite
from tillbook.functions.sql import to_aliased_columns
from tillbook.operators.calendar import balance_spans
from tillbook.operators.ledger import replay
from tillbook.operators.schedules import requested_schedules
from tillbook.sources.tables import COMMANDS, Source


def interest_on_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Build a daily schedule for each interest request, starting from the session's balance at that command.

    Returns one row per accepted request and day. This is only a projection: no interest is credited.
    """
    commands = COMMANDS.read(spark, source).filter(is_op(*BALANCE_OPS, "show_interest"))
    return requested_schedules(replay(commands, "n_days"))


def monthly_interest_accrual(spark: SparkSession, source: Source) -> DataFrame:
    """Accrue simple interest per session and month on the finite end-of-day balances.

    Each balance is weighted by the number of days it was in effect, which avoids generating rows for inactive days.
    """
    n_months = (
        "int(months_between(trunc(last_date, 'month'), trunc(first_date, 'month')))"
    )
    days_in_month = "datediff(least(last_date, last_day(month_start)), greatest(first_date, month_start)) + 1"
    monthly_spans = (
        balance_spans(COMMANDS.read(spark, source))
        .filter(is_finite("balance_php"))
        .selectExpr("*", f"explode(sequence(0, {n_months})) AS month_no")
        .selectExpr(
            "*", "add_months(trunc(first_date, 'month'), month_no) AS month_start"
        )
        .selectExpr("*", f"{days_in_month} AS days")
    )
    # Scale the weights by 1/32 so the weighted sum cannot overflow unless the mean does.
    return monthly_spans.groupBy("session_id", "month_start").agg(
        *to_aliased_columns(
            n_days="int(sum(days))",
            average_balance_php="sum(balance_php * (days / 32)) / sum(days / 32)",
            lowest_balance_php="min(balance_php)",
            interest_php=f"sum({one_day_interest('balance_php', DEFAULT_ANNUAL_RATE)} * days)",
        )
    )

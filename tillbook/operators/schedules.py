"""Daily compound interest schedules."""

from pyspark.sql import DataFrame

from tillbook.functions.commands import is_successful_op
from tillbook.functions.interest import DEFAULT_ANNUAL_RATE, compound_balance
from tillbook.operators.spreading import explode_range


def with_daily_interest(
    days_df: DataFrame, principal: str, annual_rate: str
) -> DataFrame:
    """Add the closing ``balance`` and the ``interest`` accrued on each row's ``day``.

    Both use a closed-form expression, so each row is computed independently.
    """
    balances_df = days_df.selectExpr(
        "*", f"{compound_balance(principal, annual_rate, 'day')} AS balance"
    )
    return balances_df.selectExpr(
        "*",
        f"balance - {compound_balance(principal, annual_rate, 'day - 1')} AS interest",
    )


def compound_daily(terms_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Expand each row's ``balance_php``, ``annual_rate`` and ``term_days`` into a schedule, retaining ``keep_cols``."""
    required_cols = dict.fromkeys(
        [*keep_cols, "balance_php", "annual_rate", "term_days"]
    )
    days_df = explode_range(
        terms_df.selectExpr(*required_cols), "day", "1", "term_days"
    )
    schedule_df = with_daily_interest(days_df, "balance_php", "annual_rate")
    return schedule_df.selectExpr(*keep_cols, "int(day) AS day", "interest", "balance")


def requested_schedules(ledger_df: DataFrame) -> DataFrame:
    """Build the schedule for each accepted interest request; ``ledger_df`` must have ``n_days``."""
    terms_df = ledger_df.filter(is_successful_op("show_interest")).selectExpr(
        "session_id",
        "seq",
        "balance_before AS balance_php",
        f"{DEFAULT_ANNUAL_RATE} AS annual_rate",
        "n_days AS term_days",
    )
    return compound_daily(terms_df, "session_id", "seq")

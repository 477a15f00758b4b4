"""Account-level interest calculations."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.interest import compound_balance, one_day_interest
from tillbook.functions.money import to_display_cents
from tillbook.functions.sql import columns, literal, to_aliased_columns, when
from tillbook.operators.schedules import compound_daily
from tillbook.operators.validation import (
    check_accounts,
    check_interest_terms,
    filter_invalid,
    passing,
)
from tillbook.plans.publishing import INVALID_ACCOUNT_COLUMNS, publish_with_quarantine
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import ACCOUNTS, Source

# At or above this balance, a double no longer has cent precision.
CENTS_LIMIT = 1e13


def daily_interest(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Compute one day's interest for each account, regardless of term. Publishes 'interest' and 'quarantine'."""
    accounts = ACCOUNTS.read(spark, source)
    interest_columns = columns(interest=one_day_interest("balance_php", "annual_rate"))
    validated = check_interest_terms(accounts).withColumns(interest_columns)
    published = publish_with_quarantine(
        validated,
        out_dir,
        "interest",
        ["account_key", "interest"],
        [*accounts.columns, "reason"],
    )
    return published.selectExpr("account_key", "interest", "reason")


def interest_schedule(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build a daily compound interest schedule over each valid account's term.

    Publishes 'schedule' and 'quarantine'.
    """
    validated = check_accounts(ACCOUNTS.read(spark, source))
    with OutputFolder(spark, out_dir).new_run() as run:
        written = run.write_all(
            schedule=compound_daily(passing(validated), "account_key"),
            quarantine=filter_invalid(validated).selectExpr(*INVALID_ACCOUNT_COLUMNS),
        )
    return written["schedule"]


def interest_rounding_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the difference in cents between the sum of displayed daily interest and the displayed balance growth.

    Returns one row per valid account. The amounts are null if the balance grows too large for a double to
    retain cent precision.
    """
    accounts = passing(check_accounts(ACCOUNTS.read(spark, source)))
    growth_expr = (
        f"{to_display_cents('maturity_php')} - {to_display_cents('balance_php')}"
    )
    with_maturity = accounts.withColumns(
        columns(
            maturity_php=compound_balance("balance_php", "annual_rate", "term_days")
        )
    )
    with_growth = with_maturity.withColumns(
        columns(
            growth_cents=when(f"maturity_php < {literal(CENTS_LIMIT)}", growth_expr)
        )
    )
    return (
        compound_daily(with_growth, "account_key", "growth_cents")
        .groupBy("account_key", "growth_cents")
        .agg(
            *to_aliased_columns(
                daily_cents=f"sum({when('growth_cents IS NOT NULL', to_display_cents('interest'))})"
            )
        )
        .selectExpr(
            "account_key",
            "daily_cents",
            "growth_cents",
            "daily_cents - growth_cents AS gap_cents",
        )
    )

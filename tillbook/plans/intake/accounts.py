"""Validation of the accounts submitted for interest projection."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import checks
from tillbook.operators.validation import check_accounts
from tillbook.plans.publishing import (
    INVALID_ACCOUNT_COLUMNS,
    VALID_ACCOUNT_COLUMNS,
    publish_with_quarantine,
)
from tillbook.sources.tables import ACCOUNTS, Source


def validate_accounts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Validate each account's balance, term and annual rate, and trim the holder name.

    Publishes 'accounts' and 'quarantine'.
    """
    validated = check_accounts(ACCOUNTS.read(spark, source))
    published = publish_with_quarantine(
        validated, out_dir, "accounts", VALID_ACCOUNT_COLUMNS, INVALID_ACCOUNT_COLUMNS
    )
    return published.selectExpr("account_key", "reason", "holder_name", "name_reason")


def validate_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each account's balance and annual rate independently, so one error does not mask the other."""
    return ACCOUNTS.read(spark, source).selectExpr(
        "account_key",
        f"{checks.balance_error('balance_php')} AS balance_reason",
        f"{checks.annual_rate_error('annual_rate')} AS rate_reason",
    )


def validate_days(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each account's term is at least one day, regardless of other validation errors."""
    accounts = ACCOUNTS.read(spark, source)
    return accounts.selectExpr(
        "account_key", "term_days", f"{checks.days_error('term_days')} AS reason"
    )

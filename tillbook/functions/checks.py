"""Field-level validation. Each expression returns a rejection reason, or null for a valid value."""

from tillbook.functions.numbers import is_non_negative, is_positive, is_proportion
from tillbook.functions.sql import when


def amount_failure(amount: str) -> str:
    """Return BAD_AMOUNT unless ``amount`` is finite and positive."""
    return when(f"NOT {is_positive(amount)}", "'BAD_AMOUNT'")


def rate_error(rate: str) -> str:
    """Return BAD_RATE unless ``rate`` is finite and positive."""
    return when(f"NOT {is_positive(rate)}", "'BAD_RATE'")


def command_amount_error(op: str, amount: str) -> str:
    """Validate a command's amount field, which holds a rate when ``op`` is ``record_rate``."""
    return when(
        f"NOT {is_positive(amount)}",
        f"IF({op} = 'record_rate', 'BAD_RATE', 'BAD_AMOUNT')",
    )


def days_error(days: str) -> str:
    """Return BAD_DAYS if ``days`` is null or less than 1."""
    return when(f"{days} IS NULL OR {days} < 1", "'BAD_DAYS'")


def name_error(cleaned_name: str) -> str:
    """Return BLANK_NAME if the name is null after cleaning."""
    return when(f"{cleaned_name} IS NULL", "'BLANK_NAME'")


def balance_error(balance: str) -> str:
    """Return BAD_BALANCE unless ``balance`` is finite and non-negative."""
    return when(f"NOT {is_non_negative(balance)}", "'BAD_BALANCE'")


def annual_rate_error(annual_rate: str) -> str:
    """Return BAD_ANNUAL_RATE unless ``annual_rate`` is strictly between 0 and 1."""
    return when(f"NOT {is_proportion(annual_rate)}", "'BAD_ANNUAL_RATE'")


def account_failure(balance: str, annual_rate: str, days: str) -> str:
    """Return the first validation error in an account's interest projection inputs."""
    return f"coalesce({balance_error(balance)}, {days_error(days)}, {annual_rate_error(annual_rate)})"

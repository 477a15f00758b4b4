"""Daily and compound interest, unrounded, based on a 365-day year."""

from tillbook.domain import ANNUAL_RATE, DAYS_PER_YEAR
from tillbook.functions.sql import literal

DEFAULT_ANNUAL_RATE = literal(ANNUAL_RATE)


def daily_rate(annual_rate: str) -> str:
    """Convert ``annual_rate`` to a daily rate."""
    return f"(({annual_rate}) / {DAYS_PER_YEAR})"


def one_day_interest(balance: str, annual_rate: str) -> str:
    """Return one day of interest on ``balance``."""
    return f"({balance} * {daily_rate(annual_rate)})"


def growth_factor(annual_rate: str, days: str) -> str:
    """Return the growth factor for ``days`` of daily compounding."""
    return f"pow(1 + {daily_rate(annual_rate)}, {days})"


def compound_balance(balance: str, annual_rate: str, days: str) -> str:
    """Return ``balance`` after ``days`` of daily compounding. A zero balance becomes NaN if the factor overflows."""
    return f"({balance} * {growth_factor(annual_rate, days)})"

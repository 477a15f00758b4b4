"""Portfolio-level interest calculations across all valid accounts."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.aggregates import sum_if
from tillbook.functions.interest import (
    compound_balance,
    daily_rate,
    growth_factor,
    one_day_interest,
)
from tillbook.functions.numbers import is_finite, is_proportion
from tillbook.functions.sql import literal, literal_list, to_aliased_columns, when
from tillbook.operators.ordering import (
    AFTER,
    BEFORE,
    THROUGH,
    order_by_range,
    order_by_sequence,
)
from tillbook.operators.schedules import compound_daily
from tillbook.operators.validation import check_accounts, passing
from tillbook.sources.tables import ACCOUNTS, Source
from tillbook.sources.workspace import checkpoint

# Balances above this limit are projected individually, since their sum could overflow even if no single one does.
POOL_LIMIT = literal(1e290)

RATE_SHIFTS_BP = (-100, -50, 0, 50, 100)
TERM_BAND = """CASE
    WHEN term_days <= 30 THEN '1-30'
    WHEN term_days <= 90 THEN '31-90'
    WHEN term_days <= 365 THEN '91-365'
    ELSE '366+'
END"""

RATE_PRECISION = 1e-9
CANDIDATES_PER_PASS = 256

_MATURITY_VALUE = compound_balance("balance_php", "annual_rate", "term_days")


def portfolio_interest_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast the portfolio's daily interest cost, outstanding balance and maturing amount.

    Compounding is linear in the balance, so accounts are pre-aggregated by rate and term.
    """
    pools = (
        _valid_accounts(spark, source)
        .groupBy(
            "annual_rate",
            "term_days",
            *to_aliased_columns(
                loner=when(f"balance_php > {POOL_LIMIT}", "account_key")
            ),
        )
        .agg(*to_aliased_columns(n_accounts="count(*)", balance_php="sum(balance_php)"))
    )
    aggregations = to_aliased_columns(
        n_accounts="sum(n_accounts)",
        interest_php="sum(interest)",
        balance_php="sum(balance)",
        maturing_php=sum_if("day = term_days", "balance"),
    )
    daily_totals = checkpoint(
        compound_daily(pools, "n_accounts", "term_days")
        .groupBy("day")
        .agg(*aggregations)
    )
    order = order_by_sequence(daily_totals, None, "day")
    return order.running(
        daily_totals, cumulative_interest_php=THROUGH.sum("interest_php")
    ).drop(*order.levels)


def interest_rate_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the interest owed at maturity per term band under parallel shifts of all annual rates.

    Returns one row per band and shift in basis points. Accounts whose shifted rate is not between 0 and 1 are
    counted as excluded.
    """
    is_valid_rate = is_proportion("shifted_rate")
    interest_expr = f"balance_php * ({growth_factor('shifted_rate', 'term_days')} - 1)"
    return (
        _valid_accounts(spark, source)
        .selectExpr(
            "*",
            f"{TERM_BAND} AS term_band",
            f"explode(array({literal_list(RATE_SHIFTS_BP)})) AS shift_bp",
        )
        .selectExpr("*", "annual_rate + shift_bp / 10000 AS shifted_rate")
        .groupBy("term_band", "shift_bp")
        .agg(
            *to_aliased_columns(
                n_accounts=f"count_if({is_valid_rate})",
                n_excluded=f"count_if(NOT {is_valid_rate})",
                principal_php=sum_if(is_valid_rate, "balance_php"),
                interest_php=sum_if(
                    f"{is_valid_rate} AND balance_php > 0", interest_expr
                ),
            )
        )
    )


def balance_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts into balance deciles to show the concentration of deposits and interest cost.

    Ties are broken by account key, so equal balances may fall into different deciles. Decile sizes differ by
    at most one.
    """
    accounts = _valid_accounts(spark, source).select(
        "account_key", "balance_php", "annual_rate"
    )
    accounts, order = order_by_range(accounts, [], ["balance_php", "account_key"])
    deciles = (
        order.running(accounts, n_below=BEFORE.count(), n_above=AFTER.count())
        .groupBy(
            *to_aliased_columns(
                decile="int(1 + 10 * n_below DIV (n_below + 1 + n_above))"
            )
        )
        .agg(
            *to_aliased_columns(
                n_accounts="count(*)",
                lowest_php="min(balance_php)",
                highest_php="max(balance_php)",
                total_php="sum(balance_php)",
                daily_interest_php=f"sum({one_day_interest('balance_php', 'annual_rate')})",
            )
        )
    )
    return deciles.selectExpr(
        "*", "try_divide(total_php, sum(total_php) OVER ()) AS balance_share"
    )


def portfolio_effective_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Find the single annual rate that yields the same total interest at maturity as the individual account rates.

    Always returns one row. Accounts whose maturity value overflows are excluded, and the rate is null if there
    is no principal.
    """
    term_totals = checkpoint(
        _valid_accounts(spark, source)
        .selectExpr("*", f"IF(balance_php = 0, 0, {_MATURITY_VALUE}) AS maturity_php")
        .filter(is_finite("maturity_php"))
        .groupBy("term_days")
        .agg(
            *to_aliased_columns(
                n_accounts="count(*)",
                principal_php="sum(balance_php)",
                maturity_php="sum(maturity_php)",
                interest_php=sum_if(
                    "balance_php > 0",
                    f"balance_php * {_interest_per_unit('annual_rate')}",
                ),
                lowest_rate="min(annual_rate) FILTER (WHERE balance_php > 0)",
                highest_rate="max(annual_rate) FILTER (WHERE balance_php > 0)",
            )
        )
    )
    aggregations = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("n_accounts", "principal_php", "maturity_php")
    ]
    return term_totals.selectExpr(
        *aggregations, f"double({literal(_solve_rate(term_totals))}) AS effective_rate"
    )


def _solve_rate(term_totals: DataFrame) -> float | None:
    """Solve for the rate at which the principal across all terms earns the total interest.

    Interest increases with the rate, so each iteration evaluates a grid of candidates and keeps the interval
    that brackets the target. Unlike Newton's method, this is robust to candidates that overflow.
    """
    low, high = term_totals.selectExpr("min(lowest_rate)", "max(highest_rate)").first()
    residual_expr = (
        f"sum(principal_php * {_interest_per_unit('candidate')} - interest_php)"
    )
    while low is not None and high > np.nextafter(low * (1 + RATE_PRECISION), 1):
        candidates = np.geomspace(low, high, CANDIDATES_PER_PASS + 2)[1:-1].tolist()
        new_low, new_high = (
            term_totals.filter("principal_php > 0")
            .selectExpr("*", f"explode(array({literal_list(candidates)})) AS candidate")
            .groupBy("candidate")
            .agg(*to_aliased_columns(too_dear=f"{residual_expr} > 0"))
            .selectExpr(
                "max(candidate) FILTER (WHERE NOT too_dear)",
                "min(candidate) FILTER (WHERE too_dear)",
            )
            .first()
        )
        low, high = new_low or low, new_high or high
    return low


def _interest_per_unit(annual_rate: str) -> str:
    """Return a SQL expression for the term's growth factor minus one that is numerically stable at tiny rates."""
    return f"expm1(term_days * log1p({daily_rate(annual_rate)}))"


def _valid_accounts(spark: SparkSession, source: Source) -> DataFrame:
    return passing(check_accounts(ACCOUNTS.read(spark, source)))

"""The bank's exchange rates: the posted rate card, the quote feed, and as-of rate lookups.

The feed is skewed: only five currencies are quoted, and one accounts for nearly half of the quotes.
Windows are therefore never partitioned by currency alone. The feed is range-partitioned by time instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.currency import RATE_COLUMNS
from tillbook.functions.numbers import is_positive
from tillbook.functions.sql import to_aliased_columns, when
from tillbook.functions.utc import utc_date
from tillbook.operators.ordering import AFTER, BEFORE, Measure, order_by_range
from tillbook.operators.validation import check_quotes, passing
from tillbook.sources.tables import build_currency_table

# Quotes are ordered by effective time, with the id as tie-breaker; the greatest takes precedence.
QUOTE_STRUCT = "struct(quoted_at, quote_id, rate)"


def card_rates(rate_card: DataFrame) -> DataFrame:
    """Return exactly one ``rate`` per currency: 1 for PHP, otherwise the card's rate if valid, otherwise null."""
    posted_rates = (
        rate_card.filter(is_positive("rate"))
        .groupBy("code")
        .agg(*to_aliased_columns(rate="max(rate)"))
    )
    currency_rates = build_currency_table(rate_card.sparkSession).join(
        posted_rates, "code", "left"
    )
    return currency_rates.selectExpr("code", "IF(is_base, 1D, rate) AS rate")


def good_quotes(quotes: DataFrame) -> DataFrame:
    """Return the raw ``quotes`` that pass validation, with canonical currency codes. Duplicates are kept."""
    return passing(check_quotes(quotes)).drop("code_raw")


def latest_quotes(
    quotes: DataFrame, *group_columns: str, **aggregates: str
) -> DataFrame:
    """Return the latest quote per currency and ``group_columns``, with any additional ``aggregates``."""
    latest_df = quotes.groupBy(*group_columns, "code").agg(
        *to_aliased_columns(quote=f"max({QUOTE_STRUCT})", **aggregates)
    )
    return latest_df.selectExpr(
        *group_columns,
        "code",
        "quote.rate",
        "quote.quote_id",
        "quote.quoted_at",
        *aggregates,
    )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate valid quotes by currency and timestamp, keeping the one with the highest id."""
    return quotes.groupBy("code", "quoted_at").agg(
        *to_aliased_columns(rate="max_by(rate, quote_id)", quote_id="max(quote_id)")
    )


def join_as_of(
    df: DataFrame,
    timestamp_expr: str,
    key: Sequence[str],
    updates: DataFrame,
    pick: str = "nearest",
) -> DataFrame:
    """Add the ``RATE_COLUMNS``: each currency's latest ('nearest') or 'max' update as of ``timestamp_expr``.

    ``updates`` has one ``value`` per ``code`` and ``instant``. Both sides are unioned into one
    timeline, in which ``key`` spreads the rows of a skewed timestamp over several range partitions.
    """
    updates_df = updates.selectExpr(
        "instant AS _instant", "false AS _asks", "code AS _code", "value AS _value"
    )
    probe_df = df.selectExpr("*", f"{timestamp_expr} AS _instant", "true AS _asks")
    timeline, order = order_by_range(
        probe_df.unionByName(updates_df, allowMissingColumns=True),
        [],
        ["_instant", "_asks", *key],
    )
    rate_measures = {
        name: Measure(BEFORE, pick, when(f"_code = '{code}'", "_value"))
        for code, name in RATE_COLUMNS.items()
    }
    return (
        order.running(timeline, **rate_measures)
        .filter("_asks")
        .selectExpr(*df.columns, *rate_measures)
    )


def with_bank_rates(
    df: DataFrame, timestamp_expr: str, key: Sequence[str], quotes: DataFrame
) -> DataFrame:
    """Add the ``RATE_COLUMNS`` with the rates from valid ``quotes`` in effect at ``timestamp_expr``."""
    return join_as_of(
        df,
        timestamp_expr,
        key,
        deduplicate_quotes(quotes).selectExpr(
            "code", "quoted_at AS instant", "rate AS value"
        ),
    )


def with_valid_to(quotes: DataFrame) -> DataFrame:
    """Add ``valid_to``, the time of the currency's next quote, to the output of ``deduplicate_quotes``."""
    quotes, order = order_by_range(quotes, ["code"], ["quoted_at"])
    return order.running(quotes, valid_to=AFTER.min("quoted_at"))


def rate_periods(quotes: DataFrame) -> DataFrame:
    """Merge consecutive equal rates from ``deduplicate_quotes`` into periods from ``valid_from`` to ``valid_to``."""
    quotes, order = order_by_range(quotes, ["code"], ["quoted_at"])
    rate_changes = order.running(quotes, previous_rate=BEFORE.nearest("rate")).filter(
        "NOT (rate <=> previous_rate)"
    )
    periods = order.running(rate_changes, valid_to=AFTER.min("quoted_at"))
    return periods.selectExpr(
        "code", "quoted_at AS valid_from", "valid_to", "rate", "quote_id"
    )


def daily_bars(quotes: DataFrame) -> DataFrame:
    """Compute the count, OHLC rates and exact lower median of distinct valid ``quotes`` per currency and day.

    Quotes are pre-aggregated to one row per distinct rate. The median is the lowest rate with at least as
    many quotes at or below it as above it. Running counts find it without moving a whole day to one partition.
    """
    group_columns = ["code", "quote_date"]
    rate_counts = (
        quotes.selectExpr("*", f"{utc_date('quoted_at')} AS quote_date")
        .groupBy(*group_columns, "rate")
        .agg(
            *to_aliased_columns(
                n_quotes="count(*)",
                earliest=f"min({QUOTE_STRUCT})",
                latest=f"max({QUOTE_STRUCT})",
            )
        )
    )
    rate_counts, order = order_by_range(rate_counts, group_columns, ["rate"])
    ranked_df = order.running(
        rate_counts, n_below=BEFORE.sum("n_quotes"), n_above=AFTER.sum("n_quotes")
    )
    return ranked_df.groupBy(*group_columns).agg(
        *to_aliased_columns(
            n_quotes="sum(n_quotes)",
            open_rate="min(earliest).rate",
            high_rate="max(rate)",
            low_rate="min(rate)",
            close_rate="max(latest).rate",
            median_rate=f"min({when('n_below + n_quotes >= n_above', 'rate')})",
        )
    )

"""Daily quote feed statistics. Window functions here run over daily bars, one row per currency and day."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.sql import literal, to_aliased_columns, when
from tillbook.operators.bank_rates import daily_bars, good_quotes
from tillbook.sources.tables import RATE_QUOTES, Source

VOLATILITY_WINDOW_DAYS = 20
MIN_CORRELATION_DAYS = 10
FORECAST_START_DATE = "2024-03-01"

_PREVIOUS_MEDIAN_EXPR = "lag(median_rate) OVER (PARTITION BY code ORDER BY quote_date)"


def daily_rate_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the open, high, low, close (OHLC) and median rate per currency and UTC day.

    Uses all valid quotes, including outliers. The median is exact; for an even count it is the lower of the
    two middle rates.
    """
    quotes = good_quotes(RATE_QUOTES.read(spark, source))
    return daily_bars(quotes.select("quote_id", "code", "rate", "quoted_at").distinct())


def rate_volatility(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily log returns per currency, with rolling 20-day volatility and correlation with USD returns.

    Returns use the medians of consecutive quoted days. Volatility is null until there are twenty returns,
    and correlation is null until ten returns in the window have a USD return on the same day.
    """
    window = f"OVER (PARTITION BY code ORDER BY quote_date ROWS {VOLATILITY_WINDOW_DAYS - 1} PRECEDING)"
    volatility = when(
        f"count(log_return) {window} = {VOLATILITY_WINDOW_DAYS}",
        f"stddev_samp(log_return) {window}",
    )
    correlation = when(
        f"count(own) {window} >= {MIN_CORRELATION_DAYS}",
        f"try_divide(covar_pop(own, usd) {window}, stddev_pop(own) {window} * stddev_pop(usd) {window})",
    )
    return (
        daily_rate_bars(spark, source)
        .selectExpr(
            "code",
            "quote_date",
            f"ln(median_rate / {_PREVIOUS_MEDIAN_EXPR}) AS log_return",
        )
        .selectExpr(
            "*",
            "max(IF(code = 'USD', log_return, NULL)) OVER (PARTITION BY quote_date) AS usd_return",
        )
        .selectExpr(
            "*",
            "nvl2(usd_return, log_return, NULL) AS own",
            "nvl2(log_return, usd_return, NULL) AS usd",
        )
        .select(
            "code",
            "quote_date",
            "log_return",
            *to_aliased_columns(volatility=volatility, usd_correlation=correlation),
        )
    )


def rate_forecast(
    spark: SparkSession, source: Source, forecast_from: str = FORECAST_START_DATE
) -> DataFrame:
    """Fit an AR(1) model to each currency's daily medians before ``forecast_from`` and forecast from that date on.

    If the training data has zero variance, the forecast falls back to the previous median.
    """
    is_training = f"quote_date < date({literal(forecast_from)})"
    regression_clause = (
        f"(actual_rate, {when(is_training, 'previous_rate')}) OVER (PARTITION BY code)"
    )
    return (
        daily_rate_bars(spark, source)
        .selectExpr(
            "code",
            "quote_date",
            f"{_PREVIOUS_MEDIAN_EXPR} AS previous_rate",
            "median_rate AS actual_rate",
        )
        .filter("previous_rate IS NOT NULL")
        .selectExpr(
            "*",
            f"coalesce(regr_intercept{regression_clause}, 0) AS intercept",
            f"coalesce(regr_slope{regression_clause}, 1) AS slope",
            f"count_if({is_training}) OVER (PARTITION BY code) AS n_train",
        )
        .filter(f"NOT {is_training}")
        .selectExpr(
            "code",
            "quote_date",
            "previous_rate",
            "actual_rate",
            "intercept + slope * previous_rate AS forecast_rate",
            "slope",
            "n_train",
        )
    )

"""Reports on conversion requests priced at the bank's quotes."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.sql import columns, literal, to_aliased_columns, when
from tillbook.functions.utc import MICROS_PER_HOUR, MICROS_PER_SECOND, utc_date
from tillbook.operators.bank_rates import good_quotes, latest_quotes
from tillbook.operators.ordering import AFTER, order_by_range
from tillbook.operators.pricing import price_at_quotes
from tillbook.operators.validation import check_conversions, passing
from tillbook.sources.tables import ACCOUNTS, CONVERSIONS, RATE_QUOTES, Source

ROUND_TRIP_WINDOW = MICROS_PER_HOUR
HEAVY_HITTER_SHARE = 0.002


def currency_pair_volumes(spark: SparkSession, source: Source) -> DataFrame:
    """Report each currency pair's monthly volume, realised rate and share of total monthly volume.

    Only priced requests are included, and pairs are directional. The realised rate is the total converted
    amount divided by the total source amount.
    """
    pairs = (
        passing(_priced_requests(spark, source))
        .groupBy(
            *to_aliased_columns(
                month_start=f"trunc({utc_date('requested_at')}, 'month')"
            ),
            "src",
            "dst",
        )
        .agg(
            *to_aliased_columns(
                n_requests="count(*)",
                n_accounts="count(DISTINCT account_key)",
                volume_php="sum(amount_php)",
                realised_rate="sum(converted) / sum(amount)",
            )
        )
    )
    month_share = (
        "try_divide(volume_php, sum(volume_php) OVER (PARTITION BY month_start))"
    )
    return pairs.withColumns(columns(month_share=month_share))


def net_currency_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the bank's running net position per currency from conversions, valued in PHP at the daily closing rate.

    Returns one row per currency and day on which it traded. Positions start at 0 and may be negative.
    """
    legs = (
        passing(_priced_requests(spark, source))
        .filter("src != dst")
        .selectExpr(
            f"{utc_date('requested_at')} AS trade_date",
            "stack(2, src, amount, 0D, dst, 0D, converted) AS (code, units_in, units_out)",
        )
    )
    quotes = good_quotes(RATE_QUOTES.read(spark, source)).selectExpr(
        "*", f"{utc_date('quoted_at')} AS trade_date"
    )
    daily_totals = (
        legs.unionByName(latest_quotes(quotes, "trade_date"), allowMissingColumns=True)
        .groupBy("code", "trade_date")
        .agg(
            *to_aliased_columns(
                units_in="sum(units_in)", units_out="sum(units_out)", rate="max(rate)"
            )
        )
    )
    running_window = "OVER (PARTITION BY code ORDER BY trade_date)"
    last_rate = f"IF(code = 'PHP', 1, last(rate, true) {running_window})"
    return (
        daily_totals.withColumns(
            columns(
                net_units=f"sum(units_in - units_out) {running_window}", rate=last_rate
            )
        )
        .filter("units_in IS NOT NULL")
        .selectExpr(
            "code",
            "trade_date",
            "units_in",
            "units_out",
            "net_units",
            "net_units * rate AS value_php",
        )
    )


def account_fx_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise conversions per account, including inactive accounts and requests from unknown accounts.

    Volume and ``top_pair`` cover priced requests only. Ties for the most frequent pair are broken
    alphabetically.
    """
    per_pair = (
        _priced_requests(spark, source)
        .filter("account_key IS NOT NULL")
        .groupBy(
            "account_key",
            *to_aliased_columns(pair=when("reason IS NULL", "concat(src, '/', dst)")),
        )
        .agg(
            *to_aliased_columns(
                n_requests="count(*)",
                volume_php="sum(amount_php)",
                last_requested_at="max(requested_at)",
            )
        )
    )
    known_accounts = ACCOUNTS.read(spark, source).selectExpr(
        "account_key", "true AS is_known", "0L AS n_requests"
    )
    profile_aggs = to_aliased_columns(
        is_known="count(is_known) > 0",
        n_requests="sum(n_requests)",
        n_priced="sum(IF(pair IS NULL, 0, n_requests))",
        volume_php="coalesce(sum(volume_php), 0)",
        top_pair=f"min_by(pair, {when('pair IS NOT NULL', 'struct(-n_requests, pair)')})",
        last_requested_at="max(last_requested_at)",
    )
    return (
        per_pair.unionByName(known_accounts, allowMissingColumns=True)
        .groupBy("account_key")
        .agg(*profile_aggs)
    )


def round_trip_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Find conversions that the same account reverses within an hour, with the round-trip return per unit.

    Each request is emitted into two window partitions of its account: as a candidate under its own pair,
    and as a probe under the reverse pair. Each probe matches the next candidate, which avoids a self-join.
    """
    stacked = (
        passing(_priced_requests(spark, source))
        .filter("account_key IS NOT NULL AND src != dst")
        .selectExpr(
            "conversion_id",
            "account_key",
            "unix_micros(requested_at) AS micros",
            "src_rate / dst_rate AS factor",
            "stack(2, src, dst, false, dst, src, true) AS (lane_src, lane_dst, seeks)",
        )
    )
    stacked, order = order_by_range(
        stacked,
        ["account_key", "lane_src", "lane_dst"],
        ["micros", "seeks", "conversion_id"],
    )
    matched = order.running(
        stacked,
        reversal=AFTER.nearest(
            when("NOT seeks", "struct(conversion_id, micros, factor)")
        ),
    )
    return matched.filter(
        f"seeks AND reversal.micros - micros <= {ROUND_TRIP_WINDOW}"
    ).selectExpr(
        "conversion_id",
        "account_key",
        "lane_dst AS src",
        "lane_src AS dst",
        "reversal.conversion_id AS reverse_id",
        f"(reversal.micros - micros) / {MICROS_PER_SECOND} AS gap_seconds",
        "factor * reversal.factor AS return_factor",
    )


def approx_heavy_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters: accounts that send at least 0.2% of all conversion requests.

    Deduplication already requires a shuffle, after which exact counts cost little more than a sketch,
    so the reported estimates are exact.
    """
    requests = CONVERSIONS.read(spark, source).filter("account_key IS NOT NULL")
    counts = requests.groupBy("account_key").agg(
        *to_aliased_columns(estimated_requests="count(DISTINCT conversion_id)")
    )
    with_total = counts.withColumn(
        "total_requests", counts.selectExpr("sum(estimated_requests)").scalar()
    )
    return with_total.filter(
        f"estimated_requests / total_requests >= {literal(HEAVY_HITTER_SHARE)}"
    )


def _priced_requests(spark: SparkSession, source: Source) -> DataFrame:
    requests = check_conversions(
        CONVERSIONS.read(spark, source).drop("received_at").distinct()
    )
    quotes = good_quotes(RATE_QUOTES.read(spark, source))
    return price_at_quotes(requests.drop("src_raw", "dst_raw", "bad_field"), quotes)

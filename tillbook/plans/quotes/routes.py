"""Optimal currency conversion routes across dealing desks."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.domain import CODES
from tillbook.functions.sql import to_aliased_columns, when
from tillbook.functions.utc import utc_date
from tillbook.operators.bank_rates import good_quotes, latest_quotes
from tillbook.sources.tables import RATE_QUOTES, Source

# Emit each route unchanged and, if it has the given length, every one-hop extension to an unvisited currency.
_EXTEND_ROUTES_SQL = """inline(array_prepend(
    transform(
        filter(
            IF(size(codes) = {length}, steps, array()),
            step -> step.src = element_at(codes, -1) AND NOT array_contains(codes, step.dst)),
        step -> struct(array_append(codes, step.dst) AS codes, factor * step.factor AS factor)),
    struct(codes, factor)))"""


def best_conversion_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the best conversion route per day and currency pair, using each desk's closing rates.

    Rates differ between desks, so arbitrage cycles can occur and shortest-path algorithms do not apply. Only
    the best desk is kept for each of the 30 possible direct conversions; with six currencies that leaves
    at most 1,950 routes per day, which are searched exhaustively.
    """
    quotes = good_quotes(RATE_QUOTES.read(spark, source)).filter("desk IS NOT NULL")
    closing_quotes = latest_quotes(
        quotes.selectExpr("*", f"{utc_date('quoted_at')} AS quote_date"),
        "quote_date",
        "desk",
    )
    rate_cards = closing_quotes.groupBy("quote_date", "desk").agg(
        *to_aliased_columns(
            card="array_append(collect_list(struct(code, rate)), struct('PHP' AS code, 1D AS rate))"
        )
    )
    routes = (
        rate_cards.selectExpr("*", "explode(card) AS source")
        .selectExpr("*", "explode(card) AS target")
        .filter("source.code != target.code")
        .groupBy(
            "quote_date", *to_aliased_columns(src="source.code", dst="target.code")
        )
        .agg(*to_aliased_columns(factor="max(source.rate / target.rate)"))
        .groupBy("quote_date")
        .agg(*to_aliased_columns(steps="collect_list(struct(src, dst, factor))"))
        .selectExpr("*", "inline(steps)")
        .selectExpr("*", "array(src, dst) AS codes")
    )
    for length in range(2, len(CODES)):
        routes = routes.selectExpr(
            "quote_date", "steps", _EXTEND_ROUTES_SQL.format(length=length)
        )
    return routes.groupBy(
        "quote_date", *to_aliased_columns(src="codes[0]", dst="element_at(codes, -1)")
    ).agg(
        *to_aliased_columns(
            best_factor="max(factor)",
            direct_factor=f"max({when('size(codes) = 2', 'factor')})",
            route="array_join(min_by(codes, struct(-factor, size(codes), codes)), '>')",
        )
    )

"""Batch pricing of conversion requests."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.bank_rates import good_quotes
from tillbook.operators.pricing import price_at_card, price_at_quotes
from tillbook.operators.validation import check_conversions
from tillbook.plans.publishing import (
    INVALID_REQUEST_COLUMNS,
    PRICED_REQUEST_COLUMNS,
    publish_with_quarantine,
)
from tillbook.sources.tables import CONVERSIONS, RATE_CARD, RATE_QUOTES, Source
from tillbook.sources.workspace import checkpoint


def convert_amounts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Convert every request using the posted rate card. Publishes 'converted' and 'quarantine'.

    Returns one row per request, with either a ``converted`` amount or a rejection ``reason``. Requests in a
    currency with no valid card rate are rejected.
    """
    priced = price_at_card(
        check_conversions(CONVERSIONS.read(spark, source)),
        RATE_CARD.read(spark, source),
    )
    published = publish_with_quarantine(
        priced,
        out_dir,
        "converted",
        PRICED_REQUEST_COLUMNS,
        INVALID_REQUEST_COLUMNS,
        drop_repeats=True,
    )
    return published.selectExpr("conversion_id", "src", "dst", "converted", "reason")


def convert_at_quote_time(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Price every request at the bank rates as of its request time. Publishes 'priced' and 'quarantine'.

    Uses the latest valid quote at or before ``requested_at``, regardless of the quote's age or when it
    was received.
    """
    requests = check_conversions(CONVERSIONS.read(spark, source).distinct())
    priced = checkpoint(
        price_at_quotes(requests, good_quotes(RATE_QUOTES.read(spark, source)))
    )
    published = publish_with_quarantine(
        priced, out_dir, "priced", PRICED_REQUEST_COLUMNS, INVALID_REQUEST_COLUMNS
    )
    return published.selectExpr(
        "conversion_id",
        "src",
        "dst",
        "src_rate",
        "dst_rate",
        "converted",
        "amount_php",
        "reason",
    )

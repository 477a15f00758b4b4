"""Rejection messages for the producers of the account, quote and conversion request feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.screens import (
    DAILY_INTEREST_ERROR_MESSAGES,
    FEED_ERROR_MESSAGES,
    rejection_message,
)
from tillbook.functions.sql import literal
from tillbook.operators import validation
from tillbook.operators.pricing import price_at_card
from tillbook.plans.publishing import (
    INVALID_ACCOUNT_COLUMNS,
    INVALID_QUOTE_COLUMNS,
    INVALID_REQUEST_COLUMNS,
)
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import (
    ACCOUNTS,
    CONVERSIONS,
    RATE_CARD,
    RATE_QUOTES,
    Source,
)


def feed_refusal_messages(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Return the error message for every rejected account, quote and conversion request.

    There is one row per record and rejecting job (``check_name``). Publishes one table per job, named
    after the job, that also includes the records' raw values.
    """
    accounts = ACCOUNTS.read(spark, source)
    quotes = validation.check_quotes(RATE_QUOTES.read(spark, source))
    requests = validation.check_conversions(CONVERSIONS.read(spark, source))
    priced = price_at_card(requests, RATE_CARD.read(spark, source))
    terms = validation.check_interest_terms(accounts)
    with OutputFolder(spark, out_dir).new_run() as run:
        published = run.write_all(
            validate_accounts=_with_refusal_message(
                validation.check_accounts(accounts).select(INVALID_ACCOUNT_COLUMNS)
            ),
            daily_interest=_with_refusal_message(
                terms, messages=DAILY_INTEREST_ERROR_MESSAGES
            ),
            validate_rates=_with_refusal_message(
                quotes.select(INVALID_QUOTE_COLUMNS), "code_raw"
            ),
            convert_amounts=_with_refusal_message(
                priced.select(INVALID_REQUEST_COLUMNS),
                "IF(src IS NULL, src_raw, dst_raw)",
            ),
        )
    rejections = (
        df.selectExpr(
            f"{literal(name)} AS check_name",
            f"{df.columns[0]} AS record_id",
            "reason",
            "message",
        )
        for name, df in published.items()
    )
    return reduce(DataFrame.union, rejections)


def _with_refusal_message(
    validated: DataFrame,
    rejected_code: str = "''",
    messages: dict[str, str] = FEED_ERROR_MESSAGES,
) -> DataFrame:
    rejected = validation.filter_invalid(validated).distinct()
    return rejected.selectExpr(
        "*", f"{rejection_message(rejected_code, messages)} AS message"
    )

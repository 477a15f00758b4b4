"""Validation of the conversion and quote feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import checks
from tillbook.functions.currency import canonical_code, currency_code_error
from tillbook.functions.sql import to_aliased_columns, when
from tillbook.operators.validation import check_conversions, check_quotes
from tillbook.plans.publishing import (
    INVALID_QUOTE_COLUMNS,
    INVALID_REQUEST_COLUMNS,
    VALID_QUOTE_COLUMNS,
    VALID_REQUEST_COLUMNS,
    publish_with_quarantine,
)
from tillbook.sources.tables import CONVERSIONS, RATE_QUOTES, Source


def normalize_currency(spark: SparkSession, source: Source) -> DataFrame:
    """Count each raw currency value in both feeds and map it to a canonical code or a rejection reason.

    Returns one row per distinct raw value, including null. Feeds use codes only, so menu numbers and brackets
    are invalid here.
    """
    value_counts = (
        _read_currency_fields(spark, source)
        .groupBy("raw_text")
        .agg(*to_aliased_columns(n_uses="count(*)"))
    )
    return _with_parsed_code(value_counts).selectExpr(
        "raw_text", "code", "reason", "n_uses"
    )


def validate_currency(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each currency field in both feeds independently, so an invalid code can be traced to its record."""
    return _with_parsed_code(_read_currency_fields(spark, source))


def validate_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each conversion request's amount is finite and positive, regardless of its currencies."""
    requests = (
        CONVERSIONS.read(spark, source).select("conversion_id", "amount").distinct()
    )
    return requests.selectExpr("*", f"{checks.amount_failure('amount')} AS reason")


def validate_conversions(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Validate each conversion request's amount and both currency codes, reporting the first invalid field.

    Publishes 'conversions' and 'quarantine'.
    """
    validated = check_conversions(CONVERSIONS.read(spark, source))
    published = publish_with_quarantine(
        validated,
        out_dir,
        "conversions",
        VALID_REQUEST_COLUMNS,
        INVALID_REQUEST_COLUMNS,
        drop_repeats=True,
    )
    return published.selectExpr("conversion_id", "src", "dst", "reason", "bad_field")


def validate_rates(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Check that each quote is for a foreign currency and has a finite, positive rate.

    Publishes 'quotes' and 'quarantine'.
    """
    validated = check_quotes(RATE_QUOTES.read(spark, source))
    published = publish_with_quarantine(
        validated,
        out_dir,
        "quotes",
        VALID_QUOTE_COLUMNS,
        INVALID_QUOTE_COLUMNS,
        drop_repeats=True,
    )
    return published.selectExpr(
        "quote_id", "code", f"{when('reason IS NULL', 'rate')} AS rate", "reason"
    )


def _read_currency_fields(spark: SparkSession, source: Source) -> DataFrame:
    requests = (
        CONVERSIONS.read(spark, source)
        .selectExpr("conversion_id AS record_id", "src", "dst")
        .distinct()
    )
    quotes = RATE_QUOTES.read(spark, source).select("quote_id", "code").distinct()
    request_fields = requests.unpivot(
        "record_id", ["src", "dst"], "field_name", "raw_text"
    )
    quote_fields = quotes.selectExpr("'rate_quotes'", "quote_id", "'code'", "code")
    return request_fields.selectExpr("'conversions' AS feed", "*").union(quote_fields)


def _with_parsed_code(df: DataFrame) -> DataFrame:
    parsed = df.selectExpr("*", f"{canonical_code('raw_text')} AS code")
    return parsed.selectExpr(
        "*", f"{currency_code_error('raw_text', 'code')} AS reason"
    )

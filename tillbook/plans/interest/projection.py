"""An analyst-style report in plain Spark SQL that calls the business rules as registered functions."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.routines import register_functions
from tillbook.sources.tables import ACCOUNTS, RATE_CARD, Source

CURRENCY_PROJECTION_SQL = """
WITH checked AS (
    SELECT *, account_failure(balance_php, annual_rate, term_days) AS reason FROM {accounts}
), stretches AS (
    SELECT /*+ REPARTITION({partitions}) */ account_key, balance_php, annual_rate, first_day, last_day
    FROM checked, LATERAL day_stretches(term_days)
    WHERE reason IS NULL
), days AS (
    SELECT account_key, day, interest, balance,
        (SELECT max(rate) FILTER (WHERE code = 'USD') FROM {card}) AS usd_rate,
        (SELECT max(rate) FILTER (WHERE code = 'JPY') FROM {card}) AS jpy_rate,
        (SELECT max(rate) FILTER (WHERE code = 'GBP') FROM {card}) AS gbp_rate,
        (SELECT max(rate) FILTER (WHERE code = 'EUR') FROM {card}) AS eur_rate,
        (SELECT max(rate) FILTER (WHERE code = 'CNY') FROM {card}) AS cny_rate
    FROM stretches, LATERAL interest_schedule(balance_php, annual_rate, last_day, first_day)
)
SELECT account_key, day, NULL AS reason, interest AS interest_php, balance AS balance_php,
    convert_amount(balance, 1, usd_rate) AS balance_usd,
    convert_amount(balance, 1, jpy_rate) AS balance_jpy,
    convert_amount(balance, 1, gbp_rate) AS balance_gbp,
    convert_amount(balance, 1, eur_rate) AS balance_eur,
    convert_amount(balance, 1, cny_rate) AS balance_cny
FROM days
UNION ALL
SELECT account_key, 0, reason, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM checked WHERE reason IS NOT NULL
"""


def sql_currency_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project each account's daily balance and convert it to every foreign currency using the rate card.

    An invalid account yields one row for day 0 with its ``reason``. A converted balance is null if the rate card
    has no valid rate or the balance is not finite and positive. The SQL functions remain registered afterwards.
    """
    register_functions(spark)
    tables = {
        "accounts": ACCOUNTS.read(spark, source),
        "card": RATE_CARD.read(spark, source),
    }
    return spark.sql(
        CURRENCY_PROJECTION_SQL,
        **tables,
        partitions=int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

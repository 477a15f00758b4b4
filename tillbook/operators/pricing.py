"""Price validated conversion requests at the bank's exchange rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillbook.functions.currency import (
    RATE_COLUMNS,
    convert_currency,
    lookup_rate,
    rate_unset_error,
)
from tillbook.functions.sql import columns, when
from tillbook.operators.bank_rates import card_rates, with_bank_rates


def apply_rates(requests_df: DataFrame) -> DataFrame:
    """Price requests that have ``src_rate`` and ``dst_rate``, adding ``converted`` and ``amount_php``.

    A missing rate sets ``reason`` if it is still null, with the source rate checked first. Rates and
    computed amounts are null for rejected requests.
    """
    reason_expr = f"coalesce(reason, {rate_unset_error('src', 'src_rate')}, {rate_unset_error('dst', 'dst_rate')})"
    pricing_exprs = {
        "src_rate": "src_rate",
        "dst_rate": "dst_rate",
        "converted": convert_currency("amount", "src_rate", "dst_rate"),
        "amount_php": "amount * src_rate",
    }
    validated_df = requests_df.withColumns(columns(reason=reason_expr))
    return validated_df.withColumns(
        columns(
            **{
                name: when("reason IS NULL", expr)
                for name, expr in pricing_exprs.items()
            }
        )
    )


def price_at_card(requests_df: DataFrame, rate_card_df: DataFrame) -> DataFrame:
    """Price requests using the posted rate card, which is reduced to six rows before it is broadcast."""
    rates_df = card_rates(rate_card_df)
    for side in ("src", "dst"):
        requests_df = requests_df.join(
            broadcast(rates_df.toDF(side, f"{side}_rate")), side, "left"
        )
    return apply_rates(requests_df)


def price_at_quotes(requests_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Price deduplicated requests using the valid quotes in ``quotes_df`` as of ``requested_at``."""
    with_rates_df = with_bank_rates(
        requests_df, "requested_at", ["conversion_id"], quotes_df
    )
    rate_cols = columns(src_rate=lookup_rate("src"), dst_rate=lookup_rate("dst"))
    return apply_rates(
        with_rates_df.withColumns(rate_cols).drop(*RATE_COLUMNS.values())
    )

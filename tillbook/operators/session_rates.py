"""Exchange rates recorded within each session."""

from pyspark.sql import DataFrame

from tillbook.functions.commands import is_rate_update
from tillbook.functions.currency import RATE_COLUMNS
from tillbook.functions.sql import literal, to_aliased_columns, when


def final_rates(commands_df: DataFrame) -> DataFrame:
    """Return one row per session with its latest rates.

    ``commands_df`` holds deduplicated, validated commands, or a ledger with ``code`` and ``amount``.
    The ``rates`` array has one entry per currency: ``code``, the latest ``rate``, the ``seq`` of that
    update, and ``n_writes``.
    """
    rate_structs = [
        "struct('PHP' AS code, 1D AS rate, bigint(NULL) AS seq, 0L AS n_writes)"
    ]
    for code in RATE_COLUMNS:
        update_seq = when(is_rate_update(code), "seq")
        latest_update = (
            f"max_by(amount, {update_seq}) AS rate, max({update_seq}) AS seq"
        )
        rate_structs.append(
            f"struct({literal(code)} AS code, {latest_update}, count({update_seq}) AS n_writes)"
        )
    return commands_df.groupBy("session_id").agg(
        *to_aliased_columns(rates=f"array({', '.join(rate_structs)})")
    )


def rate_table(commands_df: DataFrame) -> DataFrame:
    """Explode ``final_rates`` to one row per session and currency."""
    return final_rates(commands_df).selectExpr("session_id", "inline(rates)")


def exchanges(priced_df: DataFrame) -> DataFrame:
    """Select the exchange commands, with the rates used and the converted amount or rejection reason."""
    return priced_df.filter("op = 'exchange'").selectExpr(
        "session_id",
        "seq",
        "code AS src",
        "code2 AS dst",
        "amount",
        "src_rate",
        "dst_rate",
        "converted",
        "reason",
    )

"""End-of-day session balances by calendar date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.sql import to_aliased_columns
from tillbook.functions.utc import utc_date
from tillbook.operators.ledger import replay


def balance_spans(commands: DataFrame) -> DataFrame:
    """Return each session's end-of-day balances, valid from an active ``first_date`` through idle days to ``last_date``.

    Clocks can move backwards, so the balance is taken after the highest ``seq`` dated on or before that day.
    Spans end on the last day any command was received. The window runs over one row per session and day.
    """
    ledger = replay(
        commands.selectExpr("*", f"{utc_date('entered_at')} AS first_date"),
        "first_date",
    )
    daily_balances = (
        ledger.filter("first_date IS NOT NULL")
        .groupBy("session_id", "first_date")
        .agg(
            *to_aliased_columns(
                seq="max(seq)",
                balance_php="max_by(balance_after, seq)",
                n_commands="count(*)",
            )
        )
        .withColumn(
            "final_date", commands.select(expr(utc_date("max(received_at)"))).scalar()
        )
    )
    date_window = "OVER (PARTITION BY session_id ORDER BY first_date)"
    return daily_balances.filter("first_date <= final_date").selectExpr(
        "session_id",
        "first_date",
        f"coalesce(date_sub(lead(first_date) {date_window}, 1), final_date) AS last_date",
        f"max(seq) {date_window} AS seq",
        f"max_by(balance_php, seq) {date_window} AS balance_php",
        "n_commands",
    )

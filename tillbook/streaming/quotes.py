"""Streaming jobs for the exchange rate quote feed."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.numbers import exceeds_tolerance
from tillbook.operators.bank_rates import QUOTE_STRUCT, good_quotes, latest_quotes
from tillbook.operators.ordering import BEFORE, order_by_range
from tillbook.operators.validation import check_quotes, filter_invalid, passing
from tillbook.plans.publishing import INVALID_QUOTE_COLUMNS
from tillbook.sources.outputs import ChangeSet, Run
from tillbook.sources.tables import RATE_QUOTES, Source
from tillbook.streaming.deliveries import deduplicate_across_batches
from tillbook.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

JUMP_TOLERANCE = 0.05

_DESK_KEY = ["desk", "code"]


def stream_rate_card(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest rate per desk and currency from quotes that may arrive out of order.

    Upserts 'rates' from a streaming aggregate, and appends each invalid quote once to 'quarantine'.
    """
    validated_quotes = check_quotes(
        RATE_QUOTES.read_stream(spark, source, pace.files_per_batch)
    )
    current_quotes = latest_quotes(passing(validated_quotes), "desk")
    changes = current_quotes.unionByName(
        filter_invalid(validated_quotes), allowMissingColumns=True
    )
    return run_stream(changes, _update_rate_card, out_dir, pace, mode="update").merged(
        "rates", _DESK_KEY
    )


def stream_rate_jumps(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert when a quote, processed in arrival order, changes the current rate by more than 5%.

    Appends to 'alerts' and stores the latest quote per currency in 'current'. A quote replaces the current one
    only if its ``QUOTE_STRUCT`` is greater, so stale and duplicate quotes are dropped without extra state.
    """
    quotes = good_quotes(
        RATE_QUOTES.read_stream(spark, source, pace.files_per_batch)
    ).drop("desk")
    return run_stream(quotes, _write_rate_alerts, out_dir, pace).appended("alerts")


def _update_rate_card(changes: DataFrame, run: Run) -> None:
    run.write_all(
        rates=ChangeSet(
            passing(changes).select(*_DESK_KEY, "rate", "quote_id", "quoted_at"),
            _DESK_KEY,
        ),
        quarantine=deduplicate_across_batches(
            filter_invalid(changes).selectExpr(*INVALID_QUOTE_COLUMNS),
            run,
            RATE_QUOTES.key,
        ),
    )


def _write_rate_alerts(arrived: DataFrame, run: Run) -> None:
    quotes = arrived.distinct()
    current_quotes = run.output.latest("current")
    if current_quotes is not None:
        # Stored quotes have a null received_at, so they sort before the new quotes.
        quotes = quotes.unionByName(current_quotes, allowMissingColumns=True)
    quotes, ordering = order_by_range(quotes, ["code"], ["received_at", "quote_id"])
    superseding_quotes = ordering.running(
        quotes, previous=BEFORE.max(QUOTE_STRUCT)
    ).filter(f"{QUOTE_STRUCT} > previous")
    rate_changes = superseding_quotes.selectExpr(
        "quote_id",
        "code",
        "rate",
        "previous.quote_id AS previous_quote_id",
        "previous.rate AS previous_rate",
        "rate / previous.rate AS ratio",
    )
    run.write_all(
        alerts=rate_changes.filter(exceeds_tolerance("ratio", JUMP_TOLERANCE)),
        current=latest_quotes(quotes),
    )

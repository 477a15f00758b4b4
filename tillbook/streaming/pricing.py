"""Price a stream of conversion requests against a stream of rate quotes."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.currency import RATE_COLUMNS
from tillbook.functions.sql import columns, literal, look_up, to_aliased_columns, when
from tillbook.operators.bank_rates import QUOTE_STRUCT, join_as_of
from tillbook.operators.pricing import apply_rates
from tillbook.operators.validation import (
    check_conversions,
    check_quotes,
    filter_invalid,
    passing,
)
from tillbook.plans.publishing import INVALID_REQUEST_COLUMNS, PRICED_REQUEST_COLUMNS
from tillbook.sources.outputs import Run
from tillbook.sources.tables import CONVERSIONS, RATE_QUOTES, Source
from tillbook.sources.workspace import checkpoint
from tillbook.streaming.deliveries import deduplicate_across_batches
from tillbook.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_QUOTE_ID_COLUMNS = ["src_quote_id", "dst_quote_id"]
_RESULT_COLUMNS = ["conversion_id", "converted", *_QUOTE_ID_COLUMNS, "reason"]


def stream_conversion_pricing(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    quotes_ended: bool = False,
) -> DataFrame:
    """Price each incoming request using the latest quotes received as of its arrival.

    Either feed may run ahead. A price is finalized and appended to 'priced' or 'quarantine' once the quote
    high watermark passes the request, or ``quotes_ended`` marks the quote feed as complete. Until then the
    request stays in 'waiting' and is excluded from the result, so prices are never revised. A run without
    ``out_dir`` cannot be resumed, so its quote feed is treated as complete when the run ends.
    'known_quotes' retains the quotes that a request may still need, and 'frontier' stores each feed's high watermark.
    """
    requests = check_conversions(
        CONVERSIONS.read_stream(spark, source, pace.files_per_batch)
    )
    quotes = check_quotes(RATE_QUOTES.read_stream(spark, source, pace.files_per_batch))
    quotes = quotes.selectExpr(
        "code", "received_at", "reason", f"{QUOTE_STRUCT} AS quote"
    )
    output = run_stream(
        requests.unionByName(quotes, allowMissingColumns=True),
        _price_batch,
        out_dir,
        pace,
    )
    if quotes_ended or not out_dir:
        with output.new_run("end") as run:
            run.write_all(
                **_split_by_outcome(output.latest("waiting"), is_final="true")
            )
    finalized = output.appended("priced").unionByName(
        output.appended("quarantine"), allowMissingColumns=True
    )
    return finalized.selectExpr(*_RESULT_COLUMNS)


def _price_batch(batch: DataFrame, run: Run) -> None:
    request_watermark, quote_watermark = _advance_high_watermarks(batch, run)
    deliveries = batch.filter("conversion_id IS NOT NULL").selectExpr(
        *INVALID_REQUEST_COLUMNS
    )
    requests = deduplicate_across_batches(deliveries, run, CONVERSIONS.key)
    quotes = passing(batch.filter("conversion_id IS NULL")).select(
        "code", "received_at", "quote"
    )
    known_quotes = _union_with_stored(quotes, "known_quotes", run)
    priced = checkpoint(
        _price_as_of_arrival(_union_with_stored(requests, "waiting", run), known_quotes)
    )
    # No pending or future request predates this cutoff, so quotes up to it can be compacted to one per currency.
    compaction_cutoff = f"IF({request_watermark} > {quote_watermark}, {quote_watermark}, {request_watermark})"
    run.write_all(
        known_quotes=_max_quote_per_timestamp(
            known_quotes, f"greatest(received_at, {compaction_cutoff})"
        ),
        **_split_by_outcome(
            priced, is_final=f"bad_field IS NOT NULL OR received_at < {quote_watermark}"
        ),
    )


def _advance_high_watermarks(batch: DataFrame, run: Run) -> list[str]:
    """Store the latest ``received_at`` seen for requests and for quotes, and return both as constant SQL expressions."""
    arrival_times = batch.select(
        *to_aliased_columns(
            requests=when("conversion_id IS NOT NULL", "unix_micros(received_at)"),
            quotes=when("conversion_id IS NULL", "unix_micros(received_at)"),
        )
    )
    watermarks = _union_with_stored(arrival_times, "frontier", run).select(
        *to_aliased_columns(requests="max(requests)", quotes="max(quotes)")
    )
    return [
        f"timestamp_micros({literal(micros)})"
        for micros in run.write("frontier", watermarks).first()
    ]


def _union_with_stored(df: DataFrame, table: str, run: Run) -> DataFrame:
    stored = run.output.latest(table)
    return df if stored is None else df.union(stored.select(df.columns))


def _max_quote_per_timestamp(quotes: DataFrame, timestamp_expr: str) -> DataFrame:
    return quotes.groupBy("code", *to_aliased_columns(received_at=timestamp_expr)).agg(
        *to_aliased_columns(quote="max(quote)")
    )


def _price_as_of_arrival(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Price requests using each currency's maximum ``quote`` struct as of arrival, re-evaluating earlier missing-rate errors."""
    rate_updates = _max_quote_per_timestamp(quotes, "received_at").toDF(
        "code", "instant", "value"
    )
    with_quotes = join_as_of(
        requests, "received_at", ["conversion_id"], rate_updates, pick="max"
    )
    rates, quote_ids = {}, {}
    for side in ("src", "dst"):
        quote_expr = f"({look_up(side, RATE_COLUMNS)})"
        rates[f"{side}_rate"] = f"IF({side} = 'PHP', 1D, {quote_expr}.rate)"
        quote_ids[f"{side}_quote_id"] = when("reason IS NULL", f"{quote_expr}.quote_id")
    priced = apply_rates(
        with_quotes.withColumns(
            columns(reason=when("bad_field IS NOT NULL", "reason"), **rates)
        )
    )
    return priced.withColumns(columns(**quote_ids)).drop(*RATE_COLUMNS.values())


def _split_by_outcome(priced: DataFrame, is_final: str) -> dict[str, DataFrame]:
    finalized = priced.filter(is_final)
    return {
        "priced": passing(finalized).selectExpr(
            *PRICED_REQUEST_COLUMNS, *_QUOTE_ID_COLUMNS
        ),
        "quarantine": filter_invalid(finalized).selectExpr(*INVALID_REQUEST_COLUMNS),
        "waiting": priced.filter(f"({is_final}) IS NOT TRUE"),
    }

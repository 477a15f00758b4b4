"""Streaming ingestion of commands."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.sql import to_aliased_columns
from tillbook.functions.utc import utc_date
from tillbook.operators.validation import check_commands, filter_invalid, passing
from tillbook.plans.publishing import INVALID_COMMAND_COLUMNS, VALID_COMMAND_COLUMNS
from tillbook.sources.outputs import Run
from tillbook.sources.tables import COMMANDS, Source
from tillbook.streaming.deliveries import deduplicate_across_batches
from tillbook.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

# The input to these aggregates has one row per new command, plus one marker row per delivery, including duplicates.
_COUNT_AGGREGATES = {
    "n_good": "count_if(is_command AND reason IS NULL)",
    "n_quarantined": "count(reason)",
    "n_repeats": "count_if(NOT is_command) - count_if(is_command)",
}


def stream_command_intake(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    hexadecimal: bool = False,
) -> DataFrame:
    """Deduplicate and store incoming commands, and return valid, quarantined and duplicate counts per received date.

    Appends to 'commands', 'quarantine' and 'counts'. Duplicates may arrive arbitrarily late.
    """
    deliveries = COMMANDS.read_stream(spark, source, pace.files_per_batch)
    output = run_stream(deliveries, partial(_route_batch, hexadecimal), out_dir, pace)
    totals = to_aliased_columns(**{name: f"sum({name})" for name in _COUNT_AGGREGATES})
    return output.appended("counts").groupBy("received_date").agg(*totals)


def _route_batch(hexadecimal: bool, batch: DataFrame, run: Run) -> None:
    validated = check_commands(
        deduplicate_across_batches(batch, run, COMMANDS.key), hexadecimal
    )
    delivery_markers = batch.selectExpr(
        "received_at", "string(NULL) AS reason", "false AS is_command"
    )
    rows_to_count = validated.selectExpr(
        "received_at", "reason", "true AS is_command"
    ).union(delivery_markers)
    run.write_all(
        commands=passing(validated).selectExpr(*VALID_COMMAND_COLUMNS),
        quarantine=filter_invalid(validated).selectExpr(*INVALID_COMMAND_COLUMNS),
        counts=rows_to_count.groupBy(
            *to_aliased_columns(received_date=utc_date("received_at"))
        ).agg(*to_aliased_columns(**_COUNT_AGGREGATES)),
    )

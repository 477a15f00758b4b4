"""Streaming aggregates of terminal activity by event time (``entered_at``).

Terminal clocks can run ahead or jump backwards, so any watermark would drop valid commands. Instead, aggregates
never expire, and each micro-batch incrementally updates those it affects.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from tillbook.functions.sql import to_aliased_columns
from tillbook.functions.utc import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    interval_index,
    utc_epoch_day,
)
from tillbook.operators.validation import check_commands
from tillbook.sources.outputs import Run, collect_partitions
from tillbook.sources.tables import COMMANDS, Source
from tillbook.sources.workspace import stage
from tillbook.streaming.deliveries import deduplicate_across_batches
from tillbook.streaming.keyed import KeyedBatch, run_keyed_stream
from tillbook.streaming.machines import VisitMachine
from tillbook.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

MAX_DELAY = MICROS_PER_HOUR
IDLE_GAP = 30 * MICROS_PER_MINUTE

_COUNT_AGGREGATES = {"n_commands": "count(*)", "n_failed": "count(reason)"}
_SUM_AGGREGATES = {name: f"sum({name})" for name in _COUNT_AGGREGATES}
_SPAN_MERGE_AGGREGATES = {
    "started": "min(started)",
    "ended": "max(ended)",
} | _SUM_AGGREGATES
_WINDOW_DAY_PARTITION = utc_epoch_day("window_start")


def stream_rejection_windows(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor the command validation failure rate over one-hour windows that slide every 15 minutes.

    Commands that arrive more than an hour late are excluded. Upserts into 'windows'.
    """
    commands = _prepare_command_events(
        COMMANDS.read_stream(spark, source, pace.files_per_batch)
    )
    on_time_commands = commands.filter(
        f"unix_micros(received_at) - unix_micros(entered_at) <= {MAX_DELAY}"
    )
    return run_stream(on_time_commands, _update_windows, out_dir, pace).merged(
        "windows", ["window_start"]
    )


def stream_visits(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Group each session's commands into visits separated by more than 30 minutes of inactivity.

    A late command may merge two visits. Upserts all visits of the affected sessions into 'visits'.
    """
    commands = _prepare_command_events(
        COMMANDS.read_stream(spark, source, pace.files_per_batch)
    )
    span_bounds = dict.fromkeys(["started", "ended"], "unix_micros(entered_at)")
    spans = commands.select(
        *COMMANDS.key,
        *to_aliased_columns(
            **span_bounds, n_commands="1L", n_failed="bigint(reason IS NOT NULL)"
        ),
    )
    return run_keyed_stream(
        spans, VisitMachine(IDLE_GAP), _update_visits, out_dir, pace
    ).merged("visits", ["session_id"])


def _prepare_command_events(deliveries: DataFrame) -> DataFrame:
    validated = check_commands(deliveries.filter("entered_at IS NOT NULL"))
    return validated.selectExpr(*COMMANDS.key, "reason", "entered_at", "received_at")


def _update_windows(batch: DataFrame, run: Run) -> None:
    by_window = deduplicate_across_batches(batch, run, COMMANDS.key).groupBy(
        window("entered_at", "1 hour", "15 minutes")
    )
    window_counts = batch_counts = by_window.agg(
        *to_aliased_columns(**_COUNT_AGGREGATES)
    ).selectExpr("window.start AS window_start", *_COUNT_AGGREGATES)
    stored_counts = run.output.merged(
        "windows",
        ["window_start"],
        parts=collect_partitions(batch_counts, _WINDOW_DAY_PARTITION),
    )
    if stored_counts is not None:
        combined_counts = stage(
            batch_counts.unionByName(
                stored_counts.join(batch_counts, "window_start", "left_semi").select(
                    batch_counts.columns
                )
            )
        )
        window_counts = combined_counts.groupBy("window_start").agg(
            *to_aliased_columns(**_SUM_AGGREGATES)
        )
    run.upsert(
        "windows",
        window_counts.selectExpr("*", "n_failed / n_commands AS failed_share"),
        ["window_start"],
        _WINDOW_DAY_PARTITION,
    )


def _update_visits(batch: KeyedBatch, run: Run) -> None:
    visits = batch.states.selectExpr("session_id", "inline(visits)")
    if batch.long_rows is not None:
        batch = replace(
            batch,
            handed_over=batch.handed_over.selectExpr("session_id", "inline(visits)"),
        )
        visits = visits.unionByName(
            batch.save_states(_merge_spans(batch.long_rows, batch.saved_states))
        )
    timestamp_columns = to_aliased_columns(
        started_at="timestamp_micros(started)", ended_at="timestamp_micros(ended)"
    )
    run.upsert(
        "visits",
        visits.select("session_id", *timestamp_columns, *_COUNT_AGGREGATES),
        ["session_id"],
        compacts=False,
    )


def _merge_spans(commands: DataFrame, visits: DataFrame) -> DataFrame:
    """Merge new ``commands`` into the existing ``visits`` of long sessions.

    Commands are pre-aggregated into 30-minute slots, which are too short to contain an inactivity gap. The window
    function therefore processes at most 48 new rows per session per day, regardless of command volume.
    """
    by_slot = commands.groupBy(
        "session_id", *to_aliased_columns(slot=interval_index("started", IDLE_GAP))
    )
    window_spec = "PARTITION BY session_id ORDER BY started"
    previous_end = f"max(ended) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        visits.unionByName(
            by_slot.agg(*to_aliased_columns(**_SPAN_MERGE_AGGREGATES)).drop("slot")
        )
        .selectExpr("*", f"started - {previous_end} AS idle")
        .selectExpr("*", f"count_if(idle > {IDLE_GAP}) OVER ({window_spec}) AS visit")
        .groupBy("session_id", "visit")
        .agg(*to_aliased_columns(**_SPAN_MERGE_AGGREGATES))
        .drop("visit")
    )

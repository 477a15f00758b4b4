"""Run streaming queries that publish each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.files import glob_paths, touch
from tillbook.sources.outputs import OutputFolder, Run
from tillbook.sources.workspace import checkpoint


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    ``files_per_batch`` limits the size of a micro-batch. With an ``interval`` such as '30 seconds',
    the query runs until stopped; without one, it terminates after processing all available input.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()

_STREAM_START_LOCK = Lock()


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Run], None],
    out_dir: str | None,
    pace: TriggerConfig,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> OutputFolder:
    """Call ``write_batch`` with each micro-batch and its output run, and return the output folder.

    Spark replays the last uncommitted batch on restart. The batch is skipped if its run completed;
    otherwise it is reprocessed against the tables as they were before that batch. Batch IDs are only
    meaningful within one checkpoint directory, so the query fails if that directory is lost or replaced.
    ``settings`` overrides the Spark configuration for this query only.
    """
    spark = stream_df.sparkSession
    output = OutputFolder(spark, out_dir)

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")[:8]
        if any(
            run.label.startswith("batch-") and not run.label.endswith(query_id)
            for run in output.runs
        ):
            raise RuntimeError(
                f"{output.path} holds batches that its _progress folder does not know. Restore both."
            )
        # Skipped batches must still be materialized, or Spark's state store would miss their updates.
        materialized_df = _materialize_batch(batch_df, spark)
        label = f"batch-{batch_id}-{query_id}"
        if any(run.label == label for run in output.runs) or (
            output.runs and materialized_df.isEmpty()
        ):
            return
        with output.new_run(label) as run:
            write_batch(materialized_df, run)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    checkpoint_dir = f"{output.path}/_progress"
    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch_once)
    )
    # With a Python data source, Spark stops after replaying an uncommitted batch. Restart to process the remaining input.
    for _ in range(
        2 if not pace.interval and _has_uncommitted_batch(spark, checkpoint_dir) else 1
    ):
        with _STREAM_START_LOCK, _override_conf(spark, settings or {}):
            query = writer.trigger(**trigger).start()
        query.awaitTermination()
    if not output.runs:
        with output.new_run("empty") as run:
            write_batch(empty_dataframe(spark, stream_df.schema), run)
    return output


def get_or_init_setting(output: OutputFolder, name: str, initial_value: int) -> int:
    """Return the setting ``name`` stored in ``output``, initializing it to ``initial_value`` on first start."""
    marker_prefix = f"{output.path}/_{name}="
    for marker_path in glob_paths(output.spark, f"{marker_prefix}*"):
        return int(marker_path.rpartition("=")[2])
    touch(output.spark, f"{marker_prefix}{initial_value:d}")
    return initial_value


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _has_uncommitted_batch(spark: SparkSession, checkpoint_dir: str) -> bool:
    """Return whether the checkpoint's offset log is ahead of its commit log."""
    last_planned_id, last_committed_id = (
        max(
            (
                int(path.rpartition("/")[2])
                for path in glob_paths(spark, f"{checkpoint_dir}/{log}/[0-9]*")
            ),
            default=-1,
        )
        for log in ("offsets", "commits")
    )
    return last_planned_id > last_committed_id


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration. A streaming query keeps a copy of the settings it started with."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _materialize_batch(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize a micro-batch once and return it as a regular DataFrame in the ``spark`` session."""
    # Coalesce to discard the state store's partitioning, which would prevent shuffle reuse downstream.
    checkpointed_df = checkpoint(
        batch_df.coalesce(max(1, batch_df.rdd.getNumPartitions()))
    )
    # The union moves the DataFrame out of the query's cloned session, where adaptive query execution is disabled.
    return empty_dataframe(spark, checkpointed_df.schema).union(checkpointed_df)

"""Deduplicate redelivered records in a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.utc import utc_epoch_day
from tillbook.sources.outputs import Run, collect_partitions
from tillbook.sources.workspace import stage

_RECEIVED_DAY_PARTITION = utc_epoch_day("received_at")


def deduplicate_across_batches(
    batch_df: DataFrame, run: Run, key: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose ``key`` was not in an earlier micro-batch, and record their keys in 'seen'.

    Duplicates share the same ``received_at``, so keys are partitioned by that day and each batch reads
    only the matching partitions. Keys never expire, so rows may arrive arbitrarily late or early.
    """
    deduplicated_df = batch_df.distinct()
    if (
        run.output.runs
        and (
            seen_keys := run.output.appended(
                "seen", collect_partitions(batch_df, _RECEIVED_DAY_PARTITION)
            )
        )
        is not None
    ):
        deduplicated_df = deduplicated_df.join(seen_keys, list(key), "left_anti")
    deduplicated_df = stage(deduplicated_df)
    run.upsert(
        "seen",
        deduplicated_df.select(*key, "received_at"),
        key,
        _RECEIVED_DAY_PARTITION,
    )
    return deduplicated_df

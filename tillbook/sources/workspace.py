"""Shared storage for intermediate results that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import write_partitioned

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Below this row count, creating, committing and opening a file costs more than writing its data.
MIN_FILE_ROWS = 16_384


def get_workspace_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only where Spark runs on one machine may a temporary folder stand in for the setting.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlsplit(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared workspace."""
    return f"{get_workspace_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared workspace so the result can be reused without recomputation."""
    get_workspace_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as Parquet, so consumers of a wide result read only what they need."""
    spark = rows.sparkSession
    path = new_workspace_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_partitioned(rows: DataFrame, column: str, n_values: int) -> DataFrame:
    """Stage ``rows`` partitioned by a low-cardinality ``column``, so filters on it can prune partitions."""
    spark = rows.sparkSession
    path = new_workspace_path(spark, "stage")
    write_partitioned(rows, path, column, n_values)
    return spark.read.schema(rows.schema).parquet(path)


def stage_coalesced(rows: DataFrame) -> DataFrame:
    """Stage a shuffle result whose partitions may each contain only a few rows.

    The rows are cached and counted at full parallelism, then coalesced to avoid small files.
    """
    with cached(rows):
        return stage(rows.coalesce(1 + rows.count() // MIN_FILE_ROWS))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

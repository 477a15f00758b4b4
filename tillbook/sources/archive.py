"""Bucketed tables that support looking up a few keys without a full scan.

Spark keeps bucketing metadata only in its catalog, which may not persist across sessions. The bucket count is
therefore stored with the run, and the files are registered in the catalog just long enough to plan a read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillbook.functions.sql import literal, literal_list
from tillbook.operators.ordering import BLOCK_BITS, MAX_NAMED_KEYS, Ordering
from tillbook.sources.files import glob_paths
from tillbook.sources.outputs import OutputFolder, Run

# Target rows per bucket and bounds on the bucket count; the maximum is Spark's limit.
ROWS_PER_BUCKET = 2**22
MIN_BUCKETS = 32
MAX_BUCKETS = 100_000

# Each key is written in pages of 2**20 rows, so a skewed key is split across several tasks and files.
PAGE_BITS = 20


@dataclass(frozen=True)
class Archive:
    """A table bucketed by an integer ``key``, where ``position`` is the 1-based row number within each key."""

    table: str
    schema: str
    key: str
    position: str

    def store(self, run: Run, rows: DataFrame, n_rows: int) -> None:
        """Write ``rows``, superseding any earlier version. The estimate ``n_rows`` determines the bucket count."""
        n_buckets = min(max(MIN_BUCKETS, n_rows // ROWS_PER_BUCKET), MAX_BUCKETS)
        partition_exprs = (
            f"pmod(hash({self.key}), {n_buckets})",
            f"shiftright({self.position}, {PAGE_BITS})",
        )
        writer = rows.repartition(*map(expr, partition_exprs)).write.bucketBy(
            n_buckets, self.key
        )
        run.mark(f"{self._marker}{n_buckets}")
        # Use an absolute path, since the catalog resolves relative paths against its warehouse directory.
        (run_path,) = glob_paths(rows.sparkSession, run.folder)
        with _temp_external_table(rows.sparkSession) as temp_table:
            writer.sortBy(self.key, self.position).saveAsTable(
                temp_table, "parquet", path=f"{run_path}/{self.table}"
            )
        run.entries.add(self.table)

    def open(self, output: OutputFolder) -> DataFrame:
        """Read the latest version. Filters on the key use bucket pruning."""
        versions = [
            (run, entry)
            for run in output.runs
            for entry in run.entries
            if entry.startswith(self._marker)
        ]
        if not versions:
            raise FileNotFoundError(f"{output.path} holds no archive '{self.table}'.")
        run, marker = versions[-1]
        (table_path,), n_buckets = glob_paths(
            output.spark, f"{run.folder}/{self.table}"
        ), marker.removeprefix(self._marker)
        with _temp_external_table(output.spark) as temp_table:
            output.spark.sql(
                f"CREATE TABLE {temp_table} ({self.schema}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {n_buckets} BUCKETS LOCATION {literal(table_path)}"
            )
            return output.spark.table(temp_table)

    def fetch(self, output: OutputFolder, keys: DataFrame) -> DataFrame:
        """Return all rows for the distinct, materialized ``keys``. Small key sets use an IN filter to prune buckets."""
        df = self.open(output)
        key_values = [key for (key,) in keys.take(MAX_NAMED_KEYS + 1)]
        if len(key_values) <= MAX_NAMED_KEYS:
            return df.filter(
                f"{self.key} IN ({literal_list(key_values)})" if key_values else "false"
            )
        return Ordering((self.key,), self.position, {"_block": BLOCK_BITS}).only_keys(
            df, keys
        )

    @property
    def _marker(self) -> str:
        return f"{self.table}.buckets="


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its data files intact."""
    table_name = f"tillbook_archive_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

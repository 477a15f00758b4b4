"""Publish a job's tables atomically, so reruns and restarts never leave partial or duplicate output.

Each run writes its tables to its own numbered directory and commits by writing a completion marker::

    <out_dir>/000002_run_5f3a9c1e/ledger/part-*.parquet
    <out_dir>/000002_run_5f3a9c1e/rejects/part-*.parquet
    <out_dir>/000002_run_5f3a9c1e/_COMPLETE

Readers see only committed runs. Output from earlier runs is never overwritten, moved or deleted.
An output directory supports one writer at a time.

Upserted tables are partitioned, for example by day or by hash bucket of the key. A run reads, writes and
compacts only the affected partitions.
"""

import uuid
from collections import defaultdict
from collections.abc import Container, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.sql import literal, to_aliased_columns, when
from tillbook.sources.files import (
    exists,
    glob_paths,
    rename_path,
    touch,
    write_partitioned,
)
from tillbook.sources.workspace import new_workspace_path

COMPLETION_MARKER = "_COMPLETE"

# After this many change sets, a partition is compacted into a snapshot with this name to keep reads fast.
MAX_CHANGE_SETS = 16
SNAPSHOT_NAME_TEMPLATE = "{table}.whole"

# The bucket count must not change for the lifetime of an output directory.
NUM_KEY_BUCKETS = 16
_PARTITION_COLUMN = "_part"

# Maximum number of key ranges that a lookup pushes down to the Parquet reader.
MAX_KEY_RANGES = 32


def bucket_expr(column: str) -> str:
    """Build a hash-bucket partition expression for a key with no useful ordering."""
    return f"pmod(xxhash64({column}), {NUM_KEY_BUCKETS})"


@dataclass(frozen=True)
class ChangeSet:
    """Rows for ``Run.write_all`` to upsert, with the arguments to pass to ``Run.upsert``."""

    changes: DataFrame
    key: Sequence[str]
    part: str | None = None
    compacts: bool = True


class OutputFolder:
    """A view of the runs committed before the directory was opened, plus those written through this instance.

    If ``path`` is omitted, a new directory in the shared workspace is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else new_workspace_path(spark, "output")
        )
        entries = defaultdict(set)
        for entry_path in glob_paths(spark, f"{self.path}/[0-9]*_*_*/*"):
            *_, run_name, entry = entry_path.split("/")
            entries[run_name].add(entry)
        for entry_path in glob_paths(
            spark, f"{self.path}/[0-9]*_*_*/*/{_PARTITION_COLUMN}=*"
        ):
            *_, run_name, table, partition_dir = entry_path.split("/")
            entries[run_name].add(f"{table}/{partition_dir}")
        committed_runs = (
            Run(self, name, entries[name])
            for name in entries
            if COMPLETION_MARKER in entries[name]
        )
        self.runs = sorted(committed_runs, key=lambda run: run.number)

    @contextmanager
    def new_run(self, label: str = "run") -> Iterator["Run"]:
        """Start a run and commit its tables atomically if the block exits without an error."""
        run_number = self.runs[-1].number + 1 if self.runs else 1
        run = Run(self, f"{run_number:06d}_{label}_{uuid.uuid4().hex[:8]}", set())
        yield run
        run.mark(COMPLETION_MARKER)
        self.runs.append(run)

    def folders(self, table: str, parts: Container[int] | None = None) -> list[str]:
        """List the directories of ``table``, oldest first, optionally limited to the partitions in ``parts``."""
        return _list_table_folders(self.runs, table, parts)

    def latest(self, table: str) -> DataFrame | None:
        """Read the latest version of a full-refresh table, or return ``None`` if no run has written it."""
        folders = self.folders(table)
        return self.spark.read.parquet(folders[-1]) if folders else None

    def appended(
        self, table: str, parts: Container[int] | None = None
    ) -> DataFrame | None:
        """Read an append-only table, optionally limited to ``parts``; return ``None`` if nothing was written."""
        return _read(self.spark, self.folders(table, parts))

    def appended_by(self, table: str, run_numbers: Container[int]) -> DataFrame | None:
        """Read the rows appended by the runs in ``run_numbers``, or return ``None`` if they appended none."""
        return _read(
            self.spark,
            _list_table_folders(
                [run for run in self.runs if run.number in run_numbers], table, None
            ),
        )

    def merged(
        self,
        table: str,
        key: Sequence[str],
        only: DataFrame | None = None,
        parts: Container[int] | None = None,
    ) -> DataFrame | None:
        """Read an upserted table: like ``appended``, but keep only the rows from the latest run that wrote each key.

        ``only`` filters the table to the given values of one or more integer key columns.
        """
        folders = self.folders(table, parts)
        return (
            _get_latest_rows(
                _filter_by_keys(_read(self.spark, folders), only), key, folders
            )
            if folders
            else None
        )

    def look_up(
        self, table: str, key: Sequence[str], only: DataFrame, part: str
    ) -> DataFrame | None:
        """Return the ``merged`` rows for the keys in ``only``, pruning partitions that cannot contain them."""
        return (
            self.merged(table, key, only, collect_partitions(only, part))
            if self.folders(table)
            else None
        )


class Run:
    """A single run's output directory. ``entries`` holds the names of its tables and marker files."""

    def __init__(self, output: OutputFolder, name: str, entries: set[str]):
        number, self.label, _ = name.split("_")
        self.number = int(number)
        self.output = output
        self.folder = f"{output.path}/{name}"
        self.entries = entries

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as Parquet and return a DataFrame backed by the written files."""
        path = f"{self.folder}/{table}"
        rows.write.parquet(path)
        self.entries.add(table)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def write_all(self, **tables: DataFrame | ChangeSet) -> dict[str, DataFrame | None]:
        """Write or upsert independent tables concurrently, so straggler tasks do not leave cores idle."""

        def write_table(table: str) -> DataFrame | None:
            rows = tables[table]
            return (
                self.upsert(table, **vars(rows))
                if isinstance(rows, ChangeSet)
                else self.write(table, rows)
            )

        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.output.spark)(write_table), table
                )
                for table in tables
            ]
        return {table: future.result() for table, future in zip(tables, futures)}

    def write_subsets(
        self, rows: DataFrame, columns: Sequence[str], **conditions: str
    ) -> dict[str, DataFrame]:
        """Compute ``rows`` once and write one table per named condition, with the ``columns`` of the matching rows."""
        spark = rows.sparkSession
        staging_dir = f"{self.folder}/_subsets-{uuid.uuid4().hex[:8]}"
        routing_exprs = ", ".join(
            when(condition, literal(table)) for table, condition in conditions.items()
        )
        routed_df = rows.selectExpr(
            *columns, f"explode(array({routing_exprs})) AS _table"
        ).filter("_table IS NOT NULL")
        write_partitioned(routed_df, staging_dir, "_table", len(conditions))
        empty_df = rows.select(*columns).limit(0)
        for table in conditions:
            if exists(spark, f"{staging_dir}/_table={table}"):
                rename_path(
                    spark, f"{staging_dir}/_table={table}", f"{self.folder}/{table}"
                )
                self.entries.add(table)
            else:
                self.write(table, empty_df)
        return {
            table: spark.read.schema(empty_df.schema).parquet(f"{self.folder}/{table}")
            for table in conditions
        }

    def write_text(self, name: str, lines: DataFrame) -> None:
        """Write a single string column as UTF-8 text, one line per row."""
        lines.write.text(f"{self.folder}/{name}")
        self.entries.add(name)

    def upsert(
        self,
        table: str,
        changes: DataFrame,
        key: Sequence[str],
        part: str | None = None,
        deletes: DataFrame | None = None,
        compacts: bool = True,
    ) -> None:
        """Replace the stored rows for each key in ``changes``, and delete keys that appear only in ``deletes``.

        ``part`` is an integer partition expression that must be constant for each key. If ``compacts`` is false,
        only the changes are written and ``compact`` is deferred to a separate run.
        """
        changes = changes.selectExpr("*", "true AS _stands")
        if deletes is not None:
            changes = changes.unionByName(deletes, allowMissingColumns=True)
        self._write_parts(table, changes, key, part)
        if compacts:
            runs = [*self.output.runs, self]
            partitions_to_compact = {
                partition
                for partition in self.parts(table)
                if len(_list_table_folders(runs, table, {partition})) > MAX_CHANGE_SETS
            }
            self.compact(table, key, part, partitions_to_compact)

    def compact(
        self,
        table: str,
        key: Sequence[str],
        part: str | None = None,
        parts: Container[int] | None = None,
    ) -> None:
        """Write a snapshot of an upserted table, or of the partitions in ``parts``, so readers can skip earlier runs."""
        if folders := _list_table_folders([*self.output.runs, self], table, parts):
            snapshot_df = _get_latest_rows(
                _read(self.output.spark, folders), key, folders
            ).selectExpr("*", "true AS _stands")
            self._write_parts(
                SNAPSHOT_NAME_TEMPLATE.format(table=table), snapshot_df, key, part
            )

    def parts(self, table: str) -> set[int]:
        """Return the partitions of an upserted table that this run wrote."""
        prefix = f"{table}/{_PARTITION_COLUMN}="
        return {
            int(entry.removeprefix(prefix))
            for entry in self.entries.copy()
            if entry.startswith(prefix)
        }

    def _write_parts(
        self, table: str, rows: DataFrame, key: Sequence[str], part: str | None
    ) -> None:
        path, partition_dirs = f"{self.folder}/{table}", []
        rows = rows.selectExpr("*", f"{self.number} AS _run")
        if part:
            rebalanced_df = rows.selectExpr("*", f"{part} AS {_PARTITION_COLUMN}").hint(
                "rebalance", _PARTITION_COLUMN
            )
            rebalanced_df.sortWithinPartitions(
                _PARTITION_COLUMN, *key
            ).write.partitionBy(_PARTITION_COLUMN).parquet(path)
            partition_dirs = [
                folder.rpartition("/")[2]
                for folder in glob_paths(
                    self.output.spark, f"{path}/{_PARTITION_COLUMN}=*"
                )
            ]
        if not part or not (
            partition_dirs
            or self.output.folders(table)
            or table.endswith(SNAPSHOT_NAME_TEMPLATE.format(table=""))
        ):
            # Unpartitioned tables use partition 0. An empty table is also written there to preserve its schema.
            partition_dirs = [f"{_PARTITION_COLUMN}=0"]
            (rows.limit(0) if part else rows).write.parquet(
                f"{path}/{partition_dirs[0]}"
            )
        self.entries.update(f"{table}/{folder}" for folder in partition_dirs)

    def mark(self, marker: str) -> None:
        """Create an empty marker file."""
        touch(self.output.spark, f"{self.folder}/{marker}")
        self.entries.add(marker)


def collect_partitions(rows: DataFrame, part: str) -> set[int]:
    """Collect the distinct partition values of ``rows``; the result is bounded by the number of days or buckets."""
    return {partition for (partition,) in rows.selectExpr(part).distinct().collect()}


def _list_table_folders(
    runs: Sequence[Run], table: str, parts: Container[int] | None
) -> list[str]:
    """List the directories of ``table``, oldest first, starting from each partition's latest snapshot."""
    folders, compacted, snapshot_name = (
        [],
        set(),
        SNAPSHOT_NAME_TEMPLATE.format(table=table),
    )
    for run in reversed(runs):
        for name in (snapshot_name, table):
            selected = (
                partition
                for partition in run.parts(name) - compacted
                if parts is None or partition in parts
            )
            folders += [
                f"{run.folder}/{name}/{_PARTITION_COLUMN}={partition}"
                for partition in selected
            ]
            compacted |= run.parts(snapshot_name)
    if folders or parts is not None:
        return folders[::-1]
    return [f"{run.folder}/{table}" for run in runs if table in run.entries]


def _read(spark: SparkSession, folders: Sequence[str]) -> DataFrame | None:
    return spark.read.parquet(*folders) if folders else None


def _get_latest_rows(
    rows: DataFrame, key: Sequence[str], folders: Sequence[str]
) -> DataFrame:
    """Return each key's latest rows, excluding tombstones. Ranking is skipped if every partition has one directory."""
    if len({folder.rpartition("/")[2] for folder in folders}) < len(folders):
        rank_expr = (
            f"rank() OVER (PARTITION BY {', '.join(key)} ORDER BY _run DESC) AS _age"
        )
        rows = rows.selectExpr("*", rank_expr).filter("_age = 1")
    return rows.filter("_stands").drop("_run", "_age", "_stands")


def _filter_by_keys(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Filter to the rows that match ``keys``, pushing down range predicates to skip files and row groups.

    IDs are mostly assigned chronologically, so the keys of one batch fall into a few narrow ranges.
    """
    if keys is None:
        return rows
    key_column = keys.columns[0]
    min_key, max_key = keys.selectExpr(
        f"coalesce(min({key_column}), 0)", f"coalesce(max({key_column}), 0)"
    ).first()
    shift_bits = ((max_key - min_key) // (MAX_KEY_RANGES - 1)).bit_length()
    buckets = keys.groupBy(
        *to_aliased_columns(bucket=f"shiftright({key_column}, {shift_bits})")
    )
    ranges = buckets.agg(
        *to_aliased_columns(low=f"min({key_column})", high=f"max({key_column})")
    ).collect()
    range_predicate = " OR ".join(
        f"{key_column} >= {low} AND {key_column} <= {high}" for _, low, high in ranges
    )
    return (
        rows.filter(range_predicate or "false")
        .join(keys, keys.columns, "left_semi")
        .select(rows.columns)
    )

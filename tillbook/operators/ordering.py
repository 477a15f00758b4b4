"""Skew-safe running aggregates over ordered rows.

A window partitioned by key sends all of that key's rows to one task. This module splits large keys
into consecutive blocks instead. Window functions run within each block, and one summary row per block
supplies the partial aggregates from the other blocks. The summaries are also ordered, so keys with
very many blocks are split recursively.

    order = order_by_sequence(commands, "session_id", "seq")
    order.running(commands, last_op=BEFORE.nearest("op"), n_left=AFTER.count())
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from tillbook.functions.aggregates import first_set, last_set
from tillbook.functions.sql import literal_list, to_aliased_columns, when
from tillbook.sources.workspace import checkpoint, stage

# Keys with more rows than this are split into blocks. The Spark session config overrides the default.
MAX_KEY_ROWS_SETTING = "spark.tillbook.maxKeyRows"
MAX_KEY_ROWS = 32_768

# A block spans 2**12 positions, and each coarser level groups 2**17 blocks of the level below.
BLOCK_BITS = 12
LEVEL_BITS = 17

# Target row count per sort task, regardless of compressed shuffle size.
TASK_ROWS = 2**18

# Up to this many large keys are inlined in the query plan as literals; beyond that, a table is used.
MAX_NAMED_KEYS = 1000

# A table of integer keys is broadcast only after a count confirms that it is within this limit.
MAX_BROADCAST_KEYS = 1_000_000

# SQL templates, by measure kind, that merge the within-block (near) and cross-block (far) partial aggregates.
_MERGES = {
    "nearest": "coalesce({near}, {far})",
    "sum": "coalesce({near} + {far}, {near}, {far})",
    "max": "greatest({near}, {far})",
    "min": "least({near}, {far})",
}


@dataclass(frozen=True)
class WindowFrame:
    """The window frame of a measure: the rows ``BEFORE``, ``THROUGH`` or ``AFTER`` the current row."""

    backward: bool = False
    inclusive: bool = False

    def nearest(self, value: str) -> "Measure":
        """Return a measure for the nearest non-null ``value``."""
        return Measure(self, "nearest", value)

    def sum(self, value: str) -> "Measure":
        """Return a measure for the sum of ``value``, defaulting to 0."""
        return Measure(self, "sum", value, zero_if_empty=True)

    def count(self, condition: str = "true") -> "Measure":
        """Return a measure that counts the rows matching ``condition``."""
        return self.sum(when(condition, "1"))

    def max(self, value: str) -> "Measure":
        """Return a measure for the maximum ``value``."""
        return Measure(self, "max", value)

    def min(self, value: str) -> "Measure":
        """Return a measure for the minimum ``value``."""
        return Measure(self, "min", value)


BEFORE = WindowFrame()
THROUGH = WindowFrame(inclusive=True)
AFTER = WindowFrame(backward=True)


@dataclass(frozen=True)
class Measure:
    """An associative aggregate of an expression over a window frame."""

    frame: WindowFrame
    kind: str
    value: str
    zero_if_empty: bool = False

    def over_rows(self, window: str) -> str:
        """Build the window expression for the part of the frame within the current row's block."""
        # Look ahead by sorting in descending order, as UNBOUNDED FOLLOWING frames take quadratic time in Spark.
        frame_end = "CURRENT ROW" if self.frame.inclusive else "1 PRECEDING"
        return f"{self._aggregate} OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    def over_block(self, position: str) -> str:
        """Build the aggregate expression for an entire block."""
        if self.kind != "nearest":
            return self._aggregate
        return (first_set if self.frame.backward else last_set)(self.value, position)

    def across_blocks(self, summary_col: str) -> "Measure":
        """Return the equivalent measure over the summaries of the other blocks in the frame's direction."""
        return Measure(WindowFrame(self.frame.backward), self.kind, summary_col)

    def result(self, near: str, far: str | None) -> str:
        """Merge the within-block aggregate ``near`` with the cross-block aggregate ``far``, if any."""
        merged_expr = _MERGES[self.kind].format(near=near, far=far) if far else near
        return f"coalesce({merged_expr}, 0)" if self.zero_if_empty else merged_expr

    @property
    def _aggregate(self) -> str:
        return (
            f"last({self.value}, true)"
            if self.kind == "nearest"
            else f"{self.kind}({self.value})"
        )


@dataclass(frozen=True)
class Ordering:
    """Defines how rows are grouped by ``key``, sorted by an integer ``position`` without ties, and split into blocks.

    Attributes:
        levels: Block ID columns from coarsest to finest, each mapped to the number of position bits
            it drops, or to ``None`` if the input already has the column. If empty, each key is one block.
        max_blocks: Upper bound on the number of blocks per key.
        large_keys: If set, only these values of the first key column are split.
        large_table: Optional table of large keys, used when there are too many to inline.
        stages_steps: Whether to stage the intermediate results that cross-block steps read again.
        n_rows: Upper bound on the row count, or 0 if the rows were not counted.
    """

    key: tuple[str, ...]
    position: str
    levels: dict[str, int | None] = field(default_factory=dict)
    max_blocks: int = 1
    large_keys: tuple[int, ...] = ()
    large_table: DataFrame | None = None
    stages_steps: bool = False
    n_rows: int = 0

    @property
    def block(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.key, *self.levels]

    @property
    def of_blocks(self) -> "Ordering":
        """The ordering of a table with one row per block."""
        *coarser_levels, finest_level = self.levels
        return Ordering(self.key, finest_level, dict.fromkeys(coarser_levels))

    def within(self, *columns: str) -> "Ordering":
        """Return this ordering, further partitioned by the non-null values of ``columns``."""
        return replace(self, key=(*self.key, *columns))

    def window(self, backward: bool = False) -> str:
        """Build the SQL window specification for a single block."""
        partition_clause = (
            f"PARTITION BY {', '.join(self.block)} " if self.block else ""
        )
        return f"{partition_clause}ORDER BY {self.position} {'DESC' if backward else 'ASC'}"

    def cut(self, rows: DataFrame) -> DataFrame:
        """Add any block ID columns missing from ``rows``."""
        block_id_exprs = [
            f"IF({self._is_large}, shiftright(bigint({self.position}), {bits}), 0) AS {name}"
            for name, bits in self.levels.items()
            if name not in rows.columns
        ]
        return rows.selectExpr("*", *block_id_exprs) if block_id_exprs else rows

    def pack(self, rows: DataFrame) -> DataFrame:
        """Aggregate a sequence to one row per block, collecting its distinct rows in the array ``_rows``.

        Duplicates are removed map-side, before the shuffle, so a block holds at most one row per
        position regardless of how often a row repeats.
        """
        value_cols = (
            name for name in rows.columns if name not in (*self.block, self.position)
        )
        payload = ", ".join([self.position, *value_cols])
        # Joins would push null filters into only some branches, and Spark reuses only identical shuffles.
        blocked_df = self.cut(rows).filter(
            " AND ".join(f"{name} IS NOT NULL" for name in self.block)
        )
        return blocked_df.groupBy(*self.block).agg(
            *to_aliased_columns(_rows=f"collect_set(struct({payload}))")
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Drop exact duplicates and co-locate each block; downstream per-block steps reuse this shuffle."""
        return self.staged(
            self.spread(self.pack(rows)).selectExpr(*self.block, "inline_outer(_rows)")
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition by block if Spark might otherwise choose too few partitions for the row count."""
        n_tasks = required_task_count(rows.sparkSession, self.n_rows)
        return rows.repartition(n_tasks, *self.block) if n_tasks else rows

    def running(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure, equivalent to a window function over the entire key.

        The rows of large keys are read twice. Pass ``rows`` through ``hold`` if a filter on the key
        cannot be pushed down to the source, such as after the balance fold.
        """
        rows = self.cut(rows)
        passthrough_cols = [name for name in rows.columns if name not in measures]
        if self.levels:
            rows = self.join_blocks(
                self.spread(rows) if self.stages_steps else rows,
                self._carries(rows, measures),
            )
        window_exprs, result_exprs = [], []
        for name, measure in measures.items():
            near = f"_{name}_near"
            far = f"_{name}_far" if self.levels else None
            window_exprs.append(
                f"{measure.over_rows(self.window(measure.frame.backward))} AS {near}"
            )
            result_exprs.append(f"{measure.result(near, far)} AS {name}")
        return rows.selectExpr("*", *window_exprs).selectExpr(
            *passthrough_cols, *result_exprs
        )

    def hold(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` to avoid costly recomputation if this ordering reads them more than once."""
        return checkpoint(rows) if self.levels else rows

    def staged(self, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` if this ordering belongs to the large-key branch of ``apart``."""
        return stage(rows) if self.stages_steps else rows

    def only_large(self, rows: DataFrame) -> DataFrame:
        """Filter out keys known to fit in a single block, which need no cross-block aggregation."""
        return rows.filter(self._is_large)

    def apart(
        self, rows: DataFrame, transform: Callable[[DataFrame, "Ordering"], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to small and large keys separately, each with its own ordering, and union the results.

        Small keys need no blocks. Each cross-block step for large keys reads its input twice, which
        would double the query plan every time, so their ordering stages intermediate results.
        """
        if not self.levels:
            return transform(rows, self)
        if self.large_table is None:
            small_df = rows.filter(f"NOT {self._is_large}")
            large_df = self.only_large(rows)
        else:
            large_keys_df = broadcast(self.large_table.toDF(self.key[0]))
            small_df, large_df = (
                rows.join(large_keys_df, self.key[0], how)
                for how in ("left_anti", "left_semi")
            )
        large_order = replace(self, large_keys=(), large_table=None, stages_steps=True)
        return transform(
            small_df, Ordering(self.key, self.position, n_rows=self.n_rows)
        ).union(transform(large_df, large_order))

    def only_keys(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join ``rows`` to distinct, materialized ``keys``: by broadcast if small enough, otherwise per block."""
        if keys.count() <= MAX_BROADCAST_KEYS:
            return rows.join(broadcast(keys), list(self.key), "left_semi")
        return (
            self.join_keys(rows, keys.selectExpr("*", "true AS _listed"))
            .filter("_listed")
            .select(rows.columns)
        )

    def join_blocks(self, rows: DataFrame, per_block_df: DataFrame) -> DataFrame:
        """Left-join a table with at most one row per block, using a shuffle hash join to avoid sorting ``rows``."""
        return rows.join(per_block_df.hint("shuffle_hash"), self.block, "left")

    def join_keys(self, rows: DataFrame, per_key_df: DataFrame) -> DataFrame:
        """Left-join a table with at most one row per key, replicating each row per block to avoid skew."""
        rows = self.cut(rows)
        if self.levels:
            small_df = per_key_df.filter(f"NOT {self._is_large}").selectExpr(
                "*", *(f"0L AS {name}" for name in self.levels)
            )
            large_blocks_df = self.only_large(rows).selectExpr(*self.block).distinct()
            per_key_df = small_df.unionByName(
                large_blocks_df.join(per_key_df, list(self.key))
            )
        return self.join_blocks(rows, per_key_df)

    @property
    def _is_large(self) -> str:
        return (
            f"{self.key[0]} IN ({literal_list(self.large_keys)})"
            if self.large_keys
            else "true"
        )

    def _carries(self, rows: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        carry_measures = {f"_{name}_far": measure for name, measure in measures.items()}
        block_aggs = to_aliased_columns(
            **{
                name: measure.over_block(self.position)
                for name, measure in carry_measures.items()
            }
        )
        summaries_df = self.only_large(rows).groupBy(*self.block).agg(*block_aggs)
        cross_block_measures = {
            name: measure.across_blocks(name)
            for name, measure in carry_measures.items()
        }
        carry_df = self.of_blocks.running(summaries_df, **cross_block_measures)
        return carry_df.filter(
            " OR ".join(f"{name} IS NOT NULL" for name in carry_measures)
        )


def max_key_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per key in a single task."""
    return int(spark.conf.get(MAX_KEY_ROWS_SETTING, str(MAX_KEY_ROWS)))


def required_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count for ``n_rows`` at ``TASK_ROWS`` per task, or ``None`` if one task per core is enough.

    Adaptive query execution coalesces partitions by compressed size and never splits one for a sort.
    """
    n_tasks = -(-n_rows // TASK_ROWS)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_tasks <= min(n_partitions, spark.sparkContext.defaultParallelism):
        return None
    # Spark would optimize away a repartition to the default partition count, and then coalesce the partitions.
    return n_tasks + (n_tasks == n_partitions)


def order_by_sequence(rows: DataFrame, key: str | None, position: str) -> Ordering:
    """Order by an integer that is unique within its integer ``key``, such as a line number in a script.

    Each block covers a fixed range of positions, which bounds its size. Rows are counted per key only
    if a scan of ``position`` shows that a key could be large. The ordering is also valid for subsets
    and row-wise transformations of ``rows``.
    """
    max_rows = max_key_rows(rows.sparkSession)
    stats_df = rows.selectExpr(
        f"coalesce(min({position}), 0)", f"coalesce(max({position}), 0)", "count(*)"
    )
    min_position, max_position, n_rows = stats_df.first()
    base_order = (
        Ordering((key,), position, n_rows=n_rows) if key else Ordering((), position)
    )
    if max_position - min_position < max_rows:
        return base_order

    blocks_spanned = f"shiftright(max({position}), {BLOCK_BITS}) - shiftright(min({position}), {BLOCK_BITS}) + 1"
    sizes_df = rows.groupBy(*base_order.key).agg(
        *to_aliased_columns(
            n_rows="count(*)", n_blocks=f"least(count(*), {blocks_spanned})"
        )
    )
    large_sizes_df = sizes_df.filter(f"n_rows > {max_rows} AND n_blocks > 1")
    large_key_stats = large_sizes_df.sort(desc("n_blocks")).take(MAX_NAMED_KEYS + 1)
    if not large_key_stats:
        return base_order

    max_blocks = large_key_stats[0].n_blocks
    top_bits = (
        (max_position - min_position).bit_length()
        if max_blocks > 2**LEVEL_BITS
        else BLOCK_BITS + 1
    )
    levels = {
        f"_block{bits}": bits
        for bits in reversed(range(BLOCK_BITS, top_bits, LEVEL_BITS))
    }
    blocked_order = replace(base_order, levels=levels, max_blocks=max_blocks)
    if not key:
        return blocked_order
    if len(large_key_stats) <= MAX_NAMED_KEYS:
        return replace(
            blocked_order, large_keys=tuple(sorted(row[key] for row in large_key_stats))
        )
    large_keys_df = stage(large_sizes_df.select(key))
    return (
        replace(blocked_order, large_table=large_keys_df)
        if large_keys_df.count() <= MAX_BROADCAST_KEYS
        else blocked_order
    )


def order_by_range(
    rows: DataFrame, key: Sequence[str], sort_by: Sequence[str], n_rows: int = 0
) -> tuple[DataFrame, Ordering]:
    """Order by arbitrary columns, such as a timestamp and an ID; return the partitioned rows and their ordering.

    A block holds a key's rows within one range partition, so tasks are balanced for any distribution.
    Range boundaries are randomly sampled, so the rows are checkpointed to keep blocks and positions
    stable across task retries. If given, ``n_rows`` is an upper bound on the row count, used to limit
    partition size.
    """
    n_tasks = required_task_count(rows.sparkSession, n_rows)
    partitioned_df = (
        rows.repartitionByRange(n_tasks, *key, *sort_by)
        if n_tasks
        else rows.repartitionByRange(*key, *sort_by)
    )
    partitioned_df = partitioned_df.sortWithinPartitions(*key, *sort_by)
    indexed_df = partitioned_df.selectExpr(
        "*", "spark_partition_id() AS _range", "monotonically_increasing_id() AS _place"
    )
    checkpointed_df = checkpoint(indexed_df)
    n_partitions = max(1, checkpointed_df.rdd.getNumPartitions())
    return checkpointed_df, _RangeOrdering(
        tuple(key), "_place", {"_range": None}, max_blocks=n_partitions
    )


class _RangeOrdering(Ordering):
    def join_blocks(self, rows: DataFrame, per_block_df: DataFrame) -> DataFrame:
        """Keep each range in its own partition and broadcast-join the cross-block values.

        Only keys that cross a range boundary need these values, so the broadcast table has at most
        two rows per partition.
        """
        return rows.repartitionById(self.max_blocks, "_range").join(
            broadcast(per_block_df), self.block, "left"
        )

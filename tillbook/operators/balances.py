"""Compute running balances, rejecting overdrafts.

Whether a withdrawal succeeds depends on the exact balance before it, so the balance is a fold that
no window function can express and that cannot be regrouped without changing floating-point rounding.
It is parallelised in two ways:

* A registration resets the balance, so a session's periods between registrations are independent.
* For a period that spans several blocks, only its amounts, packed into arrays per block, pass
  through a sequential step that finds each block's opening balance. All blocks then run in parallel.

A sequential task handles at most ``BLOCKS_PER_ROUND`` blocks of a period. Longer periods run in
rounds, each written to storage before the next begins, so losing an executor costs one round.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tillbook.functions.sql import columns, to_aliased_columns, when
from tillbook.operators.ordering import BEFORE, Ordering, required_task_count
from tillbook.sources.workspace import new_workspace_path

BLOCKS_PER_ROUND = 4096

_FOLD_INPUTS = ["opening", "growth", "movement"]

# Pickle the fold functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_carried_balance(df: DataFrame, order: Ordering) -> DataFrame:
    """Add ``carried``, the running balance before each row.

    The fold consumes and drops these columns of ``df``:

    * ``period``: rows with the same key and period share one running balance.
    * ``opening``: the period's opening balance.
    * ``growth``: a factor by which the balance is multiplied first.
    * ``movement``: an amount that is then added, unless the balance would fall below zero.
    """
    # Spark elides this shuffle if a window has already partitioned by block. It must come before
    # the join, because AQE may split the join's own shuffle partitions in the middle of a block.
    df = order.staged(order.cut(df))
    df = (
        order.spread(df)
        if required_task_count(df.sparkSession, order.n_rows)
        else df.repartition(*order.block)
    )
    if order.levels:
        df = order.join_blocks(df, _block_opening_balances(df, order))
        opening_expr = "IF(period = _relayed.period, _relayed.carried, opening)"
        df = df.withColumns(columns(opening=opening_expr)).drop("_relayed")
    sorted_df = df.sortWithinPartitions(*order.block, order.position)
    fold = partial(_fold_rows, [*order.block, "period"])
    return sorted_df.mapInArrow(fold, _folded_schema(sorted_df, "carried")).drop(
        "period", *order.levels
    )


def _block_opening_balances(df: DataFrame, order: Ordering) -> DataFrame:
    """Return the period and opening balance of each block that continues a period from an earlier block."""
    period_order = order.within("period")
    step_expr = when(
        "growth != 1 OR movement != 0", f"struct({order.position}, growth, movement)"
    )
    segments = (
        order.only_large(df)
        .groupBy(*period_order.block)
        .agg(
            *to_aliased_columns(
                opening="first(opening)", steps=f"sort_array(collect_list({step_expr}))"
            )
        )
        .selectExpr(*period_order.block, "opening", "steps.growth", "steps.movement")
    )
    if order.max_blocks <= BLOCKS_PER_ROUND:
        propagated_df = _propagate_balances(segments, period_order).filter("_place > 1")
    else:
        propagated_df = _propagate_balances_in_rounds(segments, period_order).filter(
            "_earlier > 0"
        )
    return propagated_df.selectExpr(*order.block, "struct(period, carried) AS _relayed")


def _propagate_balances(segments: DataFrame, period_order: Ordering) -> DataFrame:
    """Fold each period's per-block segments in order, adding their opening (``carried``) and ``closing`` balances."""
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(period_order.key)} ORDER BY {', '.join(period_order.levels)})"
    sorted_df = segments.selectExpr(
        "*", f"{row_number_expr} AS _place"
    ).sortWithinPartitions(*period_order.block)
    return sorted_df.mapInArrow(
        _fold_pieces, _folded_schema(sorted_df, "carried", "closing")
    )


def _propagate_balances_in_rounds(
    segments: DataFrame, period_order: Ordering
) -> DataFrame:
    """Propagate balances for all periods in rounds, each starting from the previous round's closing balances."""
    spark = segments.sparkSession
    staging_dir = new_workspace_path(spark, "relay")
    numbered_df = period_order.of_blocks.running(segments, _earlier=BEFORE.count())
    rounds_df = numbered_df.selectExpr("*", f"_earlier DIV {BLOCKS_PER_ROUND} AS leg")
    rounds_df.repartition("leg", *period_order.key).write.partitionBy("leg").parquet(
        f"{staging_dir}/pieces"
    )
    rounds_df = spark.read.schema(rounds_df.schema).parquet(f"{staging_dir}/pieces")
    output_paths = []
    for round_index in range(
        rounds_df.selectExpr("coalesce(max(leg), 0) + 1").first()[0]
    ):
        current_df = rounds_df.filter(f"leg = {round_index}").drop("leg")
        if output_paths:
            closing_df = spark.read.parquet(output_paths[-1]).filter(
                f"_place = {BLOCKS_PER_ROUND}"
            )
            current_df = current_df.drop("opening").join(
                closing_df.selectExpr(*period_order.key, "closing AS opening"),
                list(period_order.key),
            )
        output_paths.append(f"{staging_dir}/leg-{round_index}")
        _propagate_balances(current_df, period_order).write.parquet(output_paths[-1])
    return spark.read.parquet(*output_paths)


def _folded_schema(df: DataFrame, *balance_columns: str) -> StructType:
    passthrough_fields = [
        field for field in df.schema if field.name not in _FOLD_INPUTS
    ]
    return StructType(
        passthrough_fields
        + [StructField(name, DoubleType()) for name in balance_columns]
    )


def _run(
    balance: float,
    growths: list[float],
    movements: list[float],
    balances_before: list[float],
) -> float:
    """Apply each step, appending the balance before it to ``balances_before``, and return the final balance."""
    for growth, movement in zip(growths, movements):
        balances_before.append(balance)
        balance *= growth
        if not balance + movement < 0:
            balance += movement
    return balance


def _closing_balance(
    balance: float, growths: np.ndarray, movements: np.ndarray
) -> float:
    """Return the final balance. Until the first overdraft or growth, NumPy's cumulative sum adds in the loop's order."""
    with np.errstate(over="ignore", invalid="ignore"):
        cumulative_sums = np.add.accumulate(np.append(balance, movements))
    prefix_length = np.append((cumulative_sums[1:] < 0) | (growths != 1), True).argmax()
    balance = float(cumulative_sums[prefix_length])
    for growth, movement in zip(
        growths[prefix_length:].tolist(), movements[prefix_length:].tolist()
    ):
        balance *= growth
        if not (new_balance := balance + movement) < 0.0:
            balance = new_balance
    return balance


def _fold_rows(
    piece_columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fold sorted rows, resetting to ``opening`` whenever ``piece_columns`` change. A segment may span batches."""
    balance, previous_key = 0.0, None
    for batch in filter(len, batches):
        segment_keys = np.column_stack([batch[name] for name in piece_columns])
        boundaries = (
            np.flatnonzero((segment_keys[1:] != segment_keys[:-1]).any(axis=1)) + 1
        )
        openings, growths, movements = (
            np.asarray(batch[name]).tolist() for name in _FOLD_INPUTS
        )
        carried = []
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            if start or not np.array_equal(segment_keys[0], previous_key):
                balance = openings[start]
            balance = _run(balance, growths[start:end], movements[start:end], carried)
        previous_key = segment_keys[-1]
        yield batch.drop_columns(_FOLD_INPUTS).append_column(
            "carried", pa.array(carried)
        )


def _fold_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold sorted segments whose steps are packed in arrays, resetting to ``opening`` at the start of each period."""
    balance = 0.0
    for batch in filter(len, batches):
        carried, closing = [], []
        for row_number, opening, *steps in zip(
            batch["_place"], *(batch[name] for name in _FOLD_INPUTS)
        ):
            carried.append(opening.as_py() if row_number.as_py() == 1 else balance)
            balance = _closing_balance(
                carried[-1], *(np.asarray(packed.values) for packed in steps)
            )
            closing.append(balance)
        output_batch = batch.drop_columns(_FOLD_INPUTS)
        yield output_batch.append_column("carried", pa.array(carried)).append_column(
            "closing", pa.array(closing)
        )

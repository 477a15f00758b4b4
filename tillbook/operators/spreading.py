"""Skew-safe operations that distribute long ranges and large groups across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.sql import to_aliased_columns, when
from tillbook.sources.workspace import checkpoint

CHUNK_SIZE = 4096


def explode_range(
    rows: DataFrame, output_col: str, start: str, end: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, stored in the bigint ``output_col``.

    Ranges are split into chunks and repartitioned before being exploded, which keeps the shuffle small
    and distributes long ranges across all tasks. If ``sort_by`` is given, it must uniquely identify a
    row, and the result is sorted by those columns and ``output_col``.
    """
    chunk_starts = when(
        f"{start} <= {end}", f"sequence(bigint({start}), bigint({end}), {CHUNK_SIZE}L)"
    )
    chunks_df = rows.selectExpr(
        "*", f"bigint({end}) AS _last", f"explode({chunk_starts}) AS _first"
    )
    if sort_by:
        # Range partitioning samples its input first, so checkpoint it to avoid computing it twice.
        chunks_df = checkpoint(chunks_df).repartitionByRange(
            _shuffle_partitions(rows), *sort_by, "_first"
        )
        chunks_df = chunks_df.sortWithinPartitions(*sort_by, "_first")
    else:
        chunks_df = chunks_df.repartition(_shuffle_partitions(rows))
    chunk_values = f"sequence(_first, least(_first + {CHUNK_SIZE - 1}, _last))"
    return chunks_df.selectExpr(
        *rows.columns, f"explode({chunk_values}) AS {output_col}"
    )


def with_group_totals(
    rows: DataFrame, key: Sequence[str], salt_by: str, **aggs: tuple[str, str]
) -> DataFrame:
    """Add aggregates over each row's non-null ``key``, like an unordered window but salted to avoid skew.

    Each aggregate is a pair of a function ('sum', 'min' or 'max') and an expression. ``salt_by`` is
    hashed to derive the salt, so it should be a column that varies within a large group.
    """
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({salt_by}), {_shuffle_partitions(rows)}) AS _salt"
    )
    partial_aggs = to_aliased_columns(
        **{name: f"{func}({expr})" for name, (func, expr) in aggs.items()}
    )
    final_aggs = [
        f"{func}({name}) OVER (PARTITION BY {', '.join(key)}) AS {name}"
        for name, (func, _) in aggs.items()
    ]
    totals_df = (
        salted_df.groupBy(*key, "_salt")
        .agg(*partial_aggs)
        .selectExpr(*key, "_salt", *final_aggs)
    )
    return salted_df.join(totals_df, [*key, "_salt"]).drop("_salt")


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

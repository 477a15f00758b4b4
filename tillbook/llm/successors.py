"""Pair each document with the next one by id, without an unpartitioned window."""

from pyspark.sql import DataFrame

from tillbook.functions.sql import literal_list
from tillbook.llm.frames import pack_columns, get_shuffle_partitions, unpack_columns

# The window buffers a whole block, so each block is limited to a fraction of a partition.
BLOCKS_PER_PARTITION = 4


def with_next_row(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add a ``next`` struct with the given columns of the next row by ``doc_id``, wrapping from last to first.

    The ids must be distinct and non-null, and are split into blocks at their quantiles. The first row of each
    block is replicated to the previous block (``guest = 1``), so one shuffle co-locates every row with its successor.
    """
    n_partitions = get_shuffle_partitions(docs)
    n_blocks = n_partitions * BLOCKS_PER_PARTITION
    quantiles = docs.approxQuantile(
        "doc_id", [k / n_blocks for k in range(n_blocks)], 0.1 / n_blocks
    )
    approx_blocks = docs.selectExpr(
        "doc_id", f"{_block(sorted(set(quantiles)) or [0])} AS block"
    )
    block_starts = sorted(
        min_id or 0
        for _, min_id in approx_blocks.groupBy("block").min("doc_id").collect()
    ) or [0]

    assigned = pack_columns(docs, "doc_id").selectExpr(
        "*", f"{_block(block_starts)} AS home"
    )
    replica_expr = f"explode(IF(doc_id = array({literal_list(block_starts)})[home], array(0, 1), array(0))) AS guest"
    replicated = assigned.selectExpr("*", replica_expr).selectExpr(
        "* EXCEPT (home)", f"pmod(home - guest, {len(block_starts)}) AS block"
    )
    next_fields = ", ".join(f"row.{name}" for name in column_names)
    next_expr = f"lead(struct({next_fields})) OVER (PARTITION BY block ORDER BY guest, doc_id) AS next"
    return unpack_columns(
        replicated.repartitionById(n_partitions, "block")
        .selectExpr("*", next_expr)
        .filter("guest = 0"),
        "next",
    )


def _block(bounds: list) -> str:
    """Build a SQL binary search for the index of the last of the sorted ``bounds`` that is at most ``doc_id``."""
    steps = [2**bit for bit in reversed(range(len(bounds).bit_length()))]
    bound_reached = f"get(array({literal_list(bounds)}), low + step) <= doc_id"
    return f"aggregate(array({literal_list(steps)}), 0, (low, step) -> IF({bound_reached}, low + step, low))"

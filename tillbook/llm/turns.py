"""Number the turns in conversations of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.llm.frames import skew_safe_join
from tillbook.operators.ordering import THROUGH, order_by_range
from tillbook.sources.workspace import stage

# Conversations with more turns than this are range-partitioned and numbered by several tasks.
MAX_WINDOW_TURNS = 4096


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, dropping null ids and filling null role or text with ''."""
    return turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )


def with_depth(
    turns: DataFrame, order_by: Sequence[str] = ("turn", "role", "text")
) -> DataFrame:
    """Add ``depth``, the 1-based row number within each ``conv_id``, sorted by ``order_by`` with nulls first."""
    depth_expr = f"bigint(row_number() OVER (PARTITION BY conv_id ORDER BY {', '.join(order_by)})) AS depth"
    long_conversations = stage(
        turns.groupBy("conv_id").count().filter(f"count > {MAX_WINDOW_TURNS}")
    )
    if long_conversations.isEmpty():
        return turns.selectExpr("*", depth_expr)
    flagged = skew_safe_join(
        turns, long_conversations, "conv_id", ", ".join(order_by), "left"
    )
    partitioned, ordering = order_by_range(
        flagged.filter("count IS NOT NULL"), ["conv_id"], order_by
    )
    long_with_depth = ordering.running(partitioned, depth=THROUGH.count()).select(
        *turns.columns, "depth"
    )
    return (
        flagged.filter("count IS NULL")
        .selectExpr(*turns.columns, depth_expr)
        .union(long_with_depth)
    )

"""Compute the exact diff of two large tables, shuffling only the parts that differ.

Rows are grouped into *ranges*, such as segments of a session. A range's digest is the sum of the
64-bit hashes of its rows, so it is independent of row order and partitioning. The ranges are the
leaves of a Merkle tree, positioned by the hash of their key, and a node's digest is the sum of its children's.

Two trees are compared top-down, checking only the children of mismatched nodes at each level. Traversal
stops when there are too many mismatches to broadcast. All rows under the last broadcastable set of nodes
are then compared individually, so stopping early affects performance but not correctness.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillbook.functions.sql import to_aliased_columns
from tillbook.operators.ordering import MAX_BROADCAST_KEYS
from tillbook.sources.workspace import stage

# Length of the range hash prefix that identifies a node at each level, from the top to the leaves.
LEVEL_PREFIX_BITS = (10, 20, 64)


@dataclass(frozen=True)
class TableVersion:
    """One version of a table: its ``rows`` and their ``tree`` from ``build_merkle_tree``."""

    rows: DataFrame
    tree: DataFrame


def build_merkle_tree(rows: DataFrame, range_key: str) -> DataFrame:
    """Return each node's ``level``, ``node`` and ``digest``. ``range_key`` lists the expressions identifying a row's range.

    Requires one table scan. Store the tree with the table so later comparisons can skip that scan.
    """
    # xxhash64 skips nulls, so add null flags to distinguish which column was null.
    hash_inputs = ", ".join(f"isnull(`{name}`), `{name}`" for name in rows.columns)
    digest = to_aliased_columns(
        digest=f"sum(CAST(xxhash64({hash_inputs}) AS decimal(28)))"
    )
    levels = [
        stage(
            rows.groupBy(*to_aliased_columns(node=f"xxhash64({range_key})")).agg(
                *digest
            )
        )
    ]
    for bits in reversed(LEVEL_PREFIX_BITS[:-1]):
        levels.insert(
            0,
            levels[0]
            .groupBy(*to_aliased_columns(node=_ancestor("node", bits)))
            .agg(*to_aliased_columns(digest="sum(digest)")),
        )
    return reduce(
        DataFrame.union,
        (
            nodes.selectExpr(f"{bits} AS level", "*")
            for bits, nodes in zip(LEVEL_PREFIX_BITS, levels)
        ),
    )


def find_diff_candidates(
    old: TableVersion, new: TableVersion, range_key: str
) -> tuple[DataFrame, DataFrame]:
    """Return each version's rows under the deepest broadcastable set of mismatched nodes. Neither table is shuffled."""
    suspects = None
    for bits in LEVEL_PREFIX_BITS:
        signed_digests = (
            old.tree.selectExpr("level", "node", "-digest AS digest")
            .unionByName(new.tree)
            .filter(f"level = {bits}")
        )
        digest_deltas = (
            _filter_under_nodes(signed_digests, "node", suspects)
            .groupBy("node")
            .agg(*to_aliased_columns(gap="sum(digest)"))
        )
        mismatched_nodes = stage(
            digest_deltas.filter("gap != 0").selectExpr("node AS _suspect")
        )
        if (n_mismatches := mismatched_nodes.count()) > MAX_BROADCAST_KEYS:
            break
        if not n_mismatches:
            return old.rows.limit(0), new.rows.limit(0)
        suspects = bits, mismatched_nodes
    return _filter_under_nodes(
        old.rows, f"xxhash64({range_key})", suspects
    ), _filter_under_nodes(new.rows, f"xxhash64({range_key})", suspects)


def difference(
    old: TableVersion, new: TableVersion, key: Sequence[str], range_key: str
) -> DataFrame:
    """Return the distinct rows found in only one version, with ``side`` set to 'old' or 'new'.

    ``change`` is 'changed' if the other version has a different row for the same ``key``, else 'removed' or 'added'.
    Comparison is null-safe, and NaN equals NaN. Rows with the same key must belong to the same range.
    """
    old_rows, new_rows = find_diff_candidates(old, new, range_key)
    combined_df = old_rows.selectExpr("*", "'old' AS side").unionByName(
        new_rows.selectExpr("*", "'new' AS side")
    )
    # A single aggregation gives the symmetric difference and deduplicates map-side, before the shuffle.
    presence_df = combined_df.groupBy(old_rows.columns).agg(
        *to_aliased_columns(_in_old="any(side = 'old')", _in_new="any(side = 'new')")
    )
    key_in_both = " AND ".join(
        f"any({side}) OVER (PARTITION BY {', '.join(key)})"
        for side in ("_in_old", "_in_new")
    )
    change_expr = f"CASE WHEN {key_in_both} THEN 'changed' WHEN _in_old THEN 'removed' ELSE 'added' END"
    diff_columns = to_aliased_columns(
        side="IF(_in_old, 'old', 'new')", change=change_expr
    )
    return presence_df.filter("_in_old != _in_new").select(
        *diff_columns, *old_rows.columns
    )


def _filter_under_nodes(
    rows: DataFrame, place: str, suspects: tuple[int, DataFrame] | None
) -> DataFrame:
    if suspects is None:
        return rows
    bits, nodes = suspects
    return rows.join(
        broadcast(nodes), expr(f"{_ancestor(place, bits)} = _suspect"), "left_semi"
    )


def _ancestor(place: str, bits: int) -> str:
    return f"({place} & {-(2 ** (64 - bits))}L)"

"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame

from tillbook.functions.sql import to_aliased_columns
from tillbook.operators.spreading import with_group_totals
from tillbook.sources.workspace import stage_coalesced

_SYMMETRIC_EDGES = "inline(array(struct(node, root AS neighbour), struct(root AS node, node AS neighbour)))"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given edges from a ``node`` to a smaller ``root``.

    The minimum node itself has no output row.
    """
    edges = stage_coalesced(edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = stage_coalesced(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    symmetric_edges = edges.selectExpr(_SYMMETRIC_EDGES)
    edges_with_min = with_group_totals(
        symmetric_edges, ["node"], "neighbour", lowest=("min", "least(node, neighbour)")
    )
    return (
        edges_with_min.filter("neighbour > node")
        .selectExpr("neighbour AS node", "lowest AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = with_group_totals(edges, ["node"], "root", lowest=("min", "root"))
    return edges_with_min.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        edges.selectExpr(_SYMMETRIC_EDGES)
        .groupBy("node")
        .agg(*to_aliased_columns(degree="count(*)", lowest="min(neighbour)"))
    )
    return degrees.filter("lowest < node AND degree > 1").isEmpty()

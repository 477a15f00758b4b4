"""Exact Jaccard similarity self-join on word shingles, with linked documents grouped into connected components.

1. Represent each document as a short list of its shared shingle bundles, rarest first.
2. Collapse *equivalent* documents (same list and size, such as exact duplicates) into one representative.
3. In hot spots with thousands of lists, run a linear-time first pass to find *clusters* (the ``circle``
   column): lists that need no pairwise comparison because the result is already known.
4. Join all remaining candidate pairs using prefix trees, one tile at a time.
5. Merge the tile and cluster results with connected components.

There are no false negatives. A cluster of g near duplicates with f other candidates takes about g * f comparisons.
"""

from pyspark.sql import DataFrame

from tillbook.functions.sql import columns, to_aliased_columns, when
from tillbook.llm.expressions import record, total
from tillbook.llm.frames import (
    pack_columns,
    skew_safe_join,
    deduplicate_by_key,
    unpack_columns,
)
from tillbook.llm.shared_shingles import shared_bundles
from tillbook.llm.tiles import find_hot_anchors, link_across_clusters, link_hot_anchors
from tillbook.operators.components import connected_components
from tillbook.operators.spreading import with_group_totals
from tillbook.sources.workspace import stage_coalesced

_LINK_AGGREGATIONS = {"root": "min(root)", "n_links": "sum(n_links)"}


def find_similarity_groups(
    docs: DataFrame, width: int = 5, percent: int = 75, count_links: bool = True
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the lowest id in its connected
    component) and, if ``count_links`` is set, ``n_links``. Skipping the counts is much faster for large groups
    of loosely matching near duplicates. Shingles are compared by hash, using 55 bits for the smallest corpus
    and 64 for a large one. A ``text`` with fewer than ``width`` words is a single shingle. Null or blank
    texts have no shingles and never match. Long texts are not truncated.

    Rows are deduplicated by id, keeping the greatest text, and rows with a null id are dropped.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100.")
    is_candidate = f"shared > 0 AND 100 * shared >= {percent} * size"
    signature = record(rarest="bundles[0].bundle", digest="xxhash64(size, bundles)")
    texts = deduplicate_by_key(
        docs.select(docs["doc_id"].cast("bigint"), "text"), "doc_id", "text"
    )
    with shared_bundles(texts, width) as doc_bundles:
        with_shared_counts = doc_bundles.withColumns(
            columns(shared=total("bundles.weight"))
        )
        doc_signatures = stage_coalesced(
            with_shared_counts.selectExpr(
                "*", f"{when(is_candidate, signature)} AS likeness"
            )
        )

    aggregations = to_aliased_columns(
        node="min(doc_id)", n_twins="count(*)", bundles="first(bundles)"
    )
    representatives = stage_coalesced(
        doc_signatures.filter("likeness IS NOT NULL")
        .groupBy("likeness", "size", "shared")
        .agg(*aggregations)
    )
    links = stage_coalesced(_find_links(representatives, percent, count_links))
    components = stage_coalesced(_link_equivalent_docs(representatives, links, percent))
    groups = skew_safe_join(
        doc_signatures, components, "likeness", "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each group from ``find_similarity_groups``, with all its columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicate_ids = (
        find_similarity_groups(docs, width, percent, count_links=False)
        .filter("component_id != doc_id")
        .select("doc_id")
    )
    return unpack_columns(
        skew_safe_join(
            pack_columns(docs, "doc_id"),
            stage_coalesced(duplicate_ids),
            "doc_id",
            how="left_anti",
        )
    )


def _find_links(
    representatives: DataFrame, percent: int, count_links: bool
) -> DataFrame:
    """Return ``node``, ``root`` and ``n_links`` rows that together connect all linked nodes.

    Nodes connected by the first pass form a cluster. With ``count_links``, each cluster is reduced to a
    clique so that every link is counted.
    """
    hot_anchors = stage_coalesced(find_hot_anchors(representatives, percent))
    if hot_anchors.isEmpty():
        return link_across_clusters(
            representatives.selectExpr("*", "bigint(NULL) AS circle"), percent
        )
    initial_links = stage_coalesced(
        link_hot_anchors(representatives, hot_anchors, percent)
    )
    clusters = stage_coalesced(
        _propagate_min_roots(initial_links)
        .groupBy("node")
        .agg(*to_aliased_columns(**_LINK_AGGREGATIONS))
    )
    if count_links:
        clusters = stage_coalesced(
            _find_cliques(
                _join_initial_components(representatives, clusters, "inner"), percent
            )
        )
    return link_across_clusters(
        _join_initial_components(representatives, clusters, "left"), percent
    ).unionByName(clusters)


def _join_initial_components(
    representatives: DataFrame, clusters: DataFrame, how: str
) -> DataFrame:
    return skew_safe_join(
        representatives, clusters.selectExpr("node", "root AS circle"), "node", how=how
    )


def _find_cliques(members: DataFrame, percent: int) -> DataFrame:
    """Return ``root`` and ``n_links`` for the members of each cluster that are guaranteed to form a clique.

    A cluster's core is the set of bundles present in a majority of its members, so it is less than twice their
    average size. Two sets containing a and b of the core's c shingles share at least a + b - c. A member is
    kept if its half of that lower bound covers its half of the overlap required for a link.
    """
    cluster_sizes = stage_coalesced(
        members.groupBy("circle").agg(*to_aliased_columns(n_members="count(*)"))
    )
    member_cols = ["circle", "node", "n_twins", "size"]
    member_bundles = members.selectExpr(*member_cols, "inline(bundles)").withColumns(
        columns(part="struct(circle, bundle)")
    )
    bundle_counts = skew_safe_join(
        member_bundles.groupBy("circle", "part", "weight").count(),
        cluster_sizes,
        "circle",
        "part",
    )
    core_bundles = bundle_counts.filter("2 * count > n_members").selectExpr(
        "part", "sum(weight) OVER (PARTITION BY circle) AS core"
    )

    overlaps = skew_safe_join(
        member_bundles, stage_coalesced(core_bundles), "part", "node"
    ).groupBy(*member_cols, "core")
    meets_overlap_bound = (
        f"{100 + percent} * (2 * in_core - core) >= {2 * percent} * size"
    )
    clique_members = stage_coalesced(
        overlaps.agg(*to_aliased_columns(in_core="sum(weight)")).filter(
            meets_overlap_bound
        )
    )
    cliques = with_group_totals(
        clique_members,
        ["circle"],
        "node",
        root=("min", "node"),
        n_docs=("sum", "n_twins"),
    )
    return cliques.selectExpr("node", "root", "n_docs - n_twins AS n_links")


def _propagate_min_roots(links: DataFrame) -> DataFrame:
    """Append a row for each node with the lowest ``root`` reachable through ``links``."""
    roots = connected_components(links.filter("node != root").select("node", "root"))
    return links.unionByName(roots, allowMissingColumns=True)


def _link_equivalent_docs(
    representatives: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Return ``root`` and ``n_links`` for each signature (``likeness``) that has links.

    Equivalent documents link to each other only if they meet the similarity threshold.
    """
    internal_links_expr = f"IF(100 * shared >= {percent} * (2 * size - shared), n_twins - 1, 0) AS n_links"
    all_links = representatives.selectExpr(
        "node", "node AS root", internal_links_expr, "likeness"
    )
    all_links = all_links.unionByName(
        _propagate_min_roots(links), allowMissingColumns=True
    )
    return (
        all_links.groupBy("node")
        .agg(*to_aliased_columns(likeness="max(likeness)", **_LINK_AGGREGATIONS))
        .filter("n_links > 0")
        .drop("node")
    )

"""Cluster near-duplicates using HyperMinHash LSH, verifying every match against the full shingle sets.

1. Documents with identical sets collapse into one *node*. Nodes whose sketches agree in a band share a *bucket*.
2. Each node is assigned to a *block* of its largest bucket, and nodes are compared within each block. A few
   nodes are replicated across blocks to connect a large cluster, so such a cluster takes linear time.
3. A bucket whose nodes are now all connected is resolved. In the others, nodes of different components are
   compared in a *tile* for their pair of blocks, only once regardless of how many buckets they share.
4. An unresolved hot bucket, such as one caused by a widely quoted passage, is first split by rare
   shingles (prefix filtering), which cannot separate two matching texts.

Bucket sizes are never capped and candidate pairs are never materialised.
"""

from pyspark.sql import DataFrame

from tillbook.functions.sql import to_aliased_columns, when
from tillbook.llm.batches import sanitise_text
from tillbook.llm.frames import (
    pack_columns,
    skew_safe_join,
    deduplicate_by_key,
    unpack_columns,
)
from tillbook.llm.hyper_minhash import HyperMinHash
from tillbook.llm.sketch_tiles import Linking
from tillbook.operators.components import connected_components
from tillbook.sources.workspace import stage, stage_coalesced

# Target weight per block. A node's weight is its shingle count plus a fixed overhead, which also bounds nodes per block.
BLOCK_WEIGHT = 2**19
NODE_WEIGHT = 512

# A bucket with more than CROWD_NODES nodes is hot. One in NODES_PER_GUEST of them is replicated to one of its blocks.
CROWD_NODES = 64
NODES_PER_GUEST = 64

# Nodes in the same block and component are assigned to tiles as one group.
_GROUP_KEY = ["block", "component"]


def minhash_clusters(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    layout: HyperMinHash = HyperMinHash(),
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns for each ``doc_id``: ``n_shingles``, ``component_id`` (the lowest id in its connected component)
    and ``kept`` (whether it has that lowest id). Shingles are compared by 64-bit hashes. There are no false
    positives, and a match exactly at the threshold is missed with a probability of about ``layout.max_miss``.

    A ``text`` shorter than ``width`` words is one shingle, a null or blank one has none and matches nothing,
    and long ones are never truncated. Rows are deduplicated by id, keeping the greatest text, and rows with
    a null id are dropped. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100.")
    linker = Linking(width, percent, layout)
    texts = deduplicate_by_key(
        docs.select(docs["doc_id"].cast("bigint"), "text"), "doc_id", "text"
    )
    texts = texts.select(
        texts["doc_id"].alias("node"), sanitise_text("text").alias("text")
    )
    signatures = stage(linker.banded(texts))
    node_aggs = to_aliased_columns(
        node="min(node)", n_copies="count(*)", bands="first(bands)"
    )
    nodes = stage_coalesced(
        signatures.filter("size > 0").groupBy("digest", "size").agg(*node_aggs)
    )

    members = _drop_singleton_buckets(
        nodes.selectExpr("node", "size", "explode(bands) AS bucket")
    )
    roots = _find_component_roots(stage(members), texts, linker)
    duplicate_nodes = nodes.join(roots, "node", "left").filter(
        "n_copies > 1 OR root IS NOT NULL"
    )
    clusters = stage_coalesced(
        duplicate_nodes.selectExpr("digest", "coalesce(root, node) AS root")
    )
    return (
        skew_safe_join(signatures, clusters, "digest", "node", "left")
        .selectExpr(
            "node AS doc_id",
            "size AS n_shingles",
            "coalesce(root, node) AS component_id",
        )
        .selectExpr("*", "doc_id = component_id AS kept")
    )


def deduplicate_by_minhash(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    layout: HyperMinHash = HyperMinHash(),
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each of the ``minhash_clusters``, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicate_ids = stage_coalesced(
        minhash_clusters(docs, width, percent, layout)
        .filter("NOT kept")
        .select("doc_id")
    )
    return unpack_columns(
        skew_safe_join(
            pack_columns(docs, "doc_id"), duplicate_ids, "doc_id", how="left_anti"
        )
    )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets with more than one member, adding the bucket size as ``count``."""
    shared_buckets = stage_coalesced(
        members.groupBy("bucket").count().filter("count > 1")
    )
    return skew_safe_join(members, shared_buckets, "bucket", "node")


def _find_component_roots(
    members: DataFrame, texts: DataFrame, linker: Linking
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the lowest node in its connected component."""
    primary_buckets = stage_coalesced(
        members.groupBy("node", "size").agg(
            *to_aliased_columns(bucket="max(struct(count, bucket)).bucket")
        )
    )
    node_features = stage(
        linker.described(texts.join(primary_buckets, "node", "left_semi"))
    )
    primaries, replicas = _assign_blocks(members, primary_buckets)
    tile_members = primaries.union(replicas).selectExpr(
        "block AS tile", "node", "node AS side", "node AS component"
    )
    roots = connected_components(linker.links(tile_members, node_features))

    assignments = primaries.join(roots, "node", "left")
    assignments = stage_coalesced(
        assignments.selectExpr(
            "node", "crowd", "block", "coalesce(root, node) AS component"
        )
    )
    members = skew_safe_join(members, assignments, "node")
    unresolved = _unresolved_groups(members)
    hot_buckets = stage_coalesced(
        unresolved.filter(f"n_nodes > {CROWD_NODES}").select("bucket").distinct()
    )
    if not hot_buckets.isEmpty():
        rebucketed = _rebucket_by_rare_shingles(
            skew_safe_join(members, hot_buckets, "bucket", "node"),
            node_features,
            linker.percent,
        )
        unresolved = unresolved.filter(f"n_nodes <= {CROWD_NODES}").union(
            _unresolved_groups(skew_safe_join(rebucketed, assignments, "node"))
        )
    if unresolved.isEmpty():
        return roots
    tile_members = assignments.join(
        _assign_groups_to_tiles(unresolved), _GROUP_KEY
    ).selectExpr("tile", "node", "block AS side", "component")
    return connected_components(roots.union(linker.links(tile_members, node_features)))


def _assign_blocks(members: DataFrame, homes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the primary and replica block assignments, each as rows of ``node``, ``crowd`` and ``block``.

    ``homes`` holds each node's primary bucket. Overlapping hot buckets share a ``crowd`` id, and every other
    bucket has its own. Within a ``crowd``, nodes are ordered by primary bucket and split into contiguous
    blocks, so that few block pairs need comparing later.
    """
    hot_members = members.filter(f"count > {CROWD_NODES}")
    overlaps = skew_safe_join(
        hot_members, homes.selectExpr("node", "bucket AS home"), "node"
    ).filter("bucket != home")
    bucket_roots = connected_components(
        overlaps.selectExpr(
            "greatest(bucket, home) AS node", "least(bucket, home) AS root"
        )
    )
    bucket_weights = homes.groupBy("bucket").agg(
        *to_aliased_columns(weight=f"sum(size + {NODE_WEIGHT})")
    )
    bucket_weights = bucket_weights.join(
        bucket_roots.toDF("bucket", "root"), "bucket", "left"
    ).selectExpr("*", "nvl(root, bucket) AS crowd")
    bucket_weights = stage_coalesced(
        bucket_weights.selectExpr(
            "*", "sum(weight) OVER (PARTITION BY crowd ORDER BY bucket) AS reach"
        )
    )

    def hash_to_blocks(nodes: DataFrame, hash_key: str) -> DataFrame:
        block_expr = f"xxhash64(crowd, (reach - pmod(xxhash64({hash_key}), weight)) DIV {BLOCK_WEIGHT}) AS block"
        return skew_safe_join(nodes, bucket_weights, "bucket", "node").selectExpr(
            "node", "crowd", block_expr
        )

    sampled_members = hot_members.filter(
        f"pmod(xxhash64(node, bucket), {NODES_PER_GUEST}) = 0"
    )
    return hash_to_blocks(homes, "node"), hash_to_blocks(
        sampled_members, "bucket, node"
    )


def _unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the groups in buckets that span multiple blocks and components.

    Each row includes its bucket's ``n_nodes`` and largest component, ``main``.
    """
    groups = stage_coalesced(members.groupBy("bucket", *_GROUP_KEY).count())
    component_aggs = to_aliased_columns(
        count="sum(count)", low="min(block)", high="max(block)"
    )
    bucket_aggs = to_aliased_columns(
        n_nodes="sum(count)",
        main="max(struct(count, component)).component",
        is_mixed="count(*) > 1 AND min(low) < max(high)",
    )
    bucket_stats = (
        groups.groupBy("bucket", "component")
        .agg(*component_aggs)
        .groupBy("bucket")
        .agg(*bucket_aggs)
    )
    return stage(
        skew_safe_join(
            groups,
            stage_coalesced(bucket_stats.filter("is_mixed")),
            "bucket",
            ", ".join(_GROUP_KEY),
        )
    )


def _rebucket_by_rare_shingles(
    hot_members: DataFrame, node_features: DataFrame, percent: int
) -> DataFrame:
    """Split hot buckets by prefix filtering: one new bucket for each of a node's rarest shingles shared in its ``crowd``.

    A match needs an overlap of at least ``percent`` of each set, so the rarest shingle that two matching sets
    have in common falls in both prefixes. A node with too many unique shingles gets no bucket.
    """
    hot_features = node_features.join(
        stage_coalesced(hot_members.select("node", "crowd").distinct()), "node"
    )
    bucket_expr = (
        "explode(transform(shingles, shingle -> xxhash64(crowd, shingle))) AS bucket"
    )
    shared_shingles = _drop_singleton_buckets(
        hot_features.selectExpr("node", "size", bucket_expr)
    )
    ranked = shared_shingles.groupBy("node", "size").agg(
        *to_aliased_columns(
            rarest="sort_array(collect_list(struct(count, bucket))).bucket"
        )
    )
    prefix_length = (
        f"int(greatest(0, size(rarest) + 1 - (size * {percent} + 99) DIV 100))"
    )
    return stage_coalesced(
        ranked.selectExpr(
            "node", f"explode(slice(rarest, 1, {prefix_length})) AS bucket"
        )
    )


def _assign_groups_to_tiles(unresolved: DataFrame) -> DataFrame:
    """Assign each group a ``tile`` for every other block where its bucket may hold a different component.

    Blocks are paired before their groups are joined in, and a bucket's main component is never paired with itself.
    """
    groups = unresolved.selectExpr("*", "component = main AS is_main")
    block_key = ["bucket", "block", "is_main"]
    sole_component = to_aliased_columns(
        only=when("min(component) = max(component)", "min(component)")
    )
    bucket_blocks = stage_coalesced(groups.groupBy(*block_key).agg(*sole_component))
    non_main_blocks = bucket_blocks.filter("NOT is_main").selectExpr(
        "bucket", "block AS other", "only AS caller"
    )
    block_pairs = bucket_blocks.join(non_main_blocks, "bucket").filter(
        "block != other AND (only = caller) IS NOT TRUE"
    )
    both_directions = "array(struct(block, is_main, other), struct(other AS block, false AS is_main, block AS other))"
    paired_groups = groups.join(
        block_pairs.selectExpr("bucket", f"inline({both_directions})").distinct(),
        block_key,
    )
    tile_expr = "xxhash64(least(block, other), greatest(block, other)) AS tile"
    return stage_coalesced(paired_groups.selectExpr(*_GROUP_KEY, tile_expr).distinct())

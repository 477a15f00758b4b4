"""Partition bundle lists into tiles of bounded size and run a prefix-tree similarity join on each tile.

The join uses prefix filtering: the first common bundle of two similar lists is near the start of both.
Each list is replicated to the *anchors* (join keys) of the bundles in its prefix, and a pair is compared
at the anchor of its first common bundle. An anchor's lists are split into blocks. The first blocks are
*hubs*, which are paired with every block, one tile per pair; the others are paired only with the hubs.

A tile returns aggregates instead of pairs. For each ``node`` with links in the tile, it returns the
lowest connected node as ``root`` and the number of directly linked documents as ``n_links``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.functions.sql import columns, to_aliased_columns, when
from tillbook.llm.batches import map_batches, find_run_starts
from tillbook.llm.expressions import record, total
from tillbook.llm.frames import skew_safe_join
from tillbook.llm.trie import WeightedSets, find_similar_sets
from tillbook.sources.workspace import stage_coalesced

# A block holds about this many lists or this many bundles, whichever comes first.
BLOCK_LISTS = 512
BUNDLES_PER_BLOCK = 1 << 18

# An anchor with more blocks than this is a hot key: comparing all its block pairs would dominate the runtime.
CROWDED_BLOCKS = 4

_LINKS_SCHEMA = pa.schema(
    {"node": pa.int64(), "root": pa.int64(), "n_links": pa.int64()}
)


def find_hot_anchors(bundle_lists: DataFrame, percent: int) -> DataFrame:
    """Return each hot ``anchor`` with its ``n_blocks`` and ``centre``, the list with the most frequent shingles."""
    total_frequency = total("transform(bundles, each -> each.weight * each.n_holders)")
    aggregations = to_aliased_columns(
        n_blocks=_block_count("sum(load)"),
        centre=f"max_by(node, ({total_frequency} / size, node))",
    )
    return (
        _explode_anchors(bundle_lists, percent)
        .groupBy("anchor")
        .agg(*aggregations)
        .filter(f"n_blocks > {CROWDED_BLOCKS}")
    )


def link_hot_anchors(
    bundle_lists: DataFrame, hot_anchors: DataFrame, percent: int
) -> DataFrame:
    """Find a subset of the links at the staged ``hot_anchors`` in linear time, using one hub per anchor.

    The hub includes the centre, because near-duplicates may match only their original and not each other.
    """
    dealt = skew_safe_join(
        _explode_anchors(bundle_lists, percent), hot_anchors, "anchor", "node"
    )
    block = f"IF(node = centre, 0, {_hash_bucket('n_blocks')})"
    return _similarity_join(
        dealt.withColumns(columns(circle="node", n_hubs="1L", block=block)), percent
    )


def link_across_clusters(bundle_lists: DataFrame, percent: int) -> DataFrame:
    """Find all links except those within a cluster. ``circle`` is the cluster id, or null for an unclustered list.

    An anchor's largest cluster needs no self-join, so only the anchor's other lists are assigned to hubs.
    """
    exploded = _explode_anchors(bundle_lists, percent)
    cluster_stats = exploded.groupBy("anchor", "circle").agg(
        *to_aliased_columns(n_lists="count(*)", load="sum(load)")
    )
    largest_cluster = f"max({when('circle IS NOT NULL', 'struct(load, circle)')})"
    anchor_stats = cluster_stats.groupBy("anchor").agg(
        *to_aliased_columns(
            n_lists="sum(n_lists)", load="sum(load)", largest=largest_cluster
        )
    )
    n_hubs = _block_count("load - coalesce(largest.load, 0)")
    n_non_hubs = _block_count("coalesce(largest.load, 0)")
    layout_columns = to_aliased_columns(
        largest="largest.circle", n_hubs=n_hubs, n_blocks=f"{n_hubs} + {n_non_hubs}"
    )
    layouts = anchor_stats.filter(f"n_lists > 1 AND {n_hubs} > 0").select(
        "anchor", *layout_columns
    )

    dealt = skew_safe_join(exploded, stage_coalesced(layouts), "anchor", "node")
    block = f"IF(circle = largest, n_hubs + {_hash_bucket('n_blocks - n_hubs')}, {_hash_bucket('n_hubs')})"
    return _similarity_join(
        dealt.withColumns(columns(circle="coalesce(circle, node)", block=block)),
        percent,
    )


def _explode_anchors(bundle_lists: DataFrame, percent: int) -> DataFrame:
    """Return one row per list and distinct ``anchor`` in its prefix, with the ``load`` the list adds to a block."""
    in_prefix = f"100 * so_far.to_come >= {percent} * size"
    merge_expr = record(
        to_come="so_far.to_come - weight", length=f"so_far.length + int({in_prefix})"
    )
    prefix_length = f"aggregate(bundles.weight, {record(to_come='shared', length='0')}, (so_far, weight) -> {merge_expr}).length"
    load = f"least({BUNDLES_PER_BLOCK}, greatest({BUNDLES_PER_BLOCK // BLOCK_LISTS}, size(bundles))) AS load"
    return bundle_lists.selectExpr(
        "*",
        load,
        f"explode(array_distinct(slice(bundles.anchor, 1, {prefix_length}))) AS anchor",
    )


def _block_count(load: str) -> str:
    return f"ceil(({load}) / {BUNDLES_PER_BLOCK})"


def _hash_bucket(n_buckets: str) -> str:
    return f"pmod(xxhash64(node), {n_buckets})"


def _similarity_join(dealt: DataFrame, percent: int) -> DataFrame:
    return map_batches(
        _tiles(dealt),
        partial(_join_tiles, percent),
        "node bigint, root bigint, n_links bigint",
    )


def _tiles(dealt: DataFrame) -> DataFrame:
    """Return one row per tile, with the ``members`` of a hub (``stored``) and of a probe block, possibly the same."""
    paired = dealt.selectExpr(
        "*", "explode(sequence(0, IF(block < n_hubs, n_blocks, n_hubs) - 1)) AS other"
    )
    member = record(
        node="node",
        circle="circle",
        size="size",
        n_twins="n_twins",
        stored="block <= other",
        probes="block >= other",
        n_holders="bundles.n_holders",
        bundles="bundles.bundle",
        weights="bundles.weight",
        owned="transform(bundles.anchor, each -> each = anchor)",
    )
    tiles = paired.groupBy(
        "anchor",
        *to_aliased_columns(low="least(block, other)", high="greatest(block, other)"),
    )
    return tiles.agg(*to_aliased_columns(members=f"collect_list({member})")).select(
        "members"
    )


def _join_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        links = np.concatenate(
            [_join_tile(tile.values, percent) for tile in batch["members"]], axis=1
        )
        yield pa.record_batch(list(links), schema=_LINKS_SCHEMA)


def _join_tile(members: pa.StructArray, percent: int) -> np.ndarray:
    nodes, clusters, sizes, doc_counts, is_indexed, is_probe = (
        np.asarray(members.field(name))
        for name in ("node", "circle", "size", "n_twins", "stored", "probes")
    )
    frequencies, bundles, weights, owned = (
        np.asarray(members.field(name).flatten())
        for name in ("n_holders", "bundles", "weights", "owned")
    )
    order = np.lexsort((bundles, frequencies))
    run_starts = find_run_starts(bundles[order])
    elements = np.empty(len(bundles), np.intp)
    elements[order] = np.repeat(
        np.arange(len(run_starts)), np.diff(run_starts, append=len(bundles))
    )
    paths = np.split(elements, np.cumsum(members.field("bundles").value_lengths())[:-1])
    sets = WeightedSets(
        paths, sizes, weights[order[run_starts]], owned[order[run_starts]]
    )

    roots = nodes.copy()
    n_links = np.zeros(len(nodes), np.int64)
    for member, matches in find_similar_sets(
        sets, np.flatnonzero(is_indexed), np.flatnonzero(is_probe), percent
    ):
        matches = matches[clusters[matches] != clusters[member]]
        # A self-joined block finds every pair twice, so keep only one direction.
        matches = matches[matches < member] if is_probe[member] else matches
        n_links[member] += doc_counts[matches].sum()
        n_links[matches] += doc_counts[member]
        if (roots[matches] != roots[member]).any():
            roots_to_merge = np.unique(np.append(roots[matches], roots[member]))
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return np.stack([nodes, roots, n_links])[:, n_links > 0]

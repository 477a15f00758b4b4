"""Build a prefix trie of conversations to find shared prefixes and measure the text saved by deduplicating them.

The trie is built bottom-up by truncation peeling, which finds each node and aggregates its subtree in
the same pass. Conversations are encoded as paths of hashes and range-partitioned evenly, so a common
prefix, or a conversation with millions of duplicates, is spread across many tasks. Each task peels its
partition and leaves two paths open, and a final task peels those.

Depths are split into bands so that row size is bounded regardless of conversation length. Bands are
processed deepest first, and the nodes left over from one are merged with the conversations that end in the next.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.functions.sql import columns, to_aliased_columns
from tillbook.llm.batches import map_batches
from tillbook.llm.expressions import record
from tillbook.llm.frames import skew_safe_join, get_shuffle_partitions
from tillbook.llm.peeling import PEELED_SCHEMA, TOTALS, digest_ends, peel
from tillbook.llm.turns import normalize_turns, with_depth
from tillbook.sources.workspace import stage, stage_coalesced

NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()

_LEAF_TOTALS = dict.fromkeys(TOTALS, "0L") | {"conv_id": "conv_id", "n_convs": "1L"}
_CARRIED_TOTALS = {name: name for name in TOTALS} | {"carried": "1L"}


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, band_turns: int = 4096
) -> DataFrame:
    """Return one node per distinct conversation prefix, given rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A node's members are the conversations that start with its prefix. The root has depth 0 and no text.

    * ``conv_id`` (the lowest member id) and ``depth`` identify a node, and ``parent_conv_id`` identifies its parent.
    * ``n_convs`` counts its members, ``n_children`` its children and ``n_leaves`` the leaves of its subtree.
    * ``saved_tokens``: the UTF-8 bytes of text saved in its subtree by storing each shared turn once.
    * ``ends_sha256``: the digest of the conversation ids that end at the node, ascending and comma-separated.

    A null role or text is treated as empty, and turns of any length are compared by a 128-bit hash of both.
    Null turn numbers sort first, ties are broken by role and then text, and duplicate rows count as separate
    turns. Rows with a null ``conv_id`` and any other columns are ignored. Ids in ``conversations`` that have
    no turns end at the root. If there are no conversations, the result is empty and has no root.
    """
    segments = stage(_split_into_segments(normalize_turns(turns), band_turns))
    if conversations is not None:
        segments = segments.unionByName(_empty_conversations(conversations, segments))
    max_band = segments.selectExpr("coalesce(max(band), 0)").first()[0]
    band_results = []
    for band in range(max_band, -1, -1):
        band_segments = segments.where(f"band = {band}")
        paths = _segments_to_paths(band_segments.where("is_last"), _LEAF_TOTALS)
        if band_results:
            carried_totals = band_results[-1].where("kind = 'stump'").select(*TOTALS)
            paths = paths.union(
                _segments_to_paths(
                    band_segments.join(carried_totals, "conv_id"), _CARRIED_TOTALS
                )
            )
        range_results = _peel_paths(
            paths.repartitionByRange(get_shuffle_partitions(turns), "path", "conv_id"),
            band * band_turns,
        )
        open_paths = range_results.where("kind = 'strand'").repartition(1)
        band_results.append(
            range_results.union(
                _peel_paths(open_paths, band * band_turns, is_whole=True)
            )
        )
    return _resolve_open_nodes(reduce(DataFrame.union, band_results))


def with_last_turn(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the last turn's ``role`` and ``text`` to each node from ``build_prefix_trie``; both are null for the root."""
    return nodes.join(
        with_depth(normalize_turns(turns)).drop("turn"), ["conv_id", "depth"], "left"
    )


def _split_into_segments(turns: DataFrame, band_turns: int) -> DataFrame:
    """Split each conversation into one row per ``band``, with its ``path``, ``sizes`` and an ``is_last`` flag.

    A path's first step is the combined hash of all earlier bands. Text is shuffled only if needed to break ties.
    """
    has_ties = not turns.groupBy("conv_id", "turn").count().where("count > 1").isEmpty()
    sort_keys = ["turn", "role", "text"] if has_ties else ["turn"]
    hashes = to_aliased_columns(
        one="xxhash64(role, text)",
        other="xxhash64(-1, text, role)",
        size="bigint(octet_length(text))",
    )
    steps = with_depth(
        turns.select("conv_id", *sort_keys, *hashes), sort_keys
    ).withColumns(
        columns(
            one="xxhash64(depth, one)",
            other="xxhash64(other, depth)",
            band=f"(depth - 1) DIV {band_turns}",
        )
    )
    sorted_steps = (
        "sort_array(collect_list(struct(depth, array(one, other) AS step, size)))"
    )
    bands = steps.groupBy("conv_id", "band").agg(
        *to_aliased_columns(
            steps=sorted_steps, one="bit_xor(one)", other="bit_xor(other)"
        )
    )
    band_window = "OVER (PARTITION BY conv_id ORDER BY band)"
    prefix_hash = ", ".join(
        f"{hash_col} ^ bit_xor({hash_col}) {band_window}"
        for hash_col in ("one", "other")
    )
    return bands.selectExpr(
        "conv_id",
        "band",
        f"lead(band) {band_window} IS NULL AS is_last",
        f"concat(array({prefix_hash}), flatten(steps.step)) AS path",
        "array_prepend(steps.size, 0L) AS sizes",
    )


def _empty_conversations(conversations: DataFrame, segments: DataFrame) -> DataFrame:
    ids = conversations.selectExpr("bigint(conv_id) AS conv_id").dropna().distinct()
    root_columns = to_aliased_columns(
        band="0L", is_last="true", path="array(0L, 0L)", sizes="array(0L)"
    )
    return stage_coalesced(
        ids.join(segments, "conv_id", "left_anti").select("conv_id", *root_columns)
    )


def _segments_to_paths(segments: DataFrame, totals: dict[str, str]) -> DataFrame:
    """Convert each segment to a path with a single ``marks`` entry that attaches ``totals`` to its last level."""
    mark = record(level="size(sizes) - 1L", **totals)
    return segments.selectExpr("conv_id", "path", "sizes", f"array({mark}) AS marks")


def _peel_paths(paths: DataFrame, root_depth: int, is_whole: bool = False) -> DataFrame:
    sorted_paths = paths.sortWithinPartitions("path", "conv_id").select(
        "path", "sizes", "marks"
    )
    return stage(
        map_batches(
            sorted_paths,
            partial(peel, root_depth, is_whole),
            from_arrow_schema(PEELED_SCHEMA),
        )
    )


def _resolve_open_nodes(peeled: DataFrame) -> DataFrame:
    """Return the nodes, filling in parent ids and digests that were unknown while a node or its parent was open."""
    nodes = peeled.where("kind = 'node'")
    parents = stage_coalesced(
        nodes.where("key IS NOT NULL").selectExpr(
            "key AS parent_key", "conv_id AS lowest"
        )
    )
    id_runs = peeled.where("kind = 'ends'").select("key", "conv_id", "ids")
    sorted_runs = id_runs.repartition("key").sortWithinPartitions("key", "conv_id")
    digests = stage(
        map_batches(sorted_runs, digest_ends, "key binary, ends_sha256 string").toDF(
            "key", "digest"
        )
    )
    with_parents = skew_safe_join(
        nodes, parents, "parent_key", "conv_id, depth", "left"
    )
    with_digests = skew_safe_join(
        with_parents, digests, "key", "conv_id, depth", "left"
    )
    resolved_columns = columns(
        parent_conv_id="coalesce(lowest, parent_conv_id)",
        ends_sha256="coalesce(digest, ends_sha256)",
    )
    return with_digests.withColumns(resolved_columns).select(NODE_COLUMNS)

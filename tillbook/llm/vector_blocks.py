"""Inner-product range search over labelled integer vectors, stored as Parquet blocks in Hilbert order.

Each block has a zone map with the minimum and maximum of every dimension and of the label. Interval
arithmetic on the zone map bounds an anchor's score against any vector in the block, so a search first
prunes blocks using only the zone maps. The bounds are exact, and so are the results.

Each task processes one *tile*: a group of anchors and a *shelf* (a range of blocks), each bounded in size
and contiguous on the Hilbert curve. Nothing is broadcast, and no vector is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.functions.sql import literal_list, to_aliased_columns
from tillbook.llm.batches import map_batches, unpack_matrix, pack_matrix
from tillbook.llm.frames import get_shuffle_partitions
from tillbook.llm.hilbert import hilbert_keys
from tillbook.operators.ordering import BEFORE, Ordering
from tillbook.sources.workspace import new_workspace_path, stage_coalesced

# Maximum number of vector components per anchor group and per shelf of blocks.
GROUP_COMPONENTS = 2**20
SHELF_COMPONENTS = 2**23

# Up to this many block ids are pushed down as a filter, so the Parquet reader skips the other blocks' row groups.
MAX_NAMED_BLOCKS = 1000

INT64_MAX = 2**63 - 1
_NO_SCORE = -INT64_MAX
_CURVE_BITS = 128
_SCORE_BATCH_SIZE = 512

# Block ids come from ``monotonically_increasing_id``, which stores the partition id above this many bits.
_PARTITION_SHIFT = 33
_ZONE_MAP_SCHEMA = "low binary, high binary, low_label bigint, high_label bigint"
_BLOCK_DATA_SCHEMA = "ids binary, labels binary, is_anchor binary, vectors binary"
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": 2**16,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class BoundingBox:
    """The bounding box of all vectors, defined by its ``low`` and ``high`` corners."""

    low: tuple[int, ...]
    high: tuple[int, ...]

    @property
    def max_score(self) -> int:
        """An upper bound on the absolute value of any inner product within the box, including its partial sums."""
        return sum(max(-low, high) ** 2 for low, high in zip(self.low, self.high))

    @property
    def stored_type(self) -> np.dtype:
        """The narrowest signed integer type that holds every component."""
        return np.min_scalar_type(min(*self.low, -1 - max(self.high), -1))

    def unpacked(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Unpack stored vectors into a matrix: float64 for faster multiplication when exact, otherwise int64."""
        matrix = unpack_matrix(vectors, self.stored_type).reshape(-1, len(self.low))
        return matrix.astype(np.float64 if self.max_score < 2**53 else np.int64)


@dataclass(frozen=True)
class BlockIndex:
    """The stored ``blocks``, one row per block, and the bounding box (``space``) of their vectors."""

    blocks: DataFrame
    space: BoundingBox
    n_partitions: int

    def anchors(self, n_mates: int) -> DataFrame:
        """Return each anchor's ``group``, ``anchor_id``, ``label``, ``vector`` and ``floor``.

        ``floor`` is a score reached by ``n_mates`` other same-label rows in the anchor's block, or the lower
        bound on all scores if there are too few such rows.
        """
        curve_order = Ordering((), "block", {"_partition": _PARTITION_SHIFT})
        counts = self.blocks.select("block", "n_anchors").filter("n_anchors > 0")
        offsets = curve_order.running(counts, n_earlier=BEFORE.sum("n_anchors")).select(
            "block", "n_earlier"
        )
        schema = (
            "group bigint, anchor_id bigint, label bigint, vector binary, floor bigint"
        )
        anchor_blocks = self.blocks.join(stage_coalesced(offsets), "block")
        return stage_coalesced(
            map_batches(
                anchor_blocks, partial(_extract_anchors, self.space, n_mates), schema
            )
        )

    def blocks_to_read(self, probes: DataFrame, same_label: bool) -> DataFrame:
        """For each ``group`` of ``probes``, return every ``block`` (and ``shelf``) that may match a score window."""
        zone_maps = self.blocks.selectExpr(
            f"explode(sequence(0L, {probes.selectExpr('coalesce(max(group), 0)').first()[0]}L)) AS group",
            f"shiftright(block, {_PARTITION_SHIFT}) AS part",
            *("block", "shelf", "low", "high", "low_label", "high_label"),
        )
        replicated_probes = probes.selectExpr(
            "*", f"explode(sequence(0L, {self.n_partitions - 1}L)) AS part"
        )
        plan_fn = partial(_plan_tile, self.space, same_label)
        return stage_coalesced(
            _apply_per_tile(
                replicated_probes,
                zone_maps,
                "part",
                plan_fn,
                "group bigint, shelf bigint, block bigint",
            )
        )

    def search(self, probes: DataFrame, same_label: bool, n_best: int) -> DataFrame:
        """Find the top ``n_best`` rows per anchor and score window, excluding the anchor itself.

        ``same_label`` selects whether rows must match the anchor's label or differ from it.
        ``probes`` are staged ``anchors``, each with the same number of windows, from ``lows`` to ``highs`` inclusive.
        Returns ``anchor_id``, ``window`` (0-based), ``vec_id``, ``score`` and ``rank``; ties go to the lower id.
        """
        scan_plan = self.blocks_to_read(probes, same_label)
        blocks = self.blocks
        block_ids = [
            block
            for (block,) in scan_plan.select("block")
            .distinct()
            .take(MAX_NAMED_BLOCKS + 1)
        ]
        if len(block_ids) <= MAX_NAMED_BLOCKS:
            blocks = blocks.filter(f"block IN ({literal_list([-1, *block_ids])})")
        candidates = _apply_per_tile(
            probes.join(scan_plan.select("group", "shelf").distinct(), "group"),
            blocks.join(scan_plan.drop("shelf"), "block"),
            "shelf",
            partial(_search_tile, self.space, same_label, n_best),
            "anchor_id bigint, window bigint, vec_id bigint, score bigint",
        )
        rank = "row_number() OVER (PARTITION BY anchor_id, window ORDER BY score DESC, vec_id) AS rank"
        return candidates.selectExpr("*", rank).filter(f"rank <= {n_best}")


def build_block_index(rows: DataFrame, block_rows: int = 1024) -> BlockIndex:
    """Index ``rows`` with a unique ``vec_id``, a ``label``, an integer ``vector`` and ``is_anchor``, all non-null.

    Shorter vectors are padded with trailing zeros. Raises ``ValueError`` if scores could overflow 64 bits.
    """
    space = _compute_bounding_box(rows)
    n_partitions = get_shuffle_partitions(rows)
    if space.max_score >= INT64_MAX:
        raise ValueError(
            "The inner products of these vectors may not fit into 64 bits. Choose a smaller scale."
        )
    keyed_schema = (
        "vec_id bigint, label bigint, is_anchor boolean, vector binary, key binary"
    )
    keyed_rows = map_batches(rows, partial(_with_curve_keys, space), keyed_schema)
    keyed_rows = keyed_rows.repartitionByRange(
        n_partitions, "key", "vec_id"
    ).sortWithinPartitions("key", "vec_id")
    packed_blocks = map_batches(
        keyed_rows,
        partial(_split_into_blocks, space, block_rows),
        f"{_ZONE_MAP_SCHEMA}, {_BLOCK_DATA_SCHEMA}, n_anchors bigint",
    )
    shelf_bits = (SHELF_COMPONENTS // (2 * block_rows * len(space.low))).bit_length()
    blocks = packed_blocks.selectExpr("*", "monotonically_increasing_id() AS block")
    blocks = blocks.selectExpr("*", f"shiftright(block, {shelf_bits}) AS shelf")

    spark = rows.sparkSession
    path = new_workspace_path(rows.sparkSession, "blocks")
    blocks.write.options(**_BLOCK_WRITE_OPTIONS).parquet(path)
    stored_blocks = spark.read.schema(blocks.schema).parquet(path)
    return BlockIndex(
        stored_blocks,
        space,
        1
        + (
            stored_blocks.selectExpr("coalesce(max(block), 0)").first()[0]
            >> _PARTITION_SHIFT
        ),
    )


def _compute_bounding_box(rows: DataFrame) -> BoundingBox:
    """Compute the bounding box, collecting one row per dimension to the driver. Missing components count as 0."""
    components = rows.selectExpr("posexplode(array_prepend(vector, 0L))")
    extents = sorted(
        components.groupBy("pos")
        .agg(*to_aliased_columns(n="count(*)", low="min(col)", high="max(col)"))
        .collect()
    )
    bounds = [
        (low, high) if n == extents[0].n else (low, high, 0)
        for _, n, low, high in extents[1:]
    ] or [(0,)]
    return BoundingBox(tuple(map(min, bounds)), tuple(map(max, bounds)))


def _apply_per_tile(
    probes: DataFrame, blocks: DataFrame, range_column: str, tile_fn, schema: str
) -> DataFrame:
    """Cogroup probes and blocks by ``group`` and ``range_column`` (a range of the curve) and apply ``tile_fn``.

    The partition count is fixed, because adaptive query execution would coalesce by data size, not compute cost.
    """
    left, right = (
        df.repartition(get_shuffle_partitions(df), "group", range_column).groupBy(
            "group", range_column
        )
        for df in (probes, blocks)
    )
    return left.cogroup(right).applyInArrow(
        lambda tile_probes, tile_blocks: tile_fn(tile_probes, tile_blocks), schema
    )


def _with_curve_keys(
    space: BoundingBox, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    low = np.array(space.low)
    high = np.array(space.high)
    bits = min(16, -(-_CURVE_BITS // len(low)))
    for batch in filter(len, batches):
        vectors = np.zeros((len(batch), len(low)), np.int64)
        is_present = (
            np.arange(len(low))
            < pc.list_value_length(batch["vector"]).to_numpy()[:, None]
        )
        vectors[is_present] = batch["vector"].flatten().to_numpy()
        keys = hilbert_keys(((vectors - low) << bits) // (high - low + 1), bits)[
            :, : _CURVE_BITS // 8
        ]
        packed = {
            "vector": pack_matrix(vectors.astype(space.stored_type)),
            "key": pack_matrix(keys),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("vec_id", "label", "is_anchor")} | packed
        )


def _split_into_blocks(
    space: BoundingBox, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        full_blocks_end = len(rows) - len(rows) % block_rows
        yield from (
            _block(space, rows[start : start + block_rows])
            for start in range(0, full_blocks_end, block_rows)
        )
        remainder = [rows[full_blocks_end:]]
    yield from (_block(space, rows) for rows in remainder if len(rows))


def _block(space: BoundingBox, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Pack ``rows`` into a single block row, sorted by id so that score ties resolve to the lowest id."""
    rows = rows.sort_by("vec_id")
    vectors = unpack_matrix(rows["vector"], space.stored_type)
    labels = rows["label"].to_numpy()
    is_anchor = rows["is_anchor"].to_numpy(zero_copy_only=False)
    zone_map = {
        "low": vectors.min(axis=0).tobytes(),
        "high": vectors.max(axis=0).tobytes(),
    }
    zone_map |= {"low_label": labels.min(), "high_label": labels.max()}
    block_data = {
        "ids": rows["vec_id"].to_numpy(),
        "labels": labels,
        "is_anchor": is_anchor,
        "vectors": vectors,
    }
    packed = {name: values.tobytes() for name, values in block_data.items()}
    return pa.RecordBatch.from_pylist(
        [zone_map | packed | {"n_anchors": is_anchor.sum()}]
    )


class _Vectors:
    """Parallel arrays of ids, labels and vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.labels = labels
        self.vectors = vectors

    @classmethod
    def of_block(
        cls, space: BoundingBox, block: pa.RecordBatch | pa.Table
    ) -> "_Vectors":
        ids, labels = (
            unpack_matrix(block[name], np.int64)[0] for name in ("ids", "labels")
        )
        return cls(ids, labels, space.unpacked(block["vectors"]))

    def scores(
        self, indices: np.ndarray, others: "_Vectors", same_label: bool
    ) -> np.ndarray:
        """Score rows at ``indices`` against ``others``. Self-pairs and pairs excluded by label get ``_NO_SCORE``."""
        scores = (self.vectors[indices] @ others.vectors.T).astype(np.int64, copy=False)
        scores[(self.labels[indices, None] == others.labels) != same_label] = _NO_SCORE
        if same_label:
            scores[self.ids[indices, None] == others.ids] = _NO_SCORE
        return scores


class _Probes(_Vectors):
    """The anchors of a tile, with their score window bounds in ``lows`` and ``highs``, one row per anchor."""

    def __init__(self, space: BoundingBox, same_label: bool, probes: pa.Table):
        super().__init__(
            probes["anchor_id"].to_numpy(),
            probes["label"].to_numpy(),
            space.unpacked(probes["vector"]),
        )
        bounds = (
            pc.list_flatten(probes[name]).to_numpy().reshape(len(probes), -1)
            for name in ("lows", "highs")
        )
        self.lows, self.highs = map(np.array, bounds)
        self.space, self.same_label = space, same_label
        self.signed_parts = np.hstack(
            [np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)]
        )

    def must_read(self, block: pa.Table) -> np.ndarray:
        """Return a mask of the anchors for which the block's zone map allows a match on label and score window."""
        low = self.space.unpacked(block["low"])[0]
        high = self.space.unpacked(block["high"])[0]
        corners = np.column_stack([np.append(low, high), np.append(high, low)])
        min_scores, max_scores = np.hsplit(
            (self.signed_parts @ corners).astype(np.int64), 2
        )
        overlaps = (
            np.maximum(min_scores, self.lows) <= np.minimum(max_scores, self.highs)
        ).any(axis=1)
        low_label = block["low_label"][0].as_py()
        high_label = block["high_label"][0].as_py()
        if self.same_label:
            return overlaps & (low_label <= self.labels) & (self.labels <= high_label)
        return overlaps & ((self.labels != low_label) | (self.labels != high_label))


def _extract_anchors(
    space: BoundingBox, n_mates: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    group_size = max(1, GROUP_COMPONENTS // max(64, len(space.low)))
    for packed_block in (
        batch[i : i + 1] for batch in batches for i in range(len(batch))
    ):
        block = _Vectors.of_block(space, packed_block)
        indices = np.flatnonzero(unpack_matrix(packed_block["is_anchor"], bool))
        _, top_scores = _top_k(block.scores(indices, block, same_label=True), n_mates)
        yield pa.record_batch(
            {
                "group": (
                    packed_block["n_earlier"][0].as_py() + np.arange(len(indices))
                )
                // group_size,
                "anchor_id": block.ids[indices],
                "label": block.labels[indices],
                "vector": pack_matrix(block.vectors[indices].astype(space.stored_type)),
                "floor": np.maximum(top_scores[:, -1], -space.max_score),
            }
        )


def _plan_tile(
    space: BoundingBox, same_label: bool, probes: pa.Table, zone_maps: pa.Table
) -> pa.Table:
    anchors = _Probes(space, same_label, probes) if len(probes) else None
    block_indices = [
        i
        for i in range(len(zone_maps))
        if anchors and anchors.must_read(zone_maps[i : i + 1]).any()
    ]
    return zone_maps.select(["group", "shelf", "block"]).take(
        pa.array(block_indices, pa.int64())
    )


def _search_tile(
    space: BoundingBox,
    same_label: bool,
    n_best: int,
    probes: pa.Table,
    blocks: pa.Table,
) -> pa.Table:
    """Search one tile. Once a window has ``n_best`` hits, the lowest becomes its lower bound to prune later blocks."""
    anchors = _Probes(space, same_label, probes)
    best_scores = np.full((*anchors.lows.shape, n_best), _NO_SCORE)
    best_ids = np.zeros_like(best_scores)
    for packed_block in (blocks[i : i + 1] for i in range(len(blocks))):
        block = _Vectors.of_block(space, packed_block)
        active = np.flatnonzero(anchors.must_read(packed_block))
        for indices in np.split(
            active, range(_SCORE_BATCH_SIZE, len(active), _SCORE_BATCH_SIZE)
        ):
            scores = anchors.scores(indices, block, same_label)
            for window, meets_low in enumerate(
                (scores.max(axis=1, keepdims=True) >= anchors.lows[indices]).T
            ):
                slots = (indices[meets_low], window)
                window_scores = scores[meets_low]
                window_scores[
                    (window_scores < anchors.lows[slots][:, None])
                    | (window_scores > anchors.highs[slots][:, None])
                ] = _NO_SCORE
                top_indices, top_scores = _top_k(window_scores, n_best)
                merged_ids, merged_scores = np.hstack(
                    [best_ids[slots], block.ids[top_indices]]
                ), np.hstack([best_scores[slots], top_scores])
                order = np.lexsort((merged_ids, -merged_scores))[:, :n_best]
                best_ids[slots], best_scores[slots] = (
                    np.take_along_axis(values, order, axis=1)
                    for values in (merged_ids, merged_scores)
                )
                anchors.lows[slots] = np.maximum(
                    anchors.lows[slots], best_scores[slots][:, -1]
                )
    hit_indices = rows, windows, _ = np.nonzero(best_scores != _NO_SCORE)
    hits = {
        "anchor_id": anchors.ids[rows],
        "window": windows,
        "vec_id": best_ids[hit_indices],
        "score": best_scores[hit_indices],
    }
    return pa.table(hits)


def _top_k(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's top ``count`` scores, lowest index on ties. Mutates ``scores``."""
    rows = np.arange(len(scores))
    indices = []
    values = []
    for _ in range(count):
        indices.append(scores.argmax(axis=1))
        values.append(scores[rows, indices[-1]])
        scores[rows, indices[-1]] = _NO_SCORE
    return np.column_stack(indices), np.column_stack(values)

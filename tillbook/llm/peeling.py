"""Aggregate a sorted chunk of conversations into a prefix trie, bottom-up ("peeling"), within one task.

Each input row (a *strand*) holds a ``path`` of steps from a root, each a 128-bit hash of a turn and its depth,
and the ``sizes`` of their texts. Its ``marks`` are partial aggregates by level: either a conversation that
ends there, or a node's totals so far. Starting at the deepest level, the marks are merged with the totals
from the level below, and each finalised node is rolled up into its parent, until the root is reached.

Because the paths are sorted, only nodes on the first and last path of a chunk can have members outside it.
These stay *open* and are carried forward as the marks of two paths, regardless of the chunk size.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.batches import pack_matrix, find_run_starts

# Per-node aggregates. Merging takes the minimum id and sums the rest. ``carried`` is 0 for a conversation's end.
TOTALS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "carried")
_CELL, _LOWEST, _CONVS, _CHILDREN, _LEAVES, _SAVED, _CARRIED = range(1 + len(TOTALS))

EMPTY_ENDS_SHA256 = hashlib.sha256().hexdigest()

_INT64_LIST = pa.list_(pa.int64())
_LEVEL_TOTALS_TYPE = pa.struct(dict.fromkeys(["level", *TOTALS], pa.int64()))
_PATH_SCHEMA = pa.schema(
    {"path": _INT64_LIST, "sizes": _INT64_LIST, "marks": pa.list_(_LEVEL_TOTALS_TYPE)}
)

# A row's ``kind`` determines which columns are populated:
# 'node'    a finalised node. ``key`` is set if it was ever open, and ``parent_key`` if its parent was not finalised.
# 'stump'   the subtree totals for the root of a depth band, which is a node of the band above.
# 'strand'  a path with open nodes.
# 'ends'    a run of conversation ``ids``, starting at ``conv_id``, that end at the open node ``key``.
PEELED_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "key": pa.binary(),
        "parent_key": pa.binary(),
        "ids": pa.string(),
        "ends_sha256": pa.string(),
    }
    | dict.fromkeys(["depth", "parent_conv_id", *TOTALS], pa.int64())
    | dict(zip(_PATH_SCHEMA.names, _PATH_SCHEMA.types))
)


def peel(
    root_depth: int, is_whole: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted paths into trie nodes batch by batch. If ``is_whole``, the input is complete and no node stays open."""
    carryover = []
    for batch in filter(len, batches):
        chunk = _TrieChunk(
            pa.concat_batches([*carryover, batch.cast(_PATH_SCHEMA)]),
            root_depth,
            is_whole=False,
        )
        yield from chunk.finished()
        carryover = [chunk.open_strands()]
    for paths in carryover:
        if is_whole:
            yield from _TrieChunk(paths, root_depth, is_whole=True).finished()
        else:
            yield _make_peeled_batch(
                len(paths),
                kind=["strand"] * len(paths),
                **dict(zip(_PATH_SCHEMA.names, paths.columns)),
            )


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute ``ends_sha256`` for each ``key``, streaming its sorted runs of ``ids`` one at a time."""
    hashers = {}
    for batch in batches:
        for key, ids in zip(batch["key"].to_pylist(), batch["ids"]):
            if key in hashers:
                hashers[key].update(b",")
            hashers.setdefault(key, hashlib.sha256()).update(ids.as_buffer())
    if hashers:
        yield pa.record_batch(
            {
                "key": list(hashers),
                "ends_sha256": [hasher.hexdigest() for hasher in hashers.values()],
            }
        )


class _TrieChunk:
    """The trie nodes of a chunk of sorted paths. A *cell* is one level of one path; a node is identified by its first cell."""

    def __init__(self, paths: pa.RecordBatch, root_depth: int, is_whole: bool):
        self.strands, self.root_depth = paths, root_depth
        lengths = pc.list_value_length(paths["sizes"]).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        self.sizes = paths["sizes"].flatten().to_numpy()
        self.levels = np.arange(len(self.sizes)) - np.repeat(offsets, lengths)

        # Each step's hash includes its depth, so an order-independent XOR is safe as the prefix key.
        step_hashes = paths["path"].flatten().to_numpy().reshape(-1, 2)
        cumulative_xor = np.bitwise_xor.accumulate(step_hashes)
        self.keys = cumulative_xor ^ np.repeat(
            (cumulative_xor ^ step_hashes)[offsets], lengths, axis=0
        )
        self.on_first, on_last = (
            self._on_path(offsets[path_index], lengths[path_index])
            for path_index in (0, -1)
        )
        self.is_open = (self.on_first | on_last) & (not is_whole)

        self.marks = np.column_stack(
            [field.to_numpy() for field in paths["marks"].flatten().flatten()]
        )
        self.marks[:, _CELL] += np.repeat(
            offsets, pc.list_value_length(paths["marks"]).to_numpy()
        )
        self.nodes, self.parents, self.node_of_mark = self._descend()

    def _on_path(self, start: int, length: int) -> np.ndarray:
        """Return a mask of the cells whose node lies on the path beginning at ``start``."""
        return (
            self.keys == self.keys[start + np.minimum(self.levels, length - 1)]
        ).all(axis=1)

    def _descend(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Aggregate bottom-up, returning node totals (deepest first), each finalised node's parent and each mark's node."""
        mark_levels = self.levels[self.marks[:, _CELL]]
        marks_by_level = np.split(
            mark_levels.argsort(kind="stable"), np.cumsum(np.bincount(mark_levels))[:-1]
        )
        parents = np.zeros(len(self.levels), np.intp)
        node_of_mark = np.zeros(len(self.marks), np.intp)
        nodes_by_level = []
        n_nodes = 0
        child_totals = self.marks[:0]
        child_indices = parents[:0]
        for mark_indices in reversed(marks_by_level):
            partials = np.vstack([child_totals, self.marks[mark_indices]])
            if not len(partials):
                continue
            order = partials[:, _CELL].argsort()
            partials = partials[order]
            run_starts = find_run_starts(*self.keys[partials[:, _CELL]].T)
            nodes = np.add.reduceat(partials, run_starts)
            nodes[:, :_CONVS] = np.minimum.reduceat(partials[:, :_CONVS], run_starts)
            node_indices = np.empty_like(order)
            node_indices[order] = (
                n_nodes
                + run_starts.searchsorted(np.arange(len(order)), side="right")
                - 1
            )
            parents[child_indices], node_of_mark[mark_indices] = np.split(
                node_indices, [len(child_indices)]
            )

            finalised = np.flatnonzero(~self.is_open[nodes[:, _CELL]])
            nodes[finalised, _LEAVES] += nodes[finalised, _CHILDREN] == 0
            nodes[finalised, _SAVED] += (nodes[finalised, _CONVS] - 1) * self.sizes[
                nodes[finalised, _CELL]
            ]
            child_totals = nodes[finalised]
            child_indices = n_nodes + finalised
            child_totals[:, _CELL] -= 1
            child_totals[:, [_CHILDREN, _CARRIED]] = 1, 0
            nodes_by_level.append(nodes)
            n_nodes += len(nodes)
        return np.vstack(nodes_by_level), parents[:n_nodes], node_of_mark

    def finished(self) -> Iterator[pa.RecordBatch]:
        """Yield rows for the finalised nodes, and 'ends' rows for ids that cannot be hashed within this chunk."""
        cells = self.nodes[:, _CELL]
        is_open = self.is_open[cells]
        levels = self.levels[cells]
        was_open = is_open | (self.nodes[:, _CARRIED] > 0)
        digests = np.full(len(cells), EMPTY_ENDS_SHA256, object)
        deferred_ends = []
        for node, ids in self._endings():
            ids_csv = ",".join(map(str, ids))
            if was_open[node]:
                deferred_ends.append(
                    (self.keys[cells[node]].tobytes(), ids[0], ids_csv, "ends")
                )
            else:
                digests[node] = hashlib.sha256(ids_csv.encode()).hexdigest()
        if deferred_ends:
            yield _make_peeled_batch(
                len(deferred_ends),
                **dict(zip(["key", "conv_id", "ids", "kind"], zip(*deferred_ends))),
            )

        is_band_root = (levels == 0) & (self.root_depth > 0)
        has_pending_parent = (levels > 0) & (is_open | is_band_root)[self.parents]
        keys = pack_matrix(self.keys[cells])
        yield _make_peeled_batch(
            len(cells),
            kind=pc.if_else(is_band_root, "stump", "node"),
            key=pc.if_else(was_open, keys, None),
            parent_key=keys.take(pa.array(self.parents, mask=~has_pending_parent)),
            parent_conv_id=pa.array(
                self.nodes[self.parents, _LOWEST],
                mask=has_pending_parent | (levels == 0),
            ),
            depth=self.root_depth + levels,
            ends_sha256=digests,
            **dict(zip(TOTALS, self.nodes[:, _LOWEST:].T)),
        ).filter(~is_open)

    def open_strands(self) -> pa.RecordBatch:
        """Return the first and last paths, with the partial aggregates of their open nodes as ``marks``."""
        marks = self.nodes[self.is_open[self.nodes[:, _CELL]]]
        on_first = self.on_first[marks[:, _CELL]]
        marks[:, _CELL], marks[:, _CARRIED] = self.levels[marks[:, _CELL]], 1
        ordered_marks = pa.StructArray.from_arrays(
            np.vstack([marks[on_first], marks[~on_first]]).T, fields=_LEVEL_TOTALS_TYPE
        )
        marks_by_path = pa.ListArray.from_arrays(
            [0, on_first.sum(), len(marks)], ordered_marks
        )
        boundary_paths = self.strands.take([0, len(self.strands) - 1])
        return pa.record_batch(
            [boundary_paths["path"], boundary_paths["sizes"], marks_by_path],
            schema=_PATH_SCHEMA,
        )

    def _endings(self) -> Iterator[tuple[int, list[int]]]:
        """Yield each node where conversations end, with their ids in ascending order."""
        is_end = self.marks[:, _CARRIED] == 0
        nodes, ids = self.node_of_mark[is_end], self.marks[is_end, _LOWEST]
        order = np.lexsort((ids, nodes))
        nodes, ids = nodes[order], ids[order].tolist()
        return (
            (nodes[start], ids[start:end])
            for start, end in pairwise([*find_run_starts(nodes).tolist(), len(ids)])
        )


def _make_peeled_batch(count: int, **columns) -> pa.RecordBatch:
    """Build a ``PEELED_SCHEMA`` batch of ``count`` rows, filling unspecified columns with nulls."""
    return pa.record_batch(
        {field.name: pa.nulls(count, field.type) for field in PEELED_SCHEMA} | columns,
        schema=PEELED_SCHEMA,
    )

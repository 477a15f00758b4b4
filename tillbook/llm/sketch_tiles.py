"""Executor-side MinHash deduplication: compute text sketches and find the similar pairs within a tile.

A *tile* is a bounded group of documents compared by a single task. Each *member* row assigns a document
to a tile, as a ``node`` with its ``side`` and ``component``. Two members form a candidate pair only if
they differ in both side and component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tillbook.llm.batches import (
    map_batches,
    map_groups,
    unpack_matrix,
    pack_matrix,
    find_run_starts,
    hash_shingles,
    iter_text_slices,
)
from tillbook.llm.hyper_minhash import HyperMinHash

TILE_MEMBER_COLUMNS = ("tile", "node", "side", "component")

# Shingles that occur in more members than this threshold are counted by matrix multiplication, in chunks.
_RARE_FREQUENCY_THRESHOLD = 16
_CHUNK_SIZE = 2048


@dataclass(frozen=True)
class Linking:
    """Links texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``."""

    width: int
    percent: int
    layout: HyperMinHash

    def banded(self, texts: DataFrame) -> DataFrame:
        """Return the shingle set's ``size``, ``digest`` and LSH keys (``bands``) for each ``node`` and ``text``."""
        return map_batches(
            texts,
            self._band,
            "node bigint, size bigint, digest binary, bands array<bigint>",
        )

    def described(self, texts: DataFrame) -> DataFrame:
        """Return the shingle set's ``size``, ``sketch`` and ``shingles`` for each ``node`` and ``text``."""
        return map_batches(
            texts,
            self._describe,
            "node bigint, size bigint, sketch binary, shingles array<bigint>",
        )

    def links(self, members: DataFrame, features: DataFrame) -> DataFrame:
        """Return edges from a component to a lower ``root`` that span each tile's links, at most one per member.

        Only the sketches are shuffled at first. Full shingle sets are shuffled just for the remaining candidates.
        """
        with_sketches = members.join(features.select("node", "size", "sketch"), "node")
        candidates = map_groups(
            with_sketches, "tile", self._screen, TILE_MEMBER_COLUMNS
        )
        with_shingles = candidates.join(
            features.select("node", "size", "shingles"), "node"
        )
        return map_groups(with_shingles, "tile", self._confirm, ("node", "root"))

    def _sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the nodes, set offsets, sorted distinct shingles and sketches for each slice of a batch."""
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                nodes = batch["node"][text_slice]
                doc_indices, hashes = hash_shingles(
                    batch["text"][text_slice], self.width
                )
                for start, end in pairwise(
                    [*find_run_starts(doc_indices).tolist(), len(doc_indices)]
                ):
                    hashes[start:end].sort()
                distinct = find_run_starts(doc_indices, hashes)
                doc_indices = doc_indices[distinct]
                hashes = hashes[distinct]
                offsets = doc_indices.searchsorted(np.arange(len(nodes) + 1))
                yield nodes, offsets, hashes.view(np.int64), self.layout.sketches(
                    doc_indices, hashes, len(nodes)
                )

    def _band(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, offsets, shingles, sketches in self._sets(batches):
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            keys = self.layout.band_keys(sketches, self.percent / 100)
            bands = pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
            )
            yield pa.record_batch(
                {
                    "node": nodes,
                    "size": np.diff(offsets),
                    "digest": digests,
                    "bands": bands,
                }
            )

    def _describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, offsets, shingles, sketches in self._sets(batches):
            features = {
                "sketch": pack_matrix(sketches),
                "shingles": pa.ListArray.from_arrays(offsets, shingles),
            }
            yield pa.record_batch({"node": nodes, "size": np.diff(offsets)} | features)

    def _screen(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return the members whose sketch may match that of a member with a different side and component."""
        members = np.column_stack(
            [tile[name].to_numpy() for name in TILE_MEMBER_COLUMNS]
        )
        *_, sides, components = members.T
        may_match = self.layout.may_link(
            unpack_matrix(tile["sketch"], np.uint16),
            tile["size"].to_numpy(),
            self.percent / 100,
        )
        return members[
            (
                may_match
                & (sides[:, None] != sides)
                & (components[:, None] != components)
            ).any(axis=1)
        ]

    def _confirm(self, tile: pa.RecordBatch) -> np.ndarray:
        sizes = tile["size"].to_numpy()
        components = tile["component"].to_numpy()
        overlaps = pairwise_overlaps(tile["shingles"].flatten().to_numpy(), sizes)
        roots = _min_reachable_labels(
            (100 + self.percent) * overlaps >= self.percent * (sizes[:, None] + sizes),
            components,
        )
        return np.column_stack([components, roots])[components != roots]


def pairwise_overlaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size of every pair of sets, given their concatenated ``elements`` and their ``sizes``."""
    order = elements.argsort()
    elements = elements[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    frequencies = np.diff(find_run_starts(elements), append=len(elements))
    overlaps = np.zeros((len(sizes),) * 2, np.int64)

    positions = np.flatnonzero(
        np.repeat(frequencies <= _RARE_FREQUENCY_THRESHOLD, frequencies)
    )
    run_ends = np.repeat(np.cumsum(frequencies), frequencies)
    for offset in range(1, min(_RARE_FREQUENCY_THRESHOLD, len(sizes))):
        positions = positions[positions + offset < run_ends[positions]]
        np.add.at(
            overlaps.reshape(-1),
            set_ids[positions] * len(sizes) + set_ids[positions + offset],
            1,
        )
    overlaps = overlaps + overlaps.T

    is_frequent = frequencies > _RARE_FREQUENCY_THRESHOLD
    set_ids = set_ids[np.repeat(is_frequent, frequencies)]
    columns = np.repeat(np.arange(is_frequent.sum()), frequencies[is_frequent])
    for start in range(0, is_frequent.sum(), _CHUNK_SIZE):
        chunk = slice(*columns.searchsorted([start, start + _CHUNK_SIZE]))
        membership = np.zeros((len(sizes), columns[chunk][-1] + 1 - start), np.float32)
        membership[set_ids[chunk], columns[chunk] - start] = 1
        overlaps += (membership @ membership.T).astype(np.int16)
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _min_reachable_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum label in each row's connected component, given a symmetric adjacency matrix."""
    min_labels = labels.copy()
    unvisited = np.ones(len(labels), bool)
    for start in labels.argsort():
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            min_labels[frontier], unvisited[frontier] = labels[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_labels

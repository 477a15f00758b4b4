"""Prefix-tree (trie) similarity join over one tile of weighted sets.

Each set is a path of globally ordered elements, so similar sets share a prefix. Probes traverse the
trie in batches. Their overlap with an edge is computed once for all sets below it, and a subtree is
pruned for a probe as soon as the remaining weight on either side cannot reach the similarity threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

# Maximum number of cells in the element-by-probe membership matrix of a probe batch.
MAX_PROBE_CELLS = 1 << 24


@dataclass(frozen=True)
class WeightedSets:
    """Sets stored as ``paths`` of ascending element ids. ``sizes`` also include the elements unique to a set.

    A pair may occur in several tiles. It is reported only by the tile where its first common element is ``owned``.
    """

    paths: list[np.ndarray]
    sizes: np.ndarray
    weights: np.ndarray
    owned: np.ndarray


@dataclass
class _Node:
    """A trie node with its incoming ``edge``, and the minimum set size and maximum remaining weight in its subtree."""

    edge: np.ndarray
    least_size: int
    most_left: int = 0
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)


def find_similar_sets(
    sets: WeightedSets, stored: np.ndarray, probes: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``stored`` sets, each with the ``probes`` whose Jaccard similarity to it is at least ``percent``."""
    root = _Node(np.empty(0, np.intp), 0)
    for set_id in stored.tolist():
        _insert(root, sets, set_id)
    batch_size = max(1, MAX_PROBE_CELLS // len(sets.weights))
    for start in range(0, len(probes), batch_size):
        yield from _search_trie(root, sets, probes[start : start + batch_size], percent)


def _insert(node: _Node, sets: WeightedSets, set_id: int) -> None:
    path = sets.paths[set_id]
    size = sets.sizes[set_id]
    while len(path):
        child = node.children.setdefault(path[0], _Node(path, size))
        min_length = min(len(path), len(child.edge))
        prefix_length = np.append(
            path[:min_length] != child.edge[:min_length], True
        ).argmax()
        if prefix_length < len(child.edge):
            suffix_node, child.edge = child, child.edge[prefix_length:]
            max_remaining = suffix_node.most_left + sets.weights[suffix_node.edge].sum()
            child = node.children[path[0]] = _Node(
                path[:prefix_length],
                suffix_node.least_size,
                max_remaining,
                {suffix_node.edge[0]: suffix_node},
            )
        node, path = child, path[prefix_length:]
        node.least_size, node.most_left = min(node.least_size, size), max(
            node.most_left, sets.weights[path].sum()
        )
    node.ending.append(set_id)


def _search_trie(
    root: _Node, sets: WeightedSets, probes: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    lengths = [len(sets.paths[probe]) for probe in probes]
    elements = np.concatenate([sets.paths[probe] for probe in probes])
    probe_indices = np.repeat(np.arange(len(probes)), lengths)
    n_elements = len(sets.weights)
    sizes = sets.sizes[probes]
    membership = np.zeros((n_elements, len(probes)), bool)
    membership[elements, probe_indices] = True
    sorted_keys = probe_indices * n_elements + elements
    cum_weights = np.append(0, np.cumsum(sets.weights[elements]))
    end_weights = cum_weights[np.cumsum(lengths)]

    all_probes = np.arange(len(probes))
    zero_overlap = np.zeros(len(probes), np.int64)
    stack = [(child, all_probes, zero_overlap) for child in root.children.values()]
    while stack:
        node, active, overlap = stack.pop()
        edge_matches = membership[node.edge].take(active, axis=1)
        edge_overlap = sets.weights[node.edge] @ edge_matches
        may_own_pair = (
            (overlap > 0)
            | (edge_overlap == 0)
            | sets.owned[node.edge[edge_matches.argmax(axis=0)]]
        )
        overlap = overlap + edge_overlap
        remaining = (
            end_weights[active]
            - cum_weights[
                sorted_keys.searchsorted(active * n_elements + node.edge[-1], "right")
            ]
        )
        max_overlap = overlap + np.minimum(remaining, node.most_left)
        is_candidate = may_own_pair & _meets_jaccard_threshold(
            max_overlap, sizes[active] + node.least_size, percent
        )
        active, overlap = active[is_candidate], overlap[is_candidate]
        if len(active):
            stack += [(child, active, overlap) for child in node.children.values()]
            for set_id in node.ending:
                yield set_id, probes[
                    active[
                        _meets_jaccard_threshold(
                            overlap, sizes[active] + sets.sizes[set_id], percent
                        )
                    ]
                ]


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (size_sum - overlap)

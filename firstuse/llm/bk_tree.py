"""BK-trees over 64-bit fingerprints, stored in flat arrays so that they can be broadcast."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

NUM_HAMMING_DISTANCES = 65
VISITS_PER_STEP = 16_384


class BKForest(NamedTuple):
    """The BK-trees of one shard, with nodes indexed in breadth-first order.

    Node ``i`` is the root of ``trees[i]``, and node ``len(trees) + j`` is the target of
    ``edges[j]``. An edge is encoded as ``parent * NUM_HAMMING_DISTANCES + distance``, so a node's
    children are contiguous and sorted by their Hamming distance to it.
    """

    trees: np.ndarray
    edges: np.ndarray
    fingerprints: np.ndarray
    ids: np.ndarray


def _hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(
    trees: np.ndarray, fingerprints: np.ndarray, ids: np.ndarray
) -> BKForest:
    """Insert each fingerprint into its tree, building all trees together level by level."""
    pending, slots = np.arange(len(ids)), trees
    levels, nodes, n_inserted = [], [], 0
    while len(pending):
        unique_slots, first_idx, slot_idx = np.unique(
            slots, return_index=True, return_inverse=True
        )
        levels.append(unique_slots)
        nodes.append(pending[first_idx])
        parents = pending[first_idx][slot_idx]
        edge_keys = (n_inserted + slot_idx) * NUM_HAMMING_DISTANCES + _hamming(
            fingerprints[pending], fingerprints[parents]
        )
        is_descendant = pending != parents
        pending = pending[is_descendant]
        slots = edge_keys[is_descendant]
        n_inserted = n_inserted + len(unique_slots)
    order = np.concatenate(nodes)
    edges = np.concatenate(levels)[len(levels[0]) :]
    return BKForest(levels[0], edges, fingerprints[order], ids[order])


def search_forest(
    forest: BKForest, trees: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, node) indices within ``radius``, searching only each probe's tree.

    For a node at Hamming distance ``d``, the triangle inequality prunes all edges outside
    ``[d - radius, d + radius]``.
    """
    probes = np.flatnonzero(np.isin(trees, forest.trees))
    stack = [(probes, np.searchsorted(forest.trees, trees[probes]))]
    while stack:
        probes, nodes = stack.pop()
        distance = _hamming(fingerprints[probes], forest.fingerprints[nodes])
        yield probes[distance <= radius], nodes[distance <= radius]

        min_edge = nodes * NUM_HAMMING_DISTANCES + np.maximum(distance - radius, 0)
        max_edge = nodes * NUM_HAMMING_DISTANCES + np.minimum(
            distance + radius, NUM_HAMMING_DISTANCES - 1
        )
        ends = np.searchsorted(forest.edges, max_edge, side="right")
        counts = ends - np.searchsorted(forest.edges, min_edge)
        edge_idx = np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum())
        probes = np.repeat(probes, counts)
        nodes = len(forest.trees) + edge_idx
        for start in range(0, len(nodes), VISITS_PER_STEP):
            batch = slice(start, start + VISITS_PER_STEP)
            stack.append((probes[batch], nodes[batch]))

"""Level-wise training of multiple trees, aggregating split statistics in one Spark job per level."""

import sys
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, cloudpickle

from firstuse.models.binning import combined
from firstuse.models.blocks import Tree, split_gains


def enumerate_splits(thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Return the feature and threshold indices of all candidate splits.

    Split 0 sends every row left and represents a leaf.
    """
    candidates = [
        (feature, idx)
        for feature, edges in enumerate(thresholds)
        for idx in range(len(edges))
    ]
    return np.array([(0, len(thresholds[0])), *candidates]).T.copy()


class Sapling:
    """Level-wise decision tree builder that uses histogram subtraction.

    Statistics are aggregated only for the smaller of two siblings (listed in ``counted``). The
    other sibling's statistics are derived by subtracting them from the parent's.

    Nodes with fewer than ``min_split_rows`` rows are not split. ``offered`` takes a node count and
    returns a mask of the features each node may split on.
    """

    def __init__(
        self,
        splits: np.ndarray,
        max_depth: int,
        min_leaf_rows: int,
        min_split_rows: int = 0,
        offered: Callable[[int], np.ndarray] | None = None,
    ) -> None:
        self.splits = splits
        self.max_depth = max_depth
        self.min_leaf_rows = min_leaf_rows
        self.min_split_rows = max(min_split_rows, 2 * min_leaf_rows)
        self.offered = offered
        self.split, self.left, self.level, self.counted = np.zeros((4, 1), np.intp)
        self.gain = np.zeros(1)
        self.totals = np.ones((2, 1))
        self._siblings = self._parent_sums = None
        self._root_sizes = np.empty((0, 1, splits.shape[1]))

    def successor(self) -> "Sapling":
        """Create a builder for the next tree on the same rows.

        Root sizes are reused, so only the first statistic has to be aggregated for the new root.
        """
        limits = self.max_depth, self.min_leaf_rows, self.min_split_rows
        next_builder = Sapling(self.splits, *limits, self.offered)
        next_builder._root_sizes = self._root_sizes
        return next_builder

    @property
    def tree(self) -> Tree:
        """The current tree, with each node's weighted mean as its value."""
        means = self.totals[0] / self.totals[-1]
        return Tree(*self.splits[:, self.split], self.left, means, int(self.level[-1]))

    def extend(self, sums: np.ndarray) -> None:
        """Split the deepest nodes, given the left-child sums of the ``counted`` nodes."""
        nodes, depth = self.counted, self.level[-1]
        if depth:
            nodes = np.append(nodes, self._siblings)
            sums = np.concatenate([sums, self._parent_sums - sums], axis=1)
        else:
            sums = np.concatenate([sums, self._root_sizes])
            self.totals, self._root_sizes = sums[:, :, 0], sums[1:]
        right_sums = sums[:, :, :1] - sums
        gains = split_gains(sums, right_sums, self.min_leaf_rows)
        gains[(sums[1, :, 0] < self.min_split_rows) | (depth >= self.max_depth)] = 0
        if self.offered:
            gains *= self.offered(len(nodes))[:, self.splits[0]]
        best_splits = gains.argmax(axis=1)
        parent_idx = np.flatnonzero(best_splits)
        parents = nodes[parent_idx]
        best_splits = best_splits[parent_idx]
        children = len(self.left) + np.arange(2 * len(parent_idx))
        self.split[parents], self.left[parents] = best_splits, children[::2]
        self.gain[parents] = gains[parent_idx, best_splits]

        child_sums = np.stack(
            [sums[:, parent_idx, best_splits], right_sums[:, parent_idx, best_splits]],
            axis=2,
        )
        self.totals = np.append(self.totals, child_sums.reshape(len(sums), -1), axis=1)
        self.split = np.append(self.split, np.zeros_like(children))
        self.gain = np.append(self.gain, np.zeros_like(children))
        self.level = np.append(self.level, np.full_like(children, depth + 1))
        self.left = np.append(self.left, children)

        can_split = (child_sums[1].max(axis=1) >= self.min_split_rows) & (
            depth + 1 < self.max_depth
        )
        left_children = children[::2][can_split]
        smaller_side = child_sums[1].argmin(axis=1)[can_split]
        self.counted, self._siblings = (
            left_children + smaller_side,
            left_children + 1 - smaller_side,
        )
        self._parent_sums = sums[:, parent_idx[can_split]]


def grow_trees_on_blocks(
    builders: Mapping[int, Sapling], blocks: RDD, left_sums_fn: Callable
) -> None:
    """Grow all trees to completion, calling ``left_sums_fn(block, tree_id, tree, nodes)`` in tasks."""
    grow_by_levels(
        builders,
        lambda requests: blocks.map(
            partial(_compute_left_sums, left_sums_fn, requests)
        ),
    )


def grow_by_levels(
    builders: Mapping[int, Sapling], partial_sums_fn: Callable[[Mapping], RDD]
) -> None:
    """Grow all trees to completion, one level at a time.

    ``partial_sums_fn`` returns an RDD of partial left-child sums for the requested trees and nodes.
    """
    while requests := {
        i: (builder.tree, builder.counted)
        for i, builder in builders.items()
        if len(builder.counted)
    }:
        for tree_id, sums in zip(
            requests, combined(partial_sums_fn(requests), _merge_sums)
        ):
            builders[tree_id].extend(sums)


def _compute_left_sums(
    left_sums_fn: Callable, requests: Mapping[int, tuple], block: object
) -> list[np.ndarray]:
    return [
        left_sums_fn(block, tree_id, *request) for tree_id, request in requests.items()
    ]


def _merge_sums(one: list[np.ndarray], other: list[np.ndarray]) -> list[np.ndarray]:
    return list(map(np.add, one, other))


cloudpickle.register_pickle_by_value(sys.modules[__name__])

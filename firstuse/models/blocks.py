"""Compact binned storage for one partition's rows, and the histograms used to find tree splits.

Features are binned, and low-cardinality features are bundled into one byte. Histograms are built
per byte rather than per feature, so a whole one-hot category costs as much as one numeric feature.
"""

import sys
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

_FIXED_POINT_SCALE = 2.0**24
_MAX_CODES = 256
# Features with more distinct values than this are summarised at reduced precision.
_MAX_VALUES = 10_000
# Rows per tree traversal chunk, small enough to stay in the CPU cache.
_TRAVERSAL_ROWS = 16_384


def round_to_fixed_point(values: np.ndarray) -> np.ndarray:
    """Round to about seven decimals, so that sums up to 500 million are exact in any order."""
    return np.rint(values * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE


def feature_columns(batch: pa.RecordBatch) -> np.ndarray:
    """Return the batch's ``features`` as an array of shape (features, rows)."""
    return batch["features"].flatten().to_numpy().reshape(len(batch), -1).T.copy()


def feature_index_ranges(flags: Sequence[int]) -> list[range]:
    """Return each packed entry's feature indices. A flag count of 0 means one numeric feature."""
    return list(
        starmap(range, pairwise(accumulate((count or 1 for count in flags), initial=0)))
    )


def value_weights(
    values: np.ndarray, weights: np.ndarray, dropped_bits: int = 0
) -> tuple:
    """Return the distinct values, their total weights, and the number of low bits dropped."""
    bounds = np.array([values.min(), values.max()])
    is_min = values == bounds[0]
    is_max = values == bounds[1]
    if not dropped_bits and (is_min != is_max).all():
        weight_at_max = weights[is_max].sum()
        return bounds, np.array([weights.sum() - weight_at_max, weight_at_max]), 0
    while True:
        values = (values.view(np.int64) >> dropped_bits << dropped_bits).view(
            np.float64
        )
        distinct = np.unique(values)
        if len(distinct) <= _MAX_VALUES:
            return (
                distinct,
                np.bincount(distinct.searchsorted(values), weights),
                dropped_bits,
            )
        dropped_bits += 1


def merged_weights(one: Sequence[tuple], other: Sequence[tuple]) -> list[tuple]:
    """Merge the per-feature :func:`value_weights` summaries of two sets of rows."""
    return [
        value_weights(np.append(a[0], b[0]), np.append(a[1], b[1]), max(a[2], b[2]))
        for a, b in zip(one, other)
    ]


class Tree:
    """A tree in level order. Rows go to ``left`` if their bin is <= ``cut``, else to ``left + 1``.

    A leaf's ``left`` points to itself, and no bin exceeds its ``cut``.
    """

    def __init__(
        self,
        feature: np.ndarray,
        cut: np.ndarray,
        left: np.ndarray,
        value: np.ndarray,
        depth: int,
    ) -> None:
        self.feature = feature
        self.cut = cut
        self.left = left
        self.value = value
        self.depth = depth


def predict_leaf_labels(
    left: Sequence[int],
    labels: Sequence[np.integer],
    goes_right: Sequence,
    node: int = 0,
) -> np.ndarray | np.integer:
    """Return each row's leaf label, given a byte mask per internal node (1 means go right).

    For small trees, vectorised operations on the masks are faster than row-by-row traversal.
    """
    if left[node] == node:
        return labels[node]
    left_labels = predict_leaf_labels(left, labels, goes_right, left[node])
    result = predict_leaf_labels(left, labels, goes_right, left[node] + 1)
    result ^= left_labels
    result = np.multiply(result, goes_right[node], dtype=left_labels.dtype)
    result ^= left_labels
    return result


class Block:
    """Binned rows. Feature ``f`` of row ``r`` is in bin ``bins[f, codes[group[f], r]]``."""

    def __init__(self, codes: np.ndarray, group: np.ndarray, bins: np.ndarray) -> None:
        self.codes = codes
        self.group = group
        self.bins = bins

    def leaves(self, tree: Tree) -> np.ndarray:
        """Return the leaf node index for each row."""
        num_rows = self.codes.shape[1]
        width = self.bins.shape[1]
        children = (
            tree.left[:, None] + (self.bins[tree.feature] > tree.cut[:, None])
        ).ravel()
        groups = self.group[tree.feature]
        flat_codes = self.codes.ravel()
        offsets = groups * num_rows
        leaf_ids = np.empty(num_rows, np.intp)
        for start in range(0, num_rows, _TRAVERSAL_ROWS):
            stop = min(num_rows, start + _TRAVERSAL_ROWS)
            rows = np.arange(start, stop)
            nodes = children.take(self.codes[groups[0], start:stop])
            for _ in range(1, tree.depth):
                code_indices = offsets.take(nodes, mode="wrap")
                code_indices += rows
                nodes *= width
                nodes += flat_codes.take(code_indices, mode="wrap")
                nodes = children.take(nodes, mode="wrap")
            leaf_ids[start:stop] = nodes
        return leaf_ids

    def router(
        self, tree: Tree, labels: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that maps rows' ``codes`` to their leaf labels."""
        labels = labels.astype(np.min_scalar_type(labels.max()))
        if not tree.depth or max(self.bins.shape[1], len(tree.left)) > _MAX_CODES:
            return lambda codes: labels.take(
                Block(codes, self.group, self.bins).leaves(tree)
            )
        goes_right = self.bins[tree.feature] > tree.cut[:, None]
        splits = list(zip(self.group[tree.feature].tolist(), map(bytes, goes_right)))
        left = tree.left.tolist()
        node_labels = list(labels)
        internal_splits = {
            split for node, split in enumerate(splits) if left[node] != node
        }

        def predict_labels(codes: np.ndarray) -> np.ndarray:
            masks = {
                (group, table): _lookup_codes(codes[group], table)
                for group, table in internal_splits
            }
            return predict_leaf_labels(left, node_labels, list(map(masks.get, splits)))

        return predict_labels

    def members(self, tree: Tree, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows whose leaf is in ``nodes``, and that leaf's position there."""
        slots = np.full(len(tree.left), -1)
        slots[nodes] = np.arange(len(nodes))
        leaf_ids = self.leaves(tree)
        rows = np.flatnonzero((slots >= 0).take(leaf_ids))
        return rows, slots.take(leaf_ids.take(rows))

    def left_sums(
        self,
        splits: np.ndarray,
        rows: np.ndarray,
        slots: np.ndarray,
        num_slots: int,
        stats: Sequence,
    ) -> np.ndarray:
        """Compute left-child sums per statistic, node slot and split. A None statistic counts rows."""
        width = self.bins.shape[1]
        offsets = slots * width
        indices = (offsets + codes.take(rows, mode="wrap") for codes in self.codes)
        histograms = (
            [np.bincount(idx, stat, num_slots * width) for stat in stats]
            for idx in indices
        )
        return self.by_split(splits, histograms, len(stats), num_slots)

    def by_split(
        self, splits: np.ndarray, histograms: Iterable, num_stats: int, num_slots: int
    ) -> np.ndarray:
        """Convert each group's (statistic, slot, code) histogram to left-child sums per split."""
        features, cuts = splits
        sums = np.empty((num_stats * num_slots, len(features)))
        for group_id, histogram in enumerate(histograms):
            split_ids = np.flatnonzero(self.group[features] == group_id)
            goes_left = (
                self.bins[features[split_ids]] <= cuts[split_ids, None]
            ).T.astype(float)
            sums[:, split_ids] = (
                np.asarray(histogram, float).reshape(len(sums), -1) @ goes_left
            )
        return sums.reshape(num_stats, num_slots, -1)


def _lookup_codes(codes: np.ndarray, table: bytes) -> np.ndarray:
    """Look up each code in a 0/1 table, using a range check when the ones are contiguous."""
    start, num_ones = table.find(1), table.count(1)
    if table.rfind(1) + 1 - start == num_ones:
        return (codes - np.uint8(start) < num_ones).view(np.uint8)
    return np.frombuffer(bytearray(codes).translate(table), np.uint8)


def binned_block(
    batches: Iterable[pa.RecordBatch],
    thresholds: Sequence[np.ndarray],
    common_codes: bool,
    flags: Sequence[int] = (),
) -> tuple[Block, dict[str, np.ndarray]] | None:
    """Bin ``features`` into a block and return it with the other columns, or None if empty.

    Only observed bin combinations get a code, unless ``common_codes`` requires a shared encoding.
    If ``flags`` is given, the input features are packed; see :func:`feature_index_ranges`.
    """
    flags = flags or [0] * len(thresholds)
    index_ranges = feature_index_ranges(flags)
    entry_thresholds = [
        thresholds[indices.start : indices.stop] for indices in index_ranges
    ]
    bin_tables = list(map(_bins_by_level, entry_thresholds, flags))
    sizes = [table.shape[1] for table in bin_tables]
    width = max(_MAX_CODES, *sizes)
    code_dtype = np.min_scalar_type(width - 1)
    binned_batches = []
    other_columns = []
    for batch in filter(len, batches):
        entries = zip(flags, entry_thresholds, feature_columns(batch))
        levels = [
            values if count else _assign_bins(edges[0], values)
            for count, edges, values in entries
        ]
        binned_batches.append(np.array(levels, code_dtype))
        names = [name for name in batch.column_names if name != "features"]
        other_columns.append({name: np.array(batch[name]) for name in names})
    if not binned_batches:
        return None

    codes, code_counts = [], []
    group = np.full(len(thresholds), -1)
    bins = np.zeros((len(thresholds), width), code_dtype)
    for entry, size in sorted(enumerate(sizes), key=lambda pair: -pair[1]):
        column = np.concatenate([chunk[entry] for chunk in binned_batches])
        for group_id in [*reversed(range(len(codes))), len(codes)]:
            if group_id == len(codes):
                codes.append(np.zeros_like(column))
                code_counts.append(1)
            joint_codes = codes[group_id].astype(np.intp) * size + column
            is_used = (
                np.bincount(joint_codes, minlength=code_counts[group_id] * size) > 0
            ) | common_codes
            if is_used.sum() <= width:
                break
        previous_codes, level_ids = np.divmod(np.flatnonzero(is_used), size)
        codes[group_id], code_counts[group_id] = (is_used.cumsum() - 1).astype(
            code_dtype
        )[joint_codes], len(level_ids)
        bins[group == group_id, : len(level_ids)] = bins[group == group_id][
            :, previous_codes
        ]
        group[index_ranges[entry]], bins[index_ranges[entry], : len(level_ids)] = (
            group_id,
            bin_tables[entry][:, level_ids],
        )
    columns = {
        name: np.concatenate([chunk[name] for chunk in other_columns])
        for name in other_columns[0]
    }
    return Block(np.array(codes), group, bins), columns


def _bins_by_level(thresholds: Sequence[np.ndarray], flags: int) -> np.ndarray:
    """Map each level of a packed entry (category index or numeric bin) to its features' bins."""
    if not flags:
        return np.arange(len(thresholds[0]) + 1)[None]
    return np.array(list(map(_assign_bins, thresholds, np.eye(flags, flags + 1))))


def _assign_bins(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        ~(values <= thresholds[0])
        if len(thresholds) == 1
        else thresholds.searchsorted(values)
    )


def split_gains(left: Sequence, right: Sequence, min_leaf_rows: int) -> np.ndarray:
    """Compute each split's reduction in weighted squared error, or 0 if a child has too few rows.

    Each side holds its weighted sum, its row count and, if weights vary, its total weight.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left[0] / left[-1] - right[0] / right[-1]
        gains = mean_diff * mean_diff * (left[-1] * right[-1]) / (left[-1] + right[-1])
    return np.where(
        (np.minimum(left[1], right[1]) >= min_leaf_rows) & (gains > 0), gains, 0
    )


# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

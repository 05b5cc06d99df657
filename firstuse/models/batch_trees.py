"""Vectorised batch inference for boosted trees.

Spark ML traverses every tree for every row. Here each distinct split is evaluated once per batch,
and the result is shared by all trees that use it.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.models.blocks import Tree, predict_leaf_labels
from firstuse.models.vectors import PACKED, packed_flags

# The results of all splits are held in memory for this many rows at a time.
_BATCH_ROWS = 16_384


def serialise_tree(
    tree: Tree, thresholds: Sequence[np.ndarray], weight: float
) -> dict[str, list]:
    """Convert a tree to JSON-serialisable lists, with real-valued thresholds and weighted values."""
    left = tree.left.tolist()
    features = tree.feature.tolist()
    node_thresholds = [
        None if left[node] == node else float(thresholds[feature][split_bin])
        for node, (feature, split_bin) in enumerate(zip(features, tree.cut))
    ]
    values = (tree.value * weight).tolist()
    return {
        "left": left,
        "feature": features,
        "threshold": node_thresholds,
        "value": values,
    }


def predict_margin(trees: Sequence[dict], num_features: int, df: DataFrame) -> Column:
    """Sum the leaf values of :func:`serialise_tree` trees for rows with ``num_features`` features."""
    flags = packed_flags(df)
    split_to_id = {None: 0}
    compiled_trees = []
    flag_counts = flags or [0] * num_features
    sources = [
        (col, slot)
        for col, count in enumerate(flag_counts)
        for slot in range(count) or [None]
    ]
    if len(sources) != num_features:
        raise ValueError(
            f"the trees read {num_features} features, and the rows have {len(sources)}"
        )
    for tree in trees:
        nodes = zip(tree["feature"], tree["threshold"])
        splits = [
            None if threshold is None else (*sources[feature], threshold)
            for feature, threshold in nodes
        ]
        split_ids = [
            split_to_id.setdefault(split, len(split_to_id)) for split in splits
        ]
        compiled_trees.append((tree["left"], split_ids, np.array(tree["value"])))
    unique_splits = list(split_to_id)[1:]
    max_nodes = max(len(tree["left"]) for tree in trees)

    def tree_margins(features: pa.Array) -> pa.Array:
        matrix = features.flatten().to_numpy().reshape(len(features), len(flag_counts))
        margins = np.zeros(len(matrix))
        node_ids = list(np.arange(max_nodes, dtype=np.min_scalar_type(max_nodes)))
        for start in range(0, len(matrix), _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            columns = matrix[batch].T.copy()
            split_masks = [
                None,
                *(_goes_right(columns[col], *split) for col, *split in unique_splits),
            ]
            for left, split_ids, values in compiled_trees:
                leaves = predict_leaf_labels(
                    left, node_ids, [split_masks[i] for i in split_ids]
                )
                margins[batch] += values.take(leaves, mode="wrap")
        return pa.array(margins)

    return F.arrow_udf(tree_margins, "double")(PACKED if flags else "features")


def _goes_right(values: np.ndarray, slot: int | None, threshold: float) -> np.ndarray:
    return (~(values <= threshold) if slot is None else values == slot).view(np.uint8)


cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Compute candidate split thresholds for trees and convert examples to binned blocks."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

from firstuse.models.blocks import (
    binned_block,
    feature_columns,
    merged_weights,
    round_to_fixed_point,
    value_weights,
)
from firstuse.models.vectors import drop_unpacked_features, packed_flags

# Above this many tasks, use treeReduce to combine results on the executors first.
_MAX_DIRECT_TASKS = 32


def combined[T](parts: RDD[T], combine: Callable[[T, T], T]) -> T:
    """Reduce the partial results of all tasks to a single value."""
    if parts.getNumPartitions() > _MAX_DIRECT_TASKS:
        return parts.treeReduce(combine)
    return parts.reduce(combine)


def summarise_features(examples: DataFrame) -> list[tuple]:
    """Return a bounded-size summary of each feature over all rows, weighted by ``weight``."""
    partials = _map_arrow_partitions(
        drop_unpacked_features(examples).select("features", "weight"), _summarise
    )
    summaries = combined(partials, merged_weights)
    feature_summaries = []
    for summary, num_flags in zip(
        summaries, packed_flags(examples) or [0] * len(summaries)
    ):
        slots, weights, _ = summary
        flag_summaries = [
            value_weights((slots == slot).astype(float), weights)
            for slot in range(num_flags)
        ]
        feature_summaries += flag_summaries or [summary]
    return feature_summaries


def compute_bin_thresholds(
    summaries: Sequence[tuple], max_bins: int
) -> list[np.ndarray]:
    """Return each feature's bin edges: all midpoints, or weighted quantiles above ``max_bins``."""
    thresholds = []
    for values, weights, _ in summaries:
        midpoints = (values[:-1] + values[1:]) / 2
        cum_weights = weights.cumsum()
        if len(values) > max_bins:
            weight_per_bin = cum_weights[-1] / max_bins
            selected = []
            for index, midpoint_weight in enumerate(
                (cum_weights[:-1] + cum_weights[1:]) / 2
            ):
                if midpoint_weight > weight_per_bin * (len(selected) + 1):
                    selected.append(index)
            midpoints = midpoints[selected]
        thresholds.append(midpoints)
    return thresholds


def build_blocks(
    df: DataFrame, thresholds: Sequence[np.ndarray], common_codes: bool = False
) -> RDD:
    """Build a :func:`binned_block` for each non-empty partition."""
    block_options = {
        "thresholds": thresholds,
        "common_codes": common_codes,
        "flags": packed_flags(df),
    }
    return _map_arrow_partitions(
        drop_unpacked_features(df), partial(binned_block, **block_options)
    )


def _summarise(batches: Iterable[pa.RecordBatch]) -> list[tuple] | None:
    def summarise_batch(batch: pa.RecordBatch) -> list[tuple]:
        weights = round_to_fixed_point(batch["weight"].to_numpy())
        return [value_weights(values, weights) for values in feature_columns(batch)]

    summaries = map(summarise_batch, filter(len, batches))
    return reduce(merged_weights, summaries, next(summaries, None))


def _map_arrow_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], object]
) -> RDD:
    """Apply ``func`` to each partition's Arrow batches and return the results that are not None."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (result := func(batches)) is not None:
            yield pa.record_batch({"built": [cloudpickle.dumps(result)]})

    return df.mapInArrow(map_partition, "built binary").rdd.map(
        lambda row: pickle.loads(row.built)
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Gradient boosting on binned blocks, for large datasets and hyperparameter searches.

The loss, splits and leaf values match ``GBTClassifier``. Rows stay distributed across tasks at
about twenty bytes each, and all configurations and folds share one job per tree level.
Tasks process their rows in small chunks, which stay in the CPU cache and reuse their memory.
"""

import gc
import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from firstuse.config import BoostingConfig
from firstuse.models.binning import build_blocks
from firstuse.models.blocks import Block, Tree, round_to_fixed_point
from firstuse.models.capacity import room_to_fit
from firstuse.models.saplings import Sapling, grow_by_levels, enumerate_splits
from firstuse.models.vectors import select_with_features
from firstuse.sources.scratch import iterated

ROWS_PER_BLOCK = 500_000
# Launching a task costs about as much as aggregating a million rows.
ROWS_PER_TASK = 2_000_000
ROWS_PER_PIECE = 65_536

# Each chunk fills a histogram per node, so deeper trees need larger chunks.
_CHUNK_DEPTH = 7
_MIN_TASKS = 2
# A worker only reaches this many GC-tracked objects by importing libraries.
_MAX_SCANNED_OBJECTS = 20_000
_BYTES_PER_ROW = 16
_BYTES_PER_MARGIN = 8


@dataclass(frozen=True)
class BinnedExamples:
    """Cached blocks, each with per-row (label, weight) group ids and each group's sign and weight."""

    spark: SparkSession
    blocks: RDD
    thresholds: list[np.ndarray]
    count: int

    def boost(self, configs: Sequence[BoostingConfig]) -> list[list[Sapling]]:
        """Fit one boosted ensemble per configuration."""
        return fit_boosted_ensembles([self], configs)


def fit_boosted_ensembles(
    datasets: Sequence[BinnedExamples], configs: Sequence[BoostingConfig]
) -> list[list[Sapling]]:
    """Fit one boosted ensemble per dataset and configuration, ordered by dataset."""
    spark = datasets[0].spark
    count = sum(examples.count for examples in datasets)
    model_specs = [
        (enumerate_splits(examples.thresholds), config)
        for examples in datasets
        for config in configs
    ]
    extra_depth = max(0, *(config.max_depth - _CHUNK_DEPTH for config in configs))
    split_block = partial(_split_into_chunks, ROWS_PER_PIECE << extra_depth)
    chunk_rdds = [
        examples.blocks.flatMap(
            partial(split_block, range(first_id, first_id + len(configs)))
        )
        for examples, first_id in zip(
            datasets, range(0, len(model_specs), len(configs))
        )
    ]
    num_tasks = max(_MIN_TASKS, math.ceil(count * len(configs) / ROWS_PER_TASK))
    initial_rdd = spark.sparkContext.union(chunk_rdds).coalesce(num_tasks)
    ensembles = [[] for _ in model_specs]
    estimated_bytes = 2 * count * (_BYTES_PER_ROW + _BYTES_PER_MARGIN * len(configs))
    all_splits = [
        splits.astype(np.min_scalar_type(splits.max())) for splits, _ in model_specs
    ]
    with room_to_fit(spark, estimated_bytes), iterated(spark, initial_rdd) as state:

        def compute_level_sums(is_first: bool, requests: Mapping[int, tuple]) -> RDD:
            return state.rows.mapPartitions(
                partial(_level_sums, all_splits, is_first, requests)
            )

        for iteration in range(max(config.max_trees for config in configs)):
            builders = {
                model_id: (
                    ensembles[model_id][0].successor()
                    if iteration
                    else Sapling(splits, config.max_depth, config.min_leaf_rows)
                )
                for model_id, (splits, config) in enumerate(model_specs)
                if iteration < config.max_trees
            }
            grow_by_levels(builders, partial(compute_level_sums, iteration == 0))
            new_trees = {}
            for model_id, builder in builders.items():
                ensembles[model_id].append(builder)
                new_trees[model_id] = (
                    builder.tree,
                    tree_weights(model_specs[model_id][1])[iteration],
                )
            state.advance(partial(_update_margins, new_trees))
    return ensembles


@contextmanager
def binned(
    examples: DataFrame, count: int, thresholds: list[np.ndarray]
) -> Iterator[BinnedExamples]:
    """Bin and cache ``count`` rows of ``features``, ``label`` and ``weight``; unpersist on exit."""
    df = select_with_features(examples, "label", "weight")
    num_partitions = max(1, math.ceil(count / ROWS_PER_BLOCK))
    can_coalesce = (
        df.rdd.getNumPartitions() >= 4 * num_partitions or num_partitions == 1
    )
    df = df.coalesce(num_partitions) if can_coalesce else df.repartition(num_partitions)
    blocks = build_blocks(df, thresholds).map(_encode_label_weights)
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield BinnedExamples(examples.sparkSession, blocks, thresholds, count)
    finally:
        blocks.unpersist()


def tree_weights(config: BoostingConfig) -> list[float]:
    """Return 1 for the first tree, which fits the labels, and the learning rate for the rest."""
    return [1.0] + [float(config.learning_rate)] * (config.max_trees - 1)


def _encode_label_weights(built: tuple[Block, dict]) -> tuple:
    block, columns = built
    weights = np.unique(columns["weight"])
    group_ids = 2 * weights.searchsorted(columns["weight"]) + columns["label"]
    signs = np.tile([-1.0, 1.0], len(weights))
    return (
        block,
        group_ids.astype(np.min_scalar_type(len(signs))),
        signs,
        round_to_fixed_point(weights).repeat(2),
    )


def _split_into_chunks(size: int, model_ids: range, examples: tuple) -> Iterator[tuple]:
    """Split a block into chunks of uniform sign and weight, with a margin per row and model.

    Chunks hold plain arrays, since a class definition would be pickled again with every chunk.
    """
    block, group_ids, signs, weights = examples
    remaining = len(group_ids)
    for group_id in np.unique(group_ids):
        group_rows = np.flatnonzero(group_ids == group_id)
        for rows in np.array_split(group_rows, math.ceil(len(group_rows) / size)):
            remaining -= len(rows)
            block_arrays = block.codes.take(rows, axis=1), block.group, block.bins
            margins = {model_id: np.zeros(len(rows)) for model_id in model_ids}
            yield block_arrays, signs[group_id], weights[
                group_id
            ], remaining == 0, margins


def _update_margins(
    new_trees: Mapping[int, tuple[Tree, float]], pieces: Iterable
) -> Iterator[tuple]:
    routers = {}
    for block_arrays, sign, weight, ends_block, old_margins in pieces:
        margins = dict(old_margins)
        for model_id in margins.keys() & new_trees.keys():
            tree, tree_weight = new_trees[model_id]
            if model_id not in routers:
                routers[model_id] = Block(*block_arrays).router(
                    tree, np.arange(len(tree.left))
                )
            leaves = routers[model_id](block_arrays[0])
            margins[model_id] = old_margins[model_id] + (tree.value * tree_weight).take(
                leaves, mode="wrap"
            )
        if ends_block:
            routers.clear()
        yield block_arrays, sign, weight, ends_block, margins


def _level_sums(
    splits: Sequence[np.ndarray],
    is_first: bool,
    requests: Mapping[int, tuple],
    pieces: Iterable,
) -> Iterator[list]:
    """Yield a partition's left-child sums per model, or 0 for a model with no rows in it."""
    _freeze_gc()
    totals = dict.fromkeys(requests, 0)
    histograms = {}
    for block_arrays, sign, weight, ends_block, margins in pieces:
        for model_id in margins.keys() & requests.keys():
            if model_id not in histograms:
                histograms[model_id] = _GradientHistogram(
                    Block(*block_arrays), is_first, *requests[model_id]
                )
            histograms[model_id].add(block_arrays[0], sign, weight, margins[model_id])
            if ends_block:
                totals[model_id] += histograms.pop(model_id).left_sums(splits[model_id])
    yield list(totals.values())


def _freeze_gc() -> None:
    """Exempt imported libraries from the garbage collection that a worker runs after each task."""
    if len(gc.get_objects()) > _MAX_SCANNED_OBJECTS:
        gc.freeze()


class _GradientHistogram:
    """Accumulates one block's residuals, row counts and weights by node and code.

    Residuals are the label signs for the first tree and the negative log-loss gradient after that.
    The root's row counts and weights are the same in all trees, so only the first computes them.
    """

    def __init__(
        self, block: Block, is_first: bool, tree: Tree, nodes: np.ndarray
    ) -> None:
        self.block = block
        self.is_first = is_first
        self.count = len(nodes)
        slots = np.full(len(tree.left), len(nodes))
        slots[nodes] = np.arange(len(nodes))
        self.route = block.router(tree, slots) if tree.depth else None
        self.kinds = 3 if is_first or tree.depth else 1
        self.width = block.bins.shape[1]
        self.sums = np.zeros((len(block.codes), self.kinds, len(nodes) * self.width))

    def add(
        self, codes: np.ndarray, sign: float, weight: float, margins: np.ndarray
    ) -> None:
        """Add one chunk of the block to the histogram."""
        offsets = np.intp(0)
        if self.route:
            slots = self.route(codes)
            rows = np.flatnonzero(slots < self.count)
            offsets = slots.take(rows, mode="wrap") * np.intp(self.width)
            codes = [code_column.take(rows, mode="wrap") for code_column in codes]
            margins = margins.take(rows, mode="wrap")
        if self.is_first:
            residuals = np.full(len(margins), sign * weight)
        else:
            with np.errstate(over="ignore"):
                residuals = round_to_fixed_point(
                    4 * sign * weight / (1 + np.exp(2 * sign * margins))
                )
        bin_indices = np.empty(len(margins), np.intp)
        for code_column, sums in zip(codes, self.sums):
            np.add(offsets, code_column, out=bin_indices)
            sums[0] += np.bincount(bin_indices, residuals, sums.shape[1])
            if self.kinds > 1:
                counts = np.bincount(bin_indices, None, sums.shape[1]).astype(float)
                sums[1] += counts
                sums[2] += counts * weight

    def left_sums(self, splits: np.ndarray) -> np.ndarray:
        """Return the left-child total for each statistic, node and candidate split."""
        return self.block.by_split(splits, self.sums, self.kinds, self.count)


cloudpickle.register_pickle_by_value(sys.modules[__name__])

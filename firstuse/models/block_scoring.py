"""Score binned blocks with multiple boosted models in a single pass."""

import pickle
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from firstuse.models.binning import combined
from firstuse.models.block_boosting import BinnedExamples
from firstuse.models.blocks import Block, Tree

LOG_ODDS_LIMIT = 30.0

# An ensemble of (tree, weight) pairs.
Model = Sequence[tuple[Tree, float]]


def centring_offset(
    log_odds: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> float:
    """Find the log-odds offset that makes a histogram's mean probability equal its positive rate."""
    low, high = -LOG_ODDS_LIMIT, LOG_ODDS_LIMIT
    while high - low > 1e-9:
        middle = (low + high) / 2
        expected = (counts / (1 + np.exp(-log_odds - middle))).sum()
        low, high = (middle, high) if expected < positives.sum() else (low, middle)
    return low


def centring_offsets(examples: BinnedExamples, models: Sequence[Model]) -> list[float]:
    """Compute each model's :func:`centring_offset` on the examples."""
    histograms = combined(
        examples.blocks.map(partial(_histograms, models)), _merge_histograms
    )
    return [centring_offset(*histogram) for histogram in histograms]


def score_counts(
    examples: BinnedExamples, models: Mapping[int, tuple[Model, float]]
) -> DataFrame:
    """Count ``rows`` and positives (as ``label``) per block, ``model`` and ``score``.

    Each model is paired with its log-odds offset.
    """
    packed = examples.blocks.flatMap(partial(_pack_score_counts, models))
    return unpack_records(
        examples.spark, packed, "model int, score double, rows bigint, label bigint"
    )


def unpack_records(spark: SparkSession, packed: RDD, schema: str) -> DataFrame:
    """Build a DataFrame from records that each hold one pickled dictionary of columns."""
    return spark.createDataFrame(packed, "columns binary").mapInArrow(
        _unpack_batches, schema
    )


def _log_odds(block: Block, model: Model) -> np.ndarray:
    return 2 * sum(
        (tree.value * weight).take(block.leaves(tree)) for tree, weight in model
    )


def _count_by_value(
    values: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, ...]:
    unique_values, counts = np.unique(values, return_counts=True)
    cum_positives = np.sort(values[is_positive]).searchsorted(unique_values, "right")
    return unique_values, counts, np.diff(cum_positives, prepend=0)


def _histograms(models: Sequence[Model], examples: tuple) -> list[tuple]:
    block, group_ids, signs, _ = examples
    clipped = (
        _log_odds(block, model).clip(-LOG_ODDS_LIMIT, LOG_ODDS_LIMIT)
        for model in models
    )
    return [
        _count_by_value(np.rint(log_odds * 100) / 100, signs[group_ids] > 0)
        for log_odds in clipped
    ]


def _merge_histograms(one: list[tuple], other: list[tuple]) -> list[tuple]:
    merged = []
    for pair in zip(one, other):
        bins, *counts = np.concatenate(pair, axis=1)
        unique_bins, inverse = np.unique(bins, return_inverse=True)
        merged.append(
            (unique_bins, *(np.bincount(inverse, bin_counts) for bin_counts in counts))
        )
    return merged


def _pack_score_counts(
    models: Mapping[int, tuple[Model, float]], examples: tuple
) -> Iterator[tuple]:
    block, group_ids, signs, _ = examples
    for model_id, (model, offset) in models.items():
        log_odds, counts, positives = _count_by_value(
            _log_odds(block, model), signs[group_ids] > 0
        )
        columns = {
            "model": np.full(len(counts), model_id, np.int32),
            "score": 1 / (1 + np.exp(-log_odds - offset)),
            "rows": counts,
            "label": positives,
        }
        yield (pickle.dumps(columns),)


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for columns in batch["columns"]:
            yield pa.record_batch(pickle.loads(columns.as_py()))


cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Tests for feature value summaries and binning on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from firstuse.models.blocks import binned_block, value_weights


def test_binary_feature_is_summarised_without_sorting(monkeypatch):
    monkeypatch.setattr(np, "unique", None)
    values, weights, dropped = value_weights(
        np.array([1.0, 0, 0, 1]), np.array([1.0, 2, 4, 8])
    )
    assert (values.tolist(), weights.tolist(), dropped) == ([0, 1], [6, 9], 0)


@pytest.mark.parametrize("column", [[5.0, 5.0], [-1e12, 0.0, 1.0, 0.0]])
def test_non_binary_features_keep_all_distinct_values(column):
    values, weights, _ = value_weights(np.array(column), np.ones(len(column)))
    assert list(zip(values, weights)) == [
        (value, column.count(value)) for value in sorted(set(column))
    ]


def test_value_equal_to_threshold_falls_in_lower_bin():
    batch = pa.record_batch(
        {"features": [[value, value] for value in (0.0, 0.5, 1.0, 2.0)]}
    )
    block, _ = binned_block(
        [batch], [np.array([0.5]), np.array([0.5, 1.5])], common_codes=False
    )
    bins = [
        bin_lookup[block.codes[group]].tolist()
        for bin_lookup, group in zip(block.bins, block.group)
    ]
    assert bins == [[0, 0, 1, 1], [0, 0, 1, 2]]

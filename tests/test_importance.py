"""Test permutation importances against a reference that rescores every permuted row."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from firstuse.models import importance
from tests.brute_force import average_precision


def test_rescores_only_changed_rows_and_evaluates_all_rows(spark):
    rng = np.random.default_rng(0)
    calls = spark.sparkContext.accumulator(0)
    weights = [4, 2, 0]
    values = (rng.random((200, 3)) < [0.5, 0.05, 0.3]).astype(float)
    labels = (rng.random(200) < 0.1 + values @ weights / 8).astype(int)
    rows = list(zip(range(200), labels.tolist(), values.tolist()))
    examples = spark.createDataFrame(rows, "id int, label int, features array<double>")

    @F.udf("double")
    def score_and_count(features):
        calls.add(1)
        return sum(value * weight for value, weight in zip(features, weights)) / 8

    def with_probability(df):
        return df.withColumn("score", score_and_count("features"))

    model = SimpleNamespace(with_probability=with_probability)
    result = importance.permutation_importances(
        model, examples, "abc", repeats=2, seed=1
    )
    result = dict(result.select("feature", "importance").collect())
    scored_count = calls.value

    permuted_df = importance._with_permuted_features(
        with_probability(examples), 2, 1
    ).toPandas()
    base_ap = average_precision(labels, values @ weights / 8)
    changed_count = 0
    for index, name in enumerate("abc"):
        ap_drops = []
        for _, repeat_df in permuted_df.groupby("repeat"):
            features, permuted_features = np.stack(repeat_df.features), np.stack(
                repeat_df.donor
            )
            changed_count += (features[:, index] != permuted_features[:, index]).sum()
            features[:, index] = permuted_features[:, index]
            ap_drops.append(
                base_ap
                - average_precision(repeat_df.label.to_numpy(), features @ weights / 8)
            )
        assert result[name] == pytest.approx(np.mean(ap_drops))
    assert result["c"] == 0 and scored_count == len(rows) + changed_count

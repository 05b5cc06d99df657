"""Test that the first-transaction job scores users lazily and can score all of them."""

import pytest
from pyspark.sql import functions as F

from firstuse.config import BoostingConfig, TrainingConfig
from firstuse.jobs.training import train_first_tx_model
from firstuse.models.classes import ClassModel
from tests.brute_force import load_labelled_users

pytestmark = pytest.mark.models


def test_holdout_filter_skips_scoring_training_users(
    spark, tables, tmp_path, monkeypatch
):
    train_rows_scored = spark.sparkContext.accumulator(0)
    with_probabilities = ClassModel.with_probabilities

    @F.udf("array<double>")
    def count_training_rows(features, fold):
        train_rows_scored.add(int(fold is not None))
        return features

    def spy_with_probabilities(model, rows, prefix):
        instrumented_df = rows.withColumn(
            "features", count_training_rows("features", "fold")
        )
        return with_probabilities(model, instrumented_df, prefix)

    monkeypatch.setattr(ClassModel, "with_probabilities", spy_with_probabilities)
    inputs = [
        tables[name]
        for name in ("labelled_signups", "state_spellings", "tx_type_rules")
    ]
    config = TrainingConfig(boosting=BoostingConfig(max_trees=1, max_depth=2))
    predictions = train_first_tx_model(*inputs, str(tmp_path), config)
    users = load_labelled_users(tables.folder)
    assert len(predictions.filter("is_holdout").collect()) == users.held_out.sum()
    assert train_rows_scored.value == 0
    assert sum(row.score_spei is not None for row in predictions.collect()) == len(
        users
    )
    assert train_rows_scored.value > 0

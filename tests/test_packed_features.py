"""Test that packed features produce the same models as their one-hot equivalents."""

from datetime import date

import numpy as np
import pytest

from firstuse.config import LABEL, BoostingConfig, TrainingConfig
from firstuse.features.matrix import NUMERIC_FEATURES
from firstuse.jobs import assessment
from firstuse.models import boosting, vectors
from firstuse.models.boosting import Booster
from firstuse.models.examples import Examples, feature_array, labelled_users
from firstuse.models.vectors import PACKED, packed_flags, with_unpacked_features
from firstuse.operators.weights import ClassSizes
from tests.builders import local

pytestmark = pytest.mark.models

SETTINGS = BoostingConfig(max_trees=4, max_depth=4, min_leaf_rows=10, learning_rate=0.2)


@pytest.fixture
def stored_columns(monkeypatch):
    columns, materialise = [], vectors.materialise

    def spy_materialise(df):
        columns.extend(df.columns)
        return materialise(df)

    monkeypatch.setattr(vectors, "materialise", spy_materialise)
    return columns


@pytest.fixture(scope="module")
def packed(spark):
    # Synthetic features: categorical (one unused and one unseen index), numeric, constant categorical.
    rng = np.random.default_rng(0)
    categories = rng.choice([0, 1, 3, 4], 2_000)
    numeric_values = rng.normal(size=2_000)
    labels = rng.random(2_000) < 0.1 + 0.4 * (categories == 3) + 0.3 * (
        numeric_values > 0
    )
    features = np.column_stack([categories, numeric_values, np.zeros(2_000)]).tolist()
    rows = list(zip(range(2_000), labels.astype(int).tolist(), features))
    df = spark.createDataFrame(rows, f"id int, label int, {PACKED} array<double>")
    return with_unpacked_features(vectors.materialise(df.coalesce(2)), [4, 0, 2])


def test_packed_and_unpacked_features_produce_the_same_model(packed, monkeypatch):
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 1)
    dfs = [packed, packed.drop(PACKED)]
    models = Booster.fit_each(dfs, SETTINGS, ClassSizes.balanced_weight)
    scores = {
        tuple(local(model.with_probability(df)).score) for model in models for df in dfs
    }
    assert len(scores) == 1 and len(set(scores.pop())) > 10


def test_overwriting_features_invalidates_packed_form(packed):
    assert packed_flags(packed) == [4, 0, 2]
    assert packed_flags(packed.withColumn("features", feature_array(["id"]))) == []


def test_examples_are_materialised_without_one_hot_state_flags(tables, stored_columns):
    users = labelled_users(tables["labelled_signups"], LABEL)
    is_training = users["state_name"].isNull() | (users["state_name"] < "N")
    examples = Examples.prepare(
        users, is_training, tables["state_spellings"], TrainingConfig()
    )
    matrix = examples.matrix
    expected = matrix.transform(users, ["id"]).select(
        "id", feature_array(matrix.feature_names)
    )
    assert sorted(examples.rows.select("id", "features").collect()) == sorted(
        expected.collect()
    )
    assert PACKED in stored_columns and "features" not in stored_columns
    assert len(examples.rows.first()[PACKED]) == len(NUMERIC_FEATURES) + 1


def test_leaky_columns_are_appended_to_packed_features(tables, tmp_path, monkeypatch):
    variants = []

    def fake_unseen_scores(examples, _, split_name):
        variants.append((packed_flags(examples.rows), examples.rows.first().features))
        df = examples.rows.withColumn("split_name", split_name)
        return df.selectExpr("id", "split_name", "label", "0.5D AS score")

    monkeypatch.setattr(assessment, "_unseen_scores", fake_unseen_scores)
    monkeypatch.setattr(assessment, "write_reports", lambda *_: None)
    extract = tables["labelled_signups"], tables["state_spellings"]
    assessment.run_leakage_comparison(*extract, date(2025, 1, 31), str(tmp_path))
    (clean_flags, clean_features), (leaky_flags, leaky_features) = sorted(variants)
    assert clean_flags and leaky_flags == clean_flags + [0] * 5
    assert leaky_features[:-5] == clean_features

"""Test models on small synthetic datasets with known results."""

import time
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from firstuse.config import FUNDING_CLASSES, BoostingConfig
from firstuse.models import boosting, capacity
from firstuse.models.boosting import Booster, CalibratedBooster, TrainingSet
from firstuse.models.classes import ClassModel
from firstuse.models.examples import Fold, feature_array, repartition_for_training
from firstuse.models.importance import permutation_importances
from firstuse.models.vectors import VECTOR, with_one_hot_metadata
from firstuse.operators.splits import TooFewRowsError
from firstuse.session import in_parallel
from firstuse.sources.scratch import materialise
from tests.brute_force import auc, average_precision, isotonic
from tests.builders import make_dataframe, local

pytestmark = pytest.mark.models

FAST_BOOSTING = BoostingConfig(max_trees=3, max_depth=2, min_leaf_rows=5)
FEATURE_NAMES = ["signal", "noise", "constant"]


@pytest.fixture(scope="module")
def examples(spark):
    """Build a dataset with rare positives, most of which have a null signal."""
    rng = np.random.default_rng(3)
    is_missing = rng.random(1_200) < 0.05
    labels = rng.random(1_200) < np.where(is_missing, 0.9, 0.005)
    rows = [
        (n, int(labels[n]), None if is_missing[n] else rng.normal(), rng.normal(), 1.0)
        for n in range(1_200)
    ]
    schema = "id int, label int, signal double, noise double, constant double"
    encoded_df = make_dataframe(spark, rows, schema).select(
        "id", "label", feature_array(FEATURE_NAMES)
    )
    return materialise(repartition_for_training(encoded_df, len(rows)))


@pytest.fixture(scope="module")
def fold(examples):
    return Fold(1, examples.filter("id < 700"), examples.filter("id >= 700"))


@pytest.fixture(scope="module")
def model(fold):
    return CalibratedBooster.fit(fold, FAST_BOOSTING)


def test_learns_from_missing_values_and_matches_reference_calibration(model, fold):
    scored = local(
        model.with_probability(model.booster.with_probability(fold.validation, "raw"))
    )
    assert auc(scored.label, scored.raw) > 0.85
    np.testing.assert_allclose(
        scored.score, isotonic(scored.label, scored.raw, scored.raw), atol=1e-12
    )


def test_centring_recovers_a_low_base_rate(model, fold):
    scored = local(
        model.booster.centred_on(fold.training).with_probability(fold.training)
    )
    assert scored.score.mean() == pytest.approx(scored.label.mean(), abs=1e-3)


def test_fit_is_independent_of_input_order_and_partitioning(model, fold):
    shuffled_df = fold.training.orderBy(F.desc("id")).repartition(3)
    refitted = Booster.fit(
        materialise(repartition_for_training(shuffled_df, 700)), FAST_BOOSTING
    )
    scored = local(
        refitted.with_probability(
            model.booster.with_probability(fold.validation, "first")
        )
    )
    assert (scored.score == scored["first"]).all()


def test_importance_ranks_signal_first_and_is_zero_for_constant(model, fold):
    result = local(
        permutation_importances(model, fold.validation, FEATURE_NAMES)
    ).set_index("feature")
    scored = local(model.with_probability(fold.validation))
    assert result.base_ap.to_numpy() == pytest.approx(
        average_precision(scored.label, scored.score)
    )
    assert set(result.n_rows) == {500}
    assert result.importance["signal"] > 0.5 and result.importance_rank["signal"] == 1
    assert result.importance["constant"] == 0


@pytest.mark.parametrize(("true_class", "absent"), [("2 * label", [1]), ("1", [0, 2])])
def test_classes_absent_from_training_have_zero_probability(
    examples, true_class, absent
):
    labelled_df = examples.withColumn("true_class", F.expr(true_class))
    scored = local(
        ClassModel.fit(labelled_df, FUNDING_CLASSES, FAST_BOOSTING).with_probabilities(
            labelled_df
        )
    )
    scores = scored[["score_cash_in", "score_spei", "score_p2p"]].to_numpy()
    np.testing.assert_allclose(scores.sum(axis=1), 1)
    assert not scores[:, absent].any()
    assert (scores.argmax(axis=1) == scored.true_class).mean() > 0.9


def test_fit_rejects_empty_input(examples):
    with pytest.raises(TooFewRowsError):
        Booster.fit(examples.limit(0), FAST_BOOSTING)


def test_seeded_fit_is_independent_of_core_count(fold, monkeypatch):
    scores = []
    for cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        train_df = materialise(
            repartition_for_training(fold.training, 700, min_rows=200)
        )
        assert train_df.rdd.getNumPartitions() == 4
        scores.append(
            Booster.fit(train_df, FAST_BOOSTING)
            .with_probability(fold.validation)
            .collect()
        )
    assert scores[0] == scores[1]


def test_training_set_partitions_by_row_count_and_preserves_rows(examples, monkeypatch):
    subset_df = materialise(
        repartition_for_training(examples, 1_200, min_rows=100)
    ).filter("id < 500")
    assert TrainingSet.of(subset_df, FAST_BOOSTING).rows.rdd.getNumPartitions() == 1
    monkeypatch.setattr(boosting, "BOOSTED_ROWS_PER_TASK", 200)
    train_df, repartitioned_df = (
        TrainingSet.of(df, FAST_BOOSTING).rows
        for df in (subset_df, subset_df.repartition(5))
    )
    assert (train_df.rdd.getNumPartitions(), train_df.count()) == (3, 500)
    assert train_df.collect() == repartitioned_df.collect()


@pytest.mark.parametrize(("room", "at_once"), [(0.5, 1), (2.5, 2)])
def test_cache_capacity_limits_concurrent_fits(
    spark, model, fold, monkeypatch, room, at_once
):
    training = TrainingSet.of(fold.training, FAST_BOOSTING)
    active_fits = []
    concurrency = []

    def fake_fit(*_):
        active_fits.append(None)
        time.sleep(0.4)
        concurrency.append(len(active_fits))
        active_fits.pop()
        return model.booster.trees

    assert capacity.cache_capacity(spark) > training.cached_bytes
    monkeypatch.setattr(
        capacity, "cache_capacity", lambda _: room * training.cached_bytes
    )
    monkeypatch.setattr(boosting.GBTClassifier, "fit", fake_fit)
    in_parallel(spark, [partial(training.boost, FAST_BOOSTING)] * 4)
    assert (len(concurrency), max(concurrency)) == (4, at_once)


def test_pairing_one_hot_flags_preserves_predictions(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(5)
    categories = rng.integers(0, 22, 2_000)
    numeric_values = rng.normal(size=2_000)
    labels = rng.random(2_000) < np.where(
        np.isin(categories, [0, 3, 20]), 0.9, 0.2 * (numeric_values > 0)
    )
    features = np.column_stack([numeric_values, np.eye(22)[categories, :21]]).tolist()
    rows = list(zip(range(2_000), labels.astype(int).tolist(), features))
    df = materialise(
        spark.createDataFrame(rows, "id int, label int, features array<double>")
    )
    config = replace(FAST_BOOSTING, max_depth=4)
    annotated_df = with_one_hot_metadata(df, [range(1, 22)])
    assert not TrainingSet.of(annotated_df, config).layout.pairs
    monkeypatch.setattr("firstuse.models.vectors.MIN_PAIRED_ROWS", len(rows))
    training = TrainingSet.of(annotated_df, config)
    vectors = [row[VECTOR] for row in training.rows.collect()]
    assert {len(vector) for vector in vectors} == {12} and max(
        len(vector.values) for vector in vectors
    ) == 2

    training.boost(config).save(spark, str(tmp_path))
    unpaired_scores = Booster.fit(df, config).with_probability(df, "expected")
    scored = local(Booster.load(spark, str(tmp_path)).with_probability(unpaired_scores))
    np.testing.assert_allclose(scored.score, scored.expected, atol=1e-12, rtol=0)

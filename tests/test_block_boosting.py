"""Tests gradient boosting on binned blocks against Spark ML, using synthetic data."""

import gc
from dataclasses import replace

import numpy as np
import pytest

from firstuse.config import BoostingConfig
from firstuse.models import block_boosting, boosting, saplings
from firstuse.models.boosting import Booster, FoldEnsemble
from firstuse.models.examples import Fold
from firstuse.models.saplings import Sapling
from firstuse.operators.weights import ClassSizes
from firstuse.sources import scratch
from tests.builders import local

pytestmark = pytest.mark.models

SETTINGS = BoostingConfig(max_trees=6, max_depth=3, min_leaf_rows=20, learning_rate=0.2)
WEIGHTINGS = [None, ClassSizes.balanced_weight]


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(2)
    categories = rng.integers(0, 6, 3_000)
    numeric_features = rng.integers(0, 40, (3_000, 2))
    labels = (
        rng.random(3_000) < 0.1 + 0.3 * (categories == 2) + numeric_features[:, 0] / 150
    )
    features = np.column_stack([numeric_features, np.eye(6)[categories]]).tolist()
    rows = list(zip(range(3_000), labels.astype(int).tolist(), features))
    df = spark.createDataFrame(rows, "id int, label int, features array<double>")
    return scratch.materialise(df.coalesce(2))


@pytest.mark.parametrize("weighting", WEIGHTINGS)
def test_block_boosting_matches_spark_ml(
    spark, examples, tmp_path, monkeypatch, weighting
):
    expected = Booster.fit(examples, SETTINGS, weighting).with_probability(
        examples, "expected"
    )
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 1)
    monkeypatch.setattr(boosting, "GBTClassifier", None)
    monkeypatch.setattr(block_boosting, "ROWS_PER_BLOCK", 1_000)
    monkeypatch.setattr(scratch, "STEPS_PER_CHECKPOINT", 2)
    Booster.fit(examples, SETTINGS, weighting).save(spark, str(tmp_path))
    scored = local(Booster.load(spark, str(tmp_path)).with_probability(expected))
    np.testing.assert_allclose(scored.score, scored.expected, atol=1e-6, rtol=0)


def test_root_counts_and_weights_are_aggregated_only_for_first_tree(
    examples, monkeypatch
):
    stats_per_root = []
    original_extend = Sapling.extend

    def extend_spy(tree, sums):
        if len(tree.left) == 1:
            stats_per_root.append(len(sums))
        original_extend(tree, sums)

    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 1)
    monkeypatch.setattr(Sapling, "extend", extend_spy)
    Booster.fit(examples, replace(SETTINGS, max_trees=3), ClassSizes.balanced_weight)
    assert stats_per_root == [3, 1, 1]


def test_large_folds_share_one_job_per_level_and_match_standalone_models(
    examples, monkeypatch
):
    cutoffs = (1_500, 600, 2_000, 2_500)
    partitions_per_job = []
    original_combined = saplings.combined
    folds = [
        Fold(n, examples.filter(f"id < {n}"), examples.filter(f"id >= {n}"))
        for n in cutoffs
    ]
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 1_000)
    standalone_models = [
        Booster.fit(fold.training, SETTINGS, ClassSizes.balanced_weight)
        for fold in folds
    ]

    def combined_spy(rdd, combine):
        partitions_per_job.append(rdd.getNumPartitions())
        return original_combined(rdd, combine)

    monkeypatch.setattr(saplings, "combined", combined_spy)
    for name, rows in {
        "ROWS_PER_BLOCK": 900,
        "ROWS_PER_TASK": 2_000,
        "ROWS_PER_PIECE": 99,
    }.items():
        monkeypatch.setattr(block_boosting, name, rows)
    members = FoldEnsemble.fit(folds, SETTINGS).members
    assert partitions_per_job == [3] * (SETTINGS.max_trees * SETTINGS.max_depth)
    for member, standalone in zip(members, standalone_models, strict=True):
        rows = local(
            member.booster.with_probability(
                standalone.with_probability(examples, "expected")
            )
        )
        np.testing.assert_array_equal(rows.score, rows.expected)


@pytest.mark.parametrize("depth, leaf_rows", [(3, 20), (12, 1), (3, 2_000)])
def test_batch_scoring_matches_spark_ml(examples, monkeypatch, depth, leaf_rows):
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 1)
    settings = replace(SETTINGS, max_trees=3, max_depth=depth, min_leaf_rows=leaf_rows)
    model = Booster.fit(examples, settings)
    expected = replace(model, plain=()).with_probability(examples, "expected")
    scored = local(replace(model, trees=None).with_probability(expected))
    np.testing.assert_allclose(scored.score, scored.expected, atol=1e-14, rtol=0)


def test_all_folds_are_scored_in_one_arrow_eval_node(examples, monkeypatch, capsys):
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 1)
    folds = [
        Fold(n, examples.filter(f"id < {n}"), examples.filter(f"id >= {n}"))
        for n in (600, 900)
    ]
    FoldEnsemble.fit(folds, replace(SETTINGS, max_trees=1)).with_scores(
        examples
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_reloaded_large_model_uses_batch_scoring(
    spark, examples, tmp_path, monkeypatch
):
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 1)
    model = Booster.fit(examples, SETTINGS).centred_on(examples)
    model.save(spark, str(tmp_path))
    loaded = replace(Booster.load(spark, str(tmp_path)), trees=None)
    scored = local(
        loaded.with_probability(model.with_probability(examples, "expected"))
    )
    np.testing.assert_array_equal(scored.score, scored.expected)


def test_small_folds_are_scored_in_few_partitions(examples, monkeypatch):
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 1)
    repartitioned = scratch.materialise(examples.repartition(16))
    folds = [
        Fold(1, repartitioned.filter("id < 2500"), repartitioned.filter("id >= 2500"))
    ]
    scored = FoldEnsemble.fit(folds, replace(SETTINGS, max_trees=1)).out_of_fold(folds)
    assert scored.rdd.getNumPartitions() == 3
    assert sorted(local(scored).id) == list(range(2_500, 3_000))


@pytest.mark.parametrize("objects, freezes", [(100_000, 1), (1_000, 0)])
def test_gc_freeze_runs_only_when_many_objects_are_tracked(
    monkeypatch, objects, freezes
):
    calls = []
    monkeypatch.setattr(gc, "get_objects", lambda: range(objects))
    monkeypatch.setattr(gc, "freeze", lambda: calls.append(True))
    list(block_boosting._level_sums([], True, {}, []))
    assert len(calls) == freezes

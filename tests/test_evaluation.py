"""Test metrics, estimates and calibrators against brute-force references and edge cases."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from firstuse.config import LABEL
from firstuse.evaluation.drift import compute_feature_drift
from firstuse.evaluation.ranking import estimate_ranking_metrics, compute_metric_suite
from firstuse.plans import calibration, campaigns, features, quality
from tests.brute_force import auc, average_precision, is_near_quantile, isotonic
from tests.builders import make_dataframe, local, read_source_table
from tests.compare import assert_same_rows

SCORED_SCHEMA = "id int, score double, label int"


@pytest.fixture(scope="module")
def valid(awkward_dir):
    log = read_source_table(awkward_dir, "score_log")
    return log[log.score_w30.between(0, 1)].rename(
        columns={"score_w30": "score", LABEL: "y"}
    )


@pytest.fixture(scope="module")
def labelled(valid):
    return valid.query("y in (0, 1)")


def test_metrics_treat_tied_scores_as_one_threshold(spark):
    df = make_dataframe(
        spark, [(1, 0.9, 0), (2, 0.9, 1), (3, 0.5, 1), (4, 0.1, 0)], SCORED_SCHEMA
    )
    expected = (4, 2, (1 / 2 + 2 / 3) / 2, 2.5 / 4, 1.08 / 4, 0.0, 1.0, 0.0, 0.5)
    assert_same_rows(compute_metric_suite(df, [], (1, 50)).collect(), [expected])


def test_approx_metrics_are_within_tolerance(spark, awkward_dir, labelled):
    groups = labelled.groupby(
        ["artifact_version", labelled.channel_detail.fillna("None")]
    )
    estimates = quality.approx_ranking_metrics(spark, awkward_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        group = groups.get_group((row.artifact_version, row.channel_detail))
        assert (row.n, row.positives) == (len(group), group.y.sum())
        if row.positives == 0:
            assert row.ap is row.auc is None
        else:
            assert row.ap == pytest.approx(
                average_precision(group.y, group.score), abs=0.005
            )
            assert row.auc == pytest.approx(auc(group.y, group.score), abs=0.005)


def test_scores_in_a_single_bin_are_evaluated_exactly(spark):
    rows = [(n, 0.5 + n * 1e-9, int(n >= 50), None) for n in range(100)]
    estimate = estimate_ranking_metrics(
        make_dataframe(spark, rows, f"{SCORED_SCHEMA}, team string"), ["team"]
    )
    assert estimate.collect() == [(None, 100, 50, 1.0, 1.0)]


def test_approx_quantiles_are_within_rank_tolerance(spark, awkward_dir, valid):
    result = calibration.approx_score_quantiles(spark, awkward_dir).collect()
    assert len(result) == 3 * (valid.run_id.nunique() + 1)
    for run_id, pct, n, score in result:
        scores = valid.score if run_id == "ALL" else valid.score[valid.run_id == run_id]
        assert n == len(scores) and is_near_quantile(scores, score, pct / 100)


def npv_below(df, threshold: float) -> float:
    labels_below = df.y[df.score < threshold]
    return (labels_below == 0).mean() if len(labels_below) else 0.0


def test_npv_threshold_is_exact_when_sample_covers_all_rows(
    spark, awkward_dir, labelled
):
    candidates = np.quantile(labelled.score, np.arange(150) / 149)
    best = max(candidates, key=lambda threshold: npv_below(labelled, threshold))
    expected = (len(labelled), len(labelled), best, npv_below(labelled, best))
    assert_same_rows(
        campaigns.sampled_npv_threshold(spark, awkward_dir).collect(), [expected]
    )


def test_global_calibration(spark, awkward_dir, valid, labelled):
    expected = zip(
        valid.score_id, valid.score, isotonic(labelled.y, labelled.score, valid.score)
    )
    assert_same_rows(
        calibration.isotonic_calibration(spark, awkward_dir).collect(), expected
    )


def test_small_channels_fall_back_to_the_global_calibrator(
    spark, awkward_dir, valid, labelled
):
    sizes = labelled.channel_detail.value_counts()
    is_large = valid.channel_detail.isin(sizes.index[sizes >= 2_000])
    assert 0 < is_large.sum() < len(valid)
    expected = []
    for name, group in valid.groupby(valid.channel_detail.where(is_large, "_GLOBAL_")):
        train_df = (
            labelled
            if name == "_GLOBAL_"
            else labelled[labelled.channel_detail == name]
        )
        calibrated = isotonic(train_df.y, train_df.score, group.score)
        expected += zip(group.score_id, [name] * len(group), calibrated)
    result = calibration.channel_isotonic_calibration(spark, awkward_dir)
    assert_same_rows(result.collect(), expected)


def test_feature_drift_bins_categories_deciles_and_nulls(spark):
    rng = np.random.default_rng(5)
    schema = "kind string, age double, blank double"
    training = [("ab"[n % 2], float(rng.integers(18, 30)), None) for n in range(401)]
    ages = [rng.normal(28, 4) if n % 5 else None for n in range(300)]
    batch = [([None, "a", "c"][n % 3], age, 1.0) for n, age in enumerate(ages)]
    dfs = make_dataframe(spark, training, schema), make_dataframe(spark, batch, schema)
    result = local(compute_feature_drift(*dfs, ["kind"], ["age", "blank"])).set_index(
        "feature"
    )

    train_df, batch_df = map(local, dfs)
    deciles = train_df.age.quantile(np.arange(1, 10) / 10).to_numpy()
    for df in (train_df, batch_df):
        df["age"] = np.where(
            df.age.isna(), -1, np.searchsorted(deciles, df.age, "right")
        )
    for name in train_df:
        proportions = [
            df[name].astype(str).value_counts(normalize=True)
            for df in (train_df, batch_df)
        ]
        a, b = pd.concat(proportions, axis=1).fillna(0).to_numpy().T
        assert result.psi[name] == pytest.approx(
            ((b - a) * np.log((b + 1e-9) / (a + 1e-9))).sum()
        )
    assert (result.train_null_share["blank"], result.batch_null_share["age"]) == (
        1,
        0.2,
    )
    assert compute_feature_drift(dfs[0], dfs[1].limit(0), ["kind"], ["age"]).isEmpty()


def test_batch_feature_drift_reports_stable_gender_distribution(spark, awkward_dir):
    result = local(features.batch_feature_drift(spark, awkward_dir)).set_index(
        "feature"
    )
    assert (
        len(result) == 11
        and (result.psi >= 0).all()
        and result.drift["gender_bin"] == "stable"
    )

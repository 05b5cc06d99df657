"""Tests for training, loading and scoring that share one trained model bundle."""

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from firstuse.config import FUNDING_CLASSES
from firstuse.jobs.scoring import Run, score_batch
from firstuse.jobs.training import load_fold_metrics, train_models
from firstuse.models.bundle import BundleError, ModelBundle
from firstuse.plans import splits_sql
from firstuse.sources.batches import BatchSource, MissingColumnsError, typed_batch
from firstuse.streaming.deliveries import read_source_stream, start
from firstuse.streaming.scores import start_scoring_stream
from tests.brute_force import auc, average_precision, channel_rates, load_labelled_users
from tests.builders import local, utc
from tests.compare import assert_same_rows, run_sql

pytestmark = pytest.mark.models

RUN = Run.at(utc("2025-11-21 12:00"), "test")
CLASS_SCORES = ["score_cash_in", "score_spei", "score_p2p"]


def training_inputs(tables):
    return (
        tables["labelled_signups"],
        tables["state_spellings"],
        tables["tx_type_rules"],
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("training")


@pytest.fixture(scope="module")
def predictions(tables, folder):
    return train_models(*training_inputs(tables), str(folder))


@pytest.fixture(scope="module")
def bundle_folder(predictions, folder) -> str:
    return str(folder / "bundle")


@pytest.fixture(scope="module")
def bundle(spark, bundle_folder):
    return ModelBundle.load(spark, bundle_folder)


def assert_well_formed(scores_pdf: pd.DataFrame) -> None:
    assert scores_pdf.score_w30.between(0, 1).all()
    np.testing.assert_allclose(scores_pdf[CLASS_SCORES].sum(axis=1), 1)
    assert (
        scores_pdf.tx_type_reco == scores_pdf[CLASS_SCORES].to_numpy().argmax(axis=1)
    ).all()
    assert (
        scores_pdf.tx_type_reco_name
        == np.array(FUNDING_CLASSES)[scores_pdf.tx_type_reco]
    ).all()


def test_holdout_auc_beats_channel_rate_baseline_and_is_reported(
    spark, predictions, folder, data_dir
):
    labelled_pdf = load_labelled_users(data_dir)
    users_pdf = labelled_pdf.merge(local(predictions), on="user_id", validate="1:1")
    assert (
        len(users_pdf) == len(labelled_pdf)
        and (users_pdf.is_holdout == users_pdf.held_out).all()
    )
    assert_well_formed(users_pdf)
    train_pdf = users_pdf[~users_pdf.held_out]
    holdout_pdf = users_pdf[users_pdf.held_out]
    holdout_auc = auc(holdout_pdf.y, holdout_pdf.score_w30)
    assert holdout_auc > auc(holdout_pdf.y, channel_rates(train_pdf, holdout_pdf))
    metrics_pdf = local(spark.read.json(str(folder / "metrics"))).set_index(
        "split_name"
    )
    assert metrics_pdf.auc["holdout"] == pytest.approx(holdout_auc)
    assert spark.read.csv(str(folder / "predictions"), header=True).count() == len(
        users_pdf
    )


def test_every_booster_has_expected_tree_count(bundle):
    boosters = [member.booster for member in bundle.activation.members]
    boosters += bundle.first_tx.boosters.values()
    assert [booster.trees.getNumTrees for booster in boosters] == [100] * 8


def test_fold_metrics_match_stored_out_of_fold_scores(
    spark, predictions, folder, data_dir
):
    metrics_pdf = local(load_fold_metrics(spark, str(folder)))
    oof_pdf = pd.read_parquet(folder / "oof")
    folds_pdf = run_sql(splits_sql.EXPANDING_EMBARGO_FOLDS, data_dir).to_pandas()
    assert sorted(metrics_pdf.fold) == [1, 2, 3, 4, 5]
    assert sorted(oof_pdf.id) == sorted(folds_pdf.user_id[folds_pdf.is_validated])
    for row in metrics_pdf.itertuples():
        val_pdf = oof_pdf[oof_pdf.fold == row.fold]
        fold_users_pdf = folds_pdf[folds_pdf.fold == row.fold]
        assert (row.n_train, row.n_val) == (
            (folds_pdf.fold < row.fold).sum(),
            len(val_pdf),
        )
        assert (row.positives, row.n_embargoed) == (
            val_pdf.label.sum(),
            len(fold_users_pdf) - len(val_pdf),
        )
        assert row.ap == pytest.approx(average_precision(val_pdf.label, val_pdf.score))
        assert row.brier <= val_pdf.label.var(ddof=0)
        assert row.auc_mean == pytest.approx(metrics_pdf.auc.mean())
        assert row.brier_std == pytest.approx(metrics_pdf.brier.std())


def test_invalid_signup_timestamps_produce_null_calendar_features(
    spark, bundle, tables, tmp_path
):
    # The invalid timestamp and date are synthetic test values.
    invalid_cols = {
        "signup_ts": F.lit("2025-02-30 25:00:00"),
        "signup_date": F.lit("2025-02-30"),
    }
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "features")
    tables["scoring_batch"].withColumns(invalid_cols).write.parquet(input_dir)
    prefixes = "signup_", "near_payday", "is_holiday"
    calendar_cols = [
        name for name in bundle.matrix.feature_names if name.startswith(prefixes)
    ]
    batch_df, stream_df = (
        bundle.matrix.transform(typed_batch(input_df), []).select(*calendar_cols)
        for input_df in (
            spark.read.parquet(input_dir),
            read_source_stream(spark, input_dir, "scoring_batch"),
        )
    )
    start(
        stream_df.writeStream.option("path", output_dir), str(tmp_path)
    ).awaitTermination()
    assert (
        set(batch_df.collect())
        == set(spark.read.parquet(output_dir).collect())
        == {(None,) * 9}
    )


def test_reloaded_bundle_reproduces_scores_without_outcome_columns(
    bundle, predictions, tables
):
    labelled_df = tables["labelled_signups"].where("label_activated_30d IN (0, 1)")
    unlabelled_df = labelled_df.drop(
        *(
            "label_activated_30d",
            "activation_date_ever",
            "first_tx_type",
            "latest_tx_date",
        ),
        *("is_active", "account_level", "user_type_identifier"),
    )
    scored_df = bundle.score(unlabelled_df, ["user_id"])
    assert_same_rows(
        scored_df.collect(),
        predictions.select(*scored_df.columns).collect(),
        tolerance=0,
    )


def test_missing_features_raise_only_in_strict_mode(bundle, tables):
    batch_df = typed_batch(
        tables["scoring_batch"].drop("card_linked_date", "phone_conf_ts")
    )
    with pytest.raises(MissingColumnsError, match="card_linked_before_signup"):
        bundle.score(batch_df, ["line_id"])
    assert_well_formed(local(bundle.score(batch_df, ["line_id"], strict=False)))


def test_training_rejects_missing_columns_and_existing_output(
    tables, bundle_folder, tmp_path
):
    signups_df, *lookup_dfs = training_inputs(tables)
    with pytest.raises(MissingColumnsError, match="signup_ts"):
        train_models(signups_df.drop("signup_ts"), *lookup_dfs, str(tmp_path))
    with pytest.raises(FileExistsError):
        train_models(signups_df, *lookup_dfs, str(Path(bundle_folder).parent))


@pytest.mark.parametrize("part", ["_SUCCESS", "calibrator", "fold-5", "first_tx"])
def test_load_rejects_bundle_with_missing_artifact(
    spark, bundle_folder, tmp_path, part
):
    shutil.copytree(
        bundle_folder, tmp_path / "copy", ignore=shutil.ignore_patterns(part)
    )
    with pytest.raises(BundleError):
        ModelBundle.load(spark, str(tmp_path / "copy"))


@pytest.mark.parametrize("part", ["scaler", "vocabulary", "feature_names"])
def test_load_rejects_bundle_with_unfitted_features(
    spark, bundle_folder, tmp_path, part
):
    bundle_copy = shutil.copytree(
        bundle_folder, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )
    feature_metadata = json.loads((bundle_copy / "features.json").read_text())
    (bundle_copy / "features.json").write_text(
        json.dumps({**feature_metadata, part: None})
    )
    with pytest.raises(BundleError, match=part):
        ModelBundle.load(spark, str(bundle_copy))


def test_empty_batch_writes_no_output(spark, bundle_folder, tables, tmp_path):
    source = BatchSource(
        tables.path("scoring_batch"), condition="signup_date < DATE '2000-01-01'"
    )
    assert score_batch(spark, bundle_folder, source, RUN, str(tmp_path)).isEmpty()
    assert not list(tmp_path.iterdir())


def test_restarted_stream_scores_each_record_exactly_once(
    spark, bundle, bundle_folder, tables, tmp_path
):
    batch_df = tables["scoring_batch"]
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "scores"
    for condition in ("gender = 'male'", "gender IS DISTINCT FROM 'male'"):
        batch_df.where(condition).write.mode("append").parquet(input_dir)
        stream_df = read_source_stream(spark, input_dir, "scoring_batch")
        start_scoring_stream(
            stream_df, bundle_folder, str(output_dir)
        ).awaitTermination()
        for commit_file in (output_dir / "progress/commits").iterdir():
            commit_file.unlink()
    expected_df = bundle.score(
        typed_batch(batch_df), ["line_id", "user_id", "signup_date"]
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/predictions").collect(), expected_df.collect()
    )


def test_run_id_rejects_path_traversal():
    with pytest.raises(ValueError, match="cannot name a file"):
        Run.at(RUN.scored_at, "test", "../elsewhere")

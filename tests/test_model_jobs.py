"""Test invariants and held-out accuracy of the model training and assessment jobs."""

import json
from dataclasses import asdict, replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from firstuse.config import LABEL, BoostingConfig, TrainingConfig
from firstuse.features.matrix import NUMERIC_FEATURES
from firstuse.functions.horizons import DISJOINT_HORIZONS
from firstuse.jobs.assessment import (
    compute_feature_importance,
    run_leakage_comparison,
    run_out_of_fold_audit,
)
from firstuse.jobs.training import train_models
from firstuse.models.boosting import Booster, TrainingSet
from firstuse.models.examples import Examples, labelled_users
from firstuse.operators.ordering import MIN_RANGE_ROWS, MIN_RANGE_ROWS_SETTING
from firstuse.operators.splits import TimeSplit
from firstuse.plans import features_sql
from firstuse.plans.inputs import EXTRACT_DATE
from firstuse.sources.tables import Tables
from tests.brute_force import (
    auc,
    channel_rates,
    state_codes,
    load_labelled_users,
)
from tests.builders import local, collect_records, read_source_table, write_tables
from tests.compare import assert_same_rows, run_sql

pytestmark = pytest.mark.models

SMALL_TREES = BoostingConfig(
    learning_rate=0.3, max_depth=3, min_leaf_rows=30, max_trees=5
)
FAST_TRAINING_CONFIG = TrainingConfig(boosting=SMALL_TREES)
FAST_HORIZON_SETTINGS = {horizon.name: SMALL_TREES for horizon in DISJOINT_HORIZONS}


@pytest.fixture(autouse=True)
def ordinary_ranges(configure):
    configure({MIN_RANGE_ROWS_SETTING: MIN_RANGE_ROWS})


@pytest.fixture
def extract(tables):
    return tables["labelled_signups"], tables["state_spellings"]


@pytest.fixture(scope="module")
def users(data_dir) -> pd.DataFrame:
    return load_labelled_users(data_dir)


@pytest.fixture(scope="module")
def everyone(data_dir) -> pd.DataFrame:
    labels = run_sql(features_sql.HORIZON_LABELS, data_dir).to_pandas()
    return read_source_table(data_dir, "labelled_signups")[
        ["user_id", "channel_detail"]
    ].merge(labels)


@pytest.fixture
def quick_options(data_dir, tmp_path) -> list[str]:
    (tmp_path / "quick.json").write_text(json.dumps(asdict(FAST_TRAINING_CONFIG)))
    return [
        f"--data={data_dir}",
        f"--config={tmp_path}/quick.json",
        f"--output={tmp_path}",
    ]


def with_filtered_ledger(tables: Tables, output_dir, predicate) -> Tables:
    ledger = list(filter(predicate, collect_records(tables["fact_transaction"])))
    tables_dir = write_tables(
        tables.folder, output_dir / "tables", fact_transaction=ledger
    )
    return Tables(tables.spark, tables_dir)


def forbid_fitting(monkeypatch) -> None:
    monkeypatch.setattr(
        Booster, "fit", lambda *_: pytest.fail("a finished model was fitted again")
    )


def test_holdout_outcomes_do_not_affect_scores(tables, extract, users, tmp_path):
    signups, spellings = extract
    is_holdout = F.col("signup_date") >= users.signup_date[users.held_out].min()
    altered_df = signups.withColumns(
        {
            LABEL: F.when(is_holdout, 1 - F.col(LABEL)).otherwise(F.col(LABEL)),
            "first_tx_type": F.when(is_holdout, "SPEI_CASH_IN").otherwise(
                F.col("first_tx_type")
            ),
        }
    )
    rules = tables["tx_type_rules"]
    config = replace(FAST_TRAINING_CONFIG, folds=1)
    expected = train_models(signups, spellings, rules, f"{tmp_path}/original", config)
    result = train_models(
        altered_df.repartition(3), spellings, rules, f"{tmp_path}/changed", config
    )
    assert_same_rows(result.collect(), expected.collect())


def test_training_subsample_keeps_all_users_for_scoring(extract, users):
    labelled_df = labelled_users(extract[0], LABEL)
    config = replace(FAST_TRAINING_CONFIG, sample_pct=30)
    examples = Examples.prepare(
        labelled_df, ~TimeSplit.of(labelled_df).is_holdout, extract[1], config
    )
    assert examples.training.count() == (~users.held_out).sum() * 30 // 100
    assert examples.rows.count() == len(users)


def test_paired_state_flags_encode_each_state_uniquely(extract, monkeypatch):
    monkeypatch.setattr("firstuse.models.vectors.MIN_PAIRED_ROWS", 1)
    labelled_df = labelled_users(extract[0], LABEL)
    examples = Examples.prepare(
        labelled_df, F.lit(True), extract[1], FAST_TRAINING_CONFIG, with_folds=False
    )
    layout = TrainingSet.of(examples.training, SMALL_TREES).layout
    num_numeric = len(NUMERIC_FEATURES)
    rows = examples.rows.select("features", layout.dense()).collect()
    encodings = {
        tuple(features[num_numeric:]): tuple(vector[num_numeric:])
        for features, vector in rows
    }
    assert len(set(encodings.values())) == len(encodings) > 30
    assert all(
        len(encoded) == (len(flags) + 1) // 2 for flags, encoded in encodings.items()
    )


def test_out_of_fold_scores_are_calibrated_per_fold(extract, users, tmp_path):
    audit_df = local(
        run_out_of_fold_audit(*extract, str(tmp_path), FAST_TRAINING_CONFIG)
    )
    assert (audit_df.score.isna() == (audit_df.fold == 0)).all() and len(
        audit_df
    ) == len(users)
    scored = audit_df.query("fold > 0").sort_values(
        ["score", "id"], ascending=[False, True]
    )
    means = scored.groupby("fold")[["score", "label"]].mean()
    np.testing.assert_allclose(means.score, means.label)
    assert set(audit_df.id[audit_df.selected]) == set(scored.id[: len(scored) // 10])
    assert auc(scored.label, scored.score) > auc(
        scored.label, channel_rates(users, scored)
    )
    reports = {path.parent.name for path in tmp_path.glob("*/*.csv")}
    assert reports == {"metrics", "reliability", "fairness", "drift"}


def test_leaky_columns_inflate_metrics_and_are_reported(spark, extract, tmp_path):
    comparison_df = local(
        run_leakage_comparison(
            *extract, EXTRACT_DATE, str(tmp_path), FAST_TRAINING_CONFIG
        )
    )
    metrics = comparison_df.pivot(index="split_name", columns="variant")
    assert (metrics.n.leaky == metrics.n.clean).all() and (
        metrics.auc.leaky > metrics.auc.clean
    ).all()
    suspects = local(spark.read.csv(str(tmp_path / "suspects"), header=True))
    assert (
        set()
        < set(suspects.feature)
        <= {"is_active", "lifespan_days", "days_since_last"}
    )


def test_importance_covers_all_features_on_last_validation_block(
    extract, users, data_dir
):
    signups = extract[0].withColumn("has_loyalty", F.lit(1))
    result = local(
        compute_feature_importance(signups, extract[1], FAST_TRAINING_CONFIG)
    ).set_index("feature")
    training = users[~users.held_out]
    state_features = {
        f"state_{code}" for code in [*state_codes(training.state_name, data_dir), "OT"]
    }
    assert sorted(result.index) == sorted([*NUMERIC_FEATURES, *state_features])
    assert set(result.n_rows) == {len(training) // 6} and result.in_top_25.sum() == 25
    assert result.importance["has_loyalty"] == 0 and result.importance.max() > 0.01

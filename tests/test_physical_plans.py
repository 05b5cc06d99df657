"""Test the physical plan properties that the jobs rely on to scale."""

import pytest

from firstuse.evaluation.drift import drift_between_halves
from firstuse.evaluation.ranking import compute_metric_suite
from firstuse.operators.ordering import KEEP_ALL_POSITIONS, range_totals, with_ranges
from firstuse.plans import campaigns, cohort, features, quality
from firstuse.predictions.log import labelled_scores


@pytest.fixture
def plan_of(spark, data_dir, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(query) -> str:
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_ledger_scan_is_pruned_and_deduplicated_before_shuffle(plan_of):
    plan = plan_of(cohort.qualifying_transactions)
    assert "GreaterThanOrEqual(transaction_date" in plan
    assert "LessThan(created_account_date" in plan
    assert "loaded_at" not in plan
    assert "row_number(), 1, Partial" in plan
    assert "NestedLoop" not in plan


def test_top_predictions_are_limited_before_shuffle(plan_of):
    assert "row_number(), 20, Partial" in plan_of(campaigns.top_propensity_users)


@pytest.mark.parametrize(
    "query", [features.state_code_normalisation, features.signup_calendar_features]
)
def test_row_level_features_avoid_shuffles_and_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize("query", [quality.pr_roc_curve, quality.gains_lift_curve])
def test_global_ordering_avoids_single_partition_exchange(plan_of, query):
    plan = plan_of(query)
    assert "hashpartitioning(_range" in plan
    assert "SinglePartition" not in plan
    assert "user_id" not in plan


def test_range_totals_are_aggregated_before_window_exchange(spark, capsys):
    ranged_df, _ = with_ranges(
        spark.range(5_000).selectExpr("id", "1 AS ties"), ["id"], []
    )
    range_totals(ranged_df, [], [], KEEP_ALL_POSITIONS).explain()
    plan = capsys.readouterr().out
    assert "Coalesce" not in plan
    assert plan.index("Window") < plan.index("Exchange") < plan.index("HashAggregate")


@pytest.mark.parametrize(
    ("report", "scans"),
    [
        (drift_between_halves, 3),
        (lambda scored: compute_metric_suite(scored, ["artifact_version"], [1, 10]), 2),
    ],
)
def test_reports_scan_input_expected_number_of_times(spark, tables, report, scans):
    scored = labelled_scores(tables["score_log"])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert report(scored.mapInArrow(count_rows, scored.schema)).collect()
    assert rows_read.value == scans * scored.count()

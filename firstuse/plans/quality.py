"""Queries that evaluate the ranking and classification quality of logged scores."""

from pyspark.sql import DataFrame, SparkSession

from firstuse.cohort.rules import with_true_class
from firstuse.config import FUNDING_CLASSES, LABEL
from firstuse.evaluation.comparison import (
    compare_splits,
    rank_models,
    compute_fold_stability,
)
from firstuse.evaluation.decisions import classification_report, confusion_matrix
from firstuse.evaluation.ranking import (
    compute_budget_metrics,
    estimate_ranking_metrics,
    gains_curve,
    compute_metric_suite,
    precision_recall_curve,
)
from firstuse.functions.scores import recommendation_columns
from firstuse.functions.text import fill_null_name
from firstuse.operators.grouping import with_overall
from firstuse.operators.splits import TimeSplit
from firstuse.plans.inputs import score_log
from firstuse.predictions.log import closed_horizon_scores, labelled_scores
from firstuse.sources.tables import Tables

LIFT_PCTS = (1, 2, 5, 10)


def score_metric_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision, AUC, Brier score and lift, per model version and overall."""
    scores_df = with_overall(
        labelled_scores(score_log(spark, data_dir)), "artifact_version"
    )
    metrics_df = compute_metric_suite(scores_df, ["artifact_version"], LIFT_PCTS)
    return metrics_df.drop(*[f"recall_{pct}" for pct in LIFT_PCTS])


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision and AUC per model version and channel, to within 0.005."""
    scores_df = labelled_scores(score_log(spark, data_dir))
    filled_df = scores_df.withColumn("channel_detail", fill_null_name("channel_detail"))
    return estimate_ranking_metrics(filled_df, ["artifact_version", "channel_detail"])


def pr_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false positive rate at every distinct activation score."""
    return precision_recall_curve(labelled_scores(score_log(spark, data_dir)))


def gains_lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains and lift at each rank, for activated and non-activated users."""
    curve_df = gains_curve(labelled_scores(score_log(spark, data_dir)))
    return curve_df.withColumnRenamed("id", "score_id")


def budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and lift for contact budgets of the top 1% to 20% of scores."""
    return compute_budget_metrics(
        labelled_scores(score_log(spark, data_dir)), range(1, 21)
    )


def split_metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics across train, validation and test splits and report the train-test gap."""
    scores_df = labelled_scores(score_log(spark, data_dir)).filter(
        "signup_date IS NOT NULL"
    )
    splits_df = scores_df.withColumn("split_name", TimeSplit.of(scores_df).period)
    return compare_splits(
        compute_metric_suite(splits_df, ["split_name"], (1, 5, 10)),
        ("ap", "auc", "brier", "lift_1", "lift_5", "lift_10"),
        ("train", "validation", "test"),
    )


def fold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics and their variability across five chronological folds."""
    scores_df = labelled_scores(score_log(spark, data_dir))
    return compute_fold_stability(scores_df.filter("signup_date IS NOT NULL"))


def horizon_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model versions at each activation horizon."""
    scores_df = closed_horizon_scores(score_log(spark, data_dir), ["artifact_version"])
    return rank_models(scores_df, "horizon", "artifact_version")


def _labelled_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = score_log(spark, data_dir)
    rules = Tables(spark, data_dir).catalogue("tx_type_rules")
    labelled_df = with_true_class(log_df, rules, "funding", len(FUNDING_CLASSES), LABEL)
    return labelled_df.select(
        "true_class", recommendation_columns()["tx_type_reco"].alias("predicted_class")
    )


def tx_type_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of actual vs. recommended funding class for activated users."""
    return confusion_matrix(
        _labelled_recommendations(spark, data_dir), len(FUNDING_CLASSES)
    )


def tx_type_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the funding recommendation, per class and averaged."""
    return classification_report(
        _labelled_recommendations(spark, data_dir), FUNDING_CLASSES
    )

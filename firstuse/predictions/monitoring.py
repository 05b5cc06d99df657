"""Monitoring metrics for scoring runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstuse.config import FUNDING_CLASSES, LABEL
from firstuse.functions.scores import (
    class_columns,
    is_binary,
    is_probability,
    recommendation_columns,
)
from firstuse.operators.grouping import with_overall
from firstuse.operators.quantiles import percentiles

REPORTED_PCTS = {"p10": 10, "p50": 50, "p90": 90}
SKETCH_ACCURACY = 10_000


def _with_valid_score(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn(
        "score", F.when(is_probability("score_w30"), F.col("score_w30"))
    )


def run_summaries(
    predictions: DataFrame, class_names: Sequence[str] = FUNDING_CLASSES
) -> DataFrame:
    """Compute row counts, mean score, exact score quantiles and recommendation shares per run."""
    df = _with_valid_score(predictions).withColumns(recommendation_columns(class_names))
    share_cols = class_columns("share", class_names)
    run_stats = df.groupBy("run_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(*) - count(score) AS n_nulls"),
        F.expr("avg(score) AS mean_score"),
        *[
            F.expr(f"avg(int(tx_type_reco = {i})) AS {name}")
            for i, name in enumerate(share_cols)
        ],
    )
    quantiles = percentiles(df, "score", REPORTED_PCTS, ["run_id"])
    summaries = run_stats.join(quantiles, "run_id", "left")
    return summaries.select(
        "run_id", "n_rows", "n_nulls", "mean_score", *REPORTED_PCTS, *share_cols
    )


def sketched_quantiles(
    scored_df: DataFrame, group_col: str, pcts: Sequence[int]
) -> DataFrame:
    """Compute approximate score percentiles per group and overall, using mergeable sketches.

    Each result is an observed score from the group, with a relative rank error of at most 1/10,000.
    """
    approx_quantiles = F.percentile_approx(
        "score", [pct / 100 for pct in pcts], SKETCH_ACCURACY
    )
    return (
        with_overall(scored_df, group_col)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(pcts)), approx_quantiles).alias("found"),
        )
        .select(group_col, "n", F.explode("found").alias("pct", "score"))
        .select(group_col, "pct", "n", "score")
    )


def run_reconciliation_stats(history: DataFrame) -> DataFrame:
    """Compute per-run statistics of a history table for reconciliation against the loaded data."""
    return history.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_if(is_probability("score_w30")).alias("n_scored"),
        F.min("signup_date").alias("first_signup"),
        F.max("signup_date").alias("last_signup"),
    )


def weekly_health(predictions: DataFrame) -> DataFrame:
    """Compute mean score, score coverage and calibration by model version and signup week.

    Also supports streaming input. State is one row per version and week, so no watermark is
    needed and late data is never dropped.
    """
    week_start = F.date_sub("signup_date", F.weekday("signup_date")).alias(
        "signup_week"
    )
    label = F.when(F.col("score").isNotNull() & is_binary(LABEL), F.col(LABEL))
    return (
        _with_valid_score(predictions.filter("signup_date IS NOT NULL"))
        .withColumn("label", label)
        .groupBy("artifact_version", week_start)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(score) AS n_scored"),
            F.expr("avg(score) AS mean_score"),
            F.expr("count(label) AS n_labelled"),
            F.expr("avg(label) AS positive_rate"),
            F.expr("avg((score - label) * (score - label)) AS brier"),
        )
    )

"""Queries for score distribution, calibration and drift, computed from the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.evaluation.calibration import (
    describe_columns,
    compute_histograms,
    quantile_calibration_curve,
    uniform_calibration_curve,
)
from firstuse.evaluation.drift import drift_between_halves, compute_score_drift
from firstuse.evaluation.isotonic import Calibrators, brier_before_and_after
from firstuse.functions.horizons import DISJOINT_HORIZONS
from firstuse.functions.scores import class_columns
from firstuse.operators.grouping import OVERALL_GROUP, collapse_rare_values
from firstuse.plans.inputs import score_log
from firstuse.predictions.log import labelled_scores, valid_scores
from firstuse.predictions.monitoring import sketched_quantiles
from firstuse.sources.scratch import scratch_folder
from firstuse.sources.sinks import materialize_parquet, write_json

MAIN_CHANNELS = 4
OTHER_CHANNELS = "OTRO"


def score_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the eight published scores."""
    horizon_score_columns = [horizon.score for horizon in DISJOINT_HORIZONS]
    columns = ["score_w30", *class_columns("score"), *horizon_score_columns]
    return describe_columns(score_log(spark, data_dir), columns)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p10, p50 and p90 scores per run and overall in a single scan."""
    return sketched_quantiles(
        valid_scores(score_log(spark, data_dir)), "run_id", (10, 50, 90)
    )


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activation score histograms overall, by label and by main channel."""
    scored = valid_scores(score_log(spark, data_dir))
    channel_group = collapse_rare_values(
        scored, "channel_detail", MAIN_CHANNELS, OTHER_CHANNELS
    )
    breakdowns = {
        "overall": (F.lit(OVERALL_GROUP), 40),
        "label": (F.col("label").cast("string"), 50),
        "channel": (channel_group, 40),
    }
    return compute_histograms(scored, breakdowns)


def calibration_uniform_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed activation rates in 10 equal-width bins."""
    return uniform_calibration_curve(labelled_scores(score_log(spark, data_dir)))


def calibration_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed activation rates in 20 quantile bins."""
    return quantile_calibration_curve(labelled_scores(score_log(spark, data_dir)), 20)


def calibration_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decile calibration curves for the four largest channels and the rest combined.

    Groups with fewer than 1,000 rows are excluded.
    """
    scored = labelled_scores(score_log(spark, data_dir))
    channel_group = collapse_rare_values(
        scored, "channel_detail", MAIN_CHANNELS, OTHER_CHANNELS
    )
    grouped = scored.withColumn("channel_group", channel_group)
    curves = quantile_calibration_curve(grouped, 10, ["channel_group"], min_rows=1_000)
    return curves.drop("min_score", "max_score")


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate all valid scores with a global isotonic regression fitted on labelled rows."""
    log_df = score_log(spark, data_dir)
    output_dir = scratch_folder(spark, "calibration")
    calibrators = Calibrators.fit(labelled_scores(log_df))
    materialize_parquet(calibrators.table, f"{output_dir}/calibrators")
    calibrated = calibrators.transform(valid_scores(log_df))
    write_json(brier_before_and_after(calibrated), f"{output_dir}/brier")
    return calibrated.select("score_id", "score_w30", "calibrated")


def channel_isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate valid scores per channel; small channels fall back to the global calibrator."""
    log_df = score_log(spark, data_dir)
    calibrators = Calibrators.fit(labelled_scores(log_df), "channel_detail")
    materialize_parquet(calibrators.table, scratch_folder(spark, "calibrators"))
    return calibrators.transform(valid_scores(log_df)).select(
        "score_id", "calibrator", "calibrated"
    )


def score_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of scores for later versus earlier signups."""
    scored = valid_scores(score_log(spark, data_dir))
    return drift_between_halves(scored.filter("signup_date IS NOT NULL"))


def run_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's score drift (PSI) against the first run of the same model version."""
    drift = compute_score_drift(
        valid_scores(score_log(spark, data_dir)), "artifact_version", "run_id"
    )
    return drift.withColumnRenamed("baseline", "baseline_run")

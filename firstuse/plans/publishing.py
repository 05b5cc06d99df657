"""Queries that ingest batches and publish, store and monitor predictions."""

import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.features.alignment import align_features
from firstuse.features.scaling import RobustScaler
from firstuse.features.signup import (
    CHANNEL_CODES,
    GENDER_CODES,
    USER_TYPE_CODES,
    age_years,
    gender_bin,
)
from firstuse.functions.scores import class_columns, recommendation_columns
from firstuse.operators.splits import TimeSplit
from firstuse.plans.inputs import score_log, signups_with_outcome
from firstuse.predictions.current import CurrentScores
from firstuse.predictions.monitoring import run_reconciliation_stats, run_summaries
from firstuse.sources.batches import REQUIRED_COLUMNS, BatchSource, column_quality
from firstuse.sources.csv_files import csv_writer
from firstuse.sources.files import read_document, write_document
from firstuse.sources.scratch import materialise, scratch_folder
from firstuse.sources.sinks import publish_runs, read_runs, write_json, write_table
from firstuse.sources.tables import Tables
from firstuse.streaming.deliveries import replay_table_as_stream
from firstuse.streaming.scores import health_table, monitor_scores

SECOND_LOAD_FROM = "TIMESTAMP_LTZ '2025-07-01 00:00:00Z'"
BACKFILL_PERIOD = "signup_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'"
SERVED_FEATURES = ("account_level", "has_loyalty", "gender_bin", "age_years")


def _split_into_loads(log_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_first_load = F.expr(f"scored_at_utc < {SECOND_LOAD_FROM}")
    return log_df.filter(is_first_load), log_df.filter(~is_first_load)


def scoring_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch to CSV and ingest it, casting columns and counting invalid values per row."""
    landing_dir = scratch_folder(spark, "delivery")
    csv_writer(Tables(spark, data_dir).as_stored("scoring_batch")).save(landing_dir)
    return BatchSource(landing_dir, "csv").ingest(spark)


def scoring_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each batch column that are missing, invalid or unknown to the model."""
    known_categories = {
        "gender": GENDER_CODES,
        "user_type": USER_TYPE_CODES,
        "channel_detail": CHANNEL_CODES,
    }
    return column_quality(
        Tables(spark, data_dir).as_stored("scoring_batch"), known_categories
    )


def signup_backfill_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read January 2024 signups, selecting only the columns required for scoring."""
    table_path = Tables(spark, data_dir).path("labelled_signups")
    source = BatchSource(table_path, condition=BACKFILL_PERIOD)
    return source.read(spark).select("user_id", *REQUIRED_COLUMNS)


def serving_feature_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a saved scaler and feature list to the batch, tolerating its one missing feature."""
    artifact_dir = scratch_folder(spark, "alignment")
    users_df = signups_with_outcome(spark, data_dir)
    ages_df = users_df.filter(~TimeSplit.of(users_df).is_holdout).select(
        age_years().alias("age_years")
    )
    scaler = RobustScaler.fit(ages_df, ["age_years"], max_code_values=0)
    feature_spec = {"feature_names": SERVED_FEATURES, "scaler": asdict(scaler)}
    write_document(spark, f"{artifact_dir}/features.json", feature_spec)

    saved_spec = read_document(spark, f"{artifact_dir}/features.json")
    batch_df = BatchSource(Tables(spark, data_dir).path("scoring_batch")).ingest(spark)
    features_df = batch_df.withColumns(
        {"gender_bin": gender_bin(), "age_years": age_years()}
    )
    scaled_df = RobustScaler(**saved_spec["scaler"]).transform(
        features_df.fillna({"has_loyalty": 0})
    )
    alignment = align_features(
        scaled_df, saved_spec["feature_names"], ["line_id"], strict=False
    )
    report = {"dropped": alignment.dropped, "missing": alignment.missing}
    write_document(spark, f"{artifact_dir}/alignment.json", report)
    return alignment.rows


def prediction_run_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all runs as CSV, republish the latest to simulate a rerun, and read them back."""
    recommendations_df = score_log(spark, data_dir).withColumns(
        recommendation_columns()
    )
    predictions_df = recommendations_df.select(
        *(
            "score_id",
            "user_id",
            "signup_date",
            "score_w30",
            "tx_type_reco",
            "tx_type_reco_name",
        ),
        *class_columns("score"),
        *("run_id", "artifact_version", "scored_at_utc"),
    )
    output_dir = scratch_folder(spark, "runs")
    publish_runs(predictions_df, output_dir)
    latest_run_id = predictions_df.agg(F.max("run_id")).first()[0]
    publish_runs(predictions_df.filter(F.col("run_id") == latest_run_id), output_dir)
    return read_runs(spark, output_dir, predictions_df.schema)


def prediction_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log to a new history table in two loads and return per-run reconciliation stats."""
    table_name = f"prediction_history_{uuid.uuid4().hex}"
    location = scratch_folder(spark, "history")
    initial_df, incremental_df = _split_into_loads(score_log(spark, data_dir))
    write_table(initial_df, table_name, "replace", location)
    write_table(incremental_df, table_name)
    return run_reconciliation_stats(spark.table(table_name))


def current_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the score log in two loads and return each user's latest valid score."""
    current_scores = CurrentScores(spark, scratch_folder(spark, "current-scores"))
    for batch_df in _split_into_loads(score_log(spark, data_dir)):
        current_scores.merge(batch_df)
    return current_scores.read()


def run_metadata_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's row count, scores and recommendation mix, also writing it as JSON."""
    summaries_df = materialise(run_summaries(score_log(spark, data_dir)))
    write_json(summaries_df, scratch_folder(spark, "run-metadata"))
    return summaries_df


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the score log as a stream and return weekly health metrics per model version."""
    output_dir = scratch_folder(spark, "monitor")
    monitor_scores(
        replay_table_as_stream(Tables(spark, data_dir), "score_log"), output_dir
    ).awaitTermination()
    return health_table(spark, output_dir).read()

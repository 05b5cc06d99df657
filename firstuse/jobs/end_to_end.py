"""End-to-end pipeline from raw tables to scores for recent, still unlabelled signups."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from firstuse.cohort.labels import labelled_cohort
from firstuse.cohort.profiles import build_user_profiles, with_loyalty_account
from firstuse.config import CohortConfig, TrainingConfig
from firstuse.jobs.scoring import Run, score_batch
from firstuse.jobs.training import train_models
from firstuse.sources.files import (
    record_or_validate_settings,
    is_complete,
    resumable_table,
)
from firstuse.sources.sinks import materialize_parquet
from firstuse.sources.tables import Tables


def build_cohort(tables: Tables, config: CohortConfig, output_dir: str) -> DataFrame:
    """Build and return the training table, overwriting ``<output_dir>/cohort``."""
    return materialize_parquet(labelled_cohort(tables, config), f"{output_dir}/cohort")


def run_end_to_end(
    tables: Tables,
    config: CohortConfig,
    run: Run,
    output_dir: str,
    training_config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Build the cohort, train on it, and score all users who signed up since the cohort end date.

    Each stage is persisted under ``<output_dir>/<run id>``. A rerun with the same id resumes after
    the last completed stage.
    """
    spark, output_dir = tables.spark, f"{output_dir}/{run.run_id}"
    record_or_validate_settings(
        spark,
        output_dir,
        {"cohort": asdict(config), "training": asdict(training_config)},
    )
    cohort = resumable_table(
        spark, f"{output_dir}/cohort", lambda: labelled_cohort(tables, config)
    )

    bundle_dir = f"{output_dir}/training/bundle"
    if not is_complete(spark, bundle_dir):
        lookup_tables = tables["state_spellings"], tables.catalogue("tx_type_rules")
        train_models(cohort, *lookup_tables, f"{output_dir}/training", training_config)

    def score_new_users() -> DataFrame:
        profiles = build_user_profiles(
            tables, config.cohort_end, config.tomorrow, config.zone
        )
        users = with_loyalty_account(profiles, tables["loyalty_users"])
        id_columns = ("user_id", "channel_detail")
        return score_batch(
            spark,
            bundle_dir,
            users,
            run,
            f"{output_dir}/scoring",
            id_columns=id_columns,
        )

    return resumable_table(spark, f"{output_dir}/predictions", score_new_users)

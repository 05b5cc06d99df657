"""Backtesting by retraining on point-in-time snapshots of the ledger."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstuse.cohort.labels import labelled_cohort
from firstuse.config import CohortConfig, TrainingConfig
from firstuse.evaluation.ranking import compute_metric_suite
from firstuse.functions.localtime import local_midnight
from firstuse.models.boosting import FoldEnsemble
from firstuse.models.examples import Examples, feature_array, labelled_users
from firstuse.operators.splits import TimeSplit
from firstuse.session import in_parallel
from firstuse.sources.files import record_or_validate_settings, resumable_table
from firstuse.sources.scratch import materialise
from firstuse.sources.sinks import write_json
from firstuse.sources.tables import Tables


def run_backtest(
    tables: Tables,
    config: CohortConfig,
    dates: Sequence[date],
    output_dir: str,
    training_config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Retrain as of each date, and score the users who signed up in that model's serving period.

    Each model uses only ledger rows loaded before its date, and serves for a month or until the
    next date. Returns ``id``, ``as_of``, the point-in-time cohort counts ``n_known`` and
    ``known_positives``, the current ``label``, and ``score``. Writes each date's ``scores``,
    which act as checkpoints for reruns, and their ``metrics``.
    """
    spark, dates = tables.spark, sorted(set(dates))
    settings = {
        "cohort": asdict(config),
        "training": asdict(training_config),
        "dates": dates,
    }
    record_or_validate_settings(spark, output_dir, settings)
    cohort = resumable_table(
        spark, f"{output_dir}/cohort", lambda: labelled_cohort(tables, config)
    )

    def retrain_and_score(as_of: date, next_date: date) -> DataFrame:
        is_loaded = F.col("loaded_at") < local_midnight(F.lit(as_of), config.zone)
        ledger = tables["fact_transaction"].filter(is_loaded)
        cohort_snapshot = materialise(
            labelled_cohort(tables, replace(config, today=as_of), ledger)
        )
        users = labelled_users(cohort_snapshot, training_config.label)
        summary = users.selectExpr("max(signup_date)", "count(*)", "sum(label)")
        max_signup_date, n_users, n_positives = summary.first()
        is_holdout = TimeSplit(max_signup_date, training_config.holdout_days).is_holdout
        examples = Examples.prepare(
            users, ~is_holdout, tables["state_spellings"], training_config
        )
        model = FoldEnsemble.fit(examples.folds, training_config.boosting)
        matrix = examples.matrix

        signup_date = F.col("signup_date")
        end = F.least(F.add_months(F.lit(as_of), 1), F.lit(next_date))
        new_users = labelled_users(
            cohort.filter((signup_date >= as_of) & (signup_date < end)),
            training_config.label,
        )
        encoded = matrix.transform(new_users, ["id", "label"]).select(
            "id",
            F.lit(as_of).alias("as_of"),
            F.lit(n_users).cast("long").alias("n_known"),
            F.lit(n_positives).cast("long").alias("known_positives"),
            "label",
            feature_array(matrix.feature_names),
        )
        return model.with_scores(encoded).drop("features")

    tasks = [
        partial(
            resumable_table,
            spark,
            f"{output_dir}/scores/{as_of}",
            partial(retrain_and_score, as_of, next_date),
        )
        for as_of, next_date in zip(dates, [*dates[1:], config.cohort_end])
    ]
    scores = reduce(DataFrame.union, in_parallel(spark, tasks))
    write_json(
        compute_metric_suite(scores, ["as_of"], training_config.lift_pcts),
        f"{output_dir}/metrics",
    )
    return scores

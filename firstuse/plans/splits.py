"""Queries that split, sample and weight the training dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.cohort.rules import with_true_class
from firstuse.config import FUNDING_CLASSES, LABEL
from firstuse.functions.scores import class_name
from firstuse.operators.sampling import random_sample
from firstuse.operators.splits import (
    TimeSplit,
    expanding_folds,
    fold_membership,
    fold_sizes,
    purged_folds,
)
from firstuse.operators.weights import ClassSizes
from firstuse.plans.inputs import signups, signups_with_outcome
from firstuse.sources.scratch import materialise, scratch_folder
from firstuse.sources.sinks import materialize_parquet, write_json
from firstuse.sources.tables import Tables

GAP_DAYS = (0, 1, 7)
SAMPLE_PCT = 30


def time_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, activation rate and date range for the train, validation, test and holdout splits."""
    users = signups_with_outcome(spark, data_dir)
    summary = materialise(TimeSplit.of(users).summary(users, LABEL))
    write_json(summary, scratch_folder(spark, "splits"))
    return summary


def expanding_embargo_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training users to five expanding-window folds with a three-day embargo."""
    users = signups_with_outcome(spark, data_dir).select("user_id", "signup_date")
    fold_assignments = expanding_folds(
        users.filter(~TimeSplit.of(users).is_holdout), "user_id"
    )
    return fold_assignments.drop("signup_date")


def purged_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise forward-chaining folds for 0, 1 and 7-day gaps, and write per-user fold membership."""
    users = signups(spark, data_dir)
    folds = purged_folds(users)
    membership = materialize_parquet(
        fold_membership(users, folds, GAP_DAYS), scratch_folder(spark, "folds")
    )
    return fold_sizes(membership, folds, GAP_DAYS)


def training_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled users, flagging a reproducible 30% random sample."""
    users = signups_with_outcome(spark, data_dir)
    sample = random_sample(users, "user_id", f"n * {SAMPLE_PCT} div 100")
    sample_size = F.lit(sample.size).cast("long").alias("sample_size")
    return users.select(
        "user_id", LABEL, sample.includes.alias("is_sampled"), sample_size
    )


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two alternative weights per labelled user, each of which balances the two classes."""
    users = signups_with_outcome(spark, data_dir)
    class_sizes = ClassSizes.of(users, LABEL)
    return users.select(
        "user_id",
        LABEL,
        class_sizes.balanced_weight().alias("balanced_weight"),
        class_sizes.ratio_weight().alias("ratio_weight"),
    )


def first_tx_class_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class, class share and class weight for activated users with a funding class."""
    rules = Tables(spark, data_dir).catalogue("tx_type_rules")
    users = with_true_class(
        signups(spark, data_dir), rules, "funding", len(FUNDING_CLASSES), LABEL
    )
    targets = users.filter("true_class IS NOT NULL")
    class_sizes = ClassSizes.of(targets, "true_class")
    return targets.select(
        "user_id",
        F.col("true_class").alias("tx_class"),
        class_name("true_class").alias("tx_class_name"),
        class_sizes.share().alias("class_share"),
        class_sizes.balanced_weight().alias("class_weight"),
    )

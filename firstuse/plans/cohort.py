"""Cohort queries on user accounts and the transaction ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.cohort.labels import labels_by_hours
from firstuse.cohort.ledger import get_valid_transactions, aggregate_daily_activity
from firstuse.cohort.profiles import get_cohort_members, build_cohort_profiles
from firstuse.cohort.refresh import DailyTotalsTable, LabelTable
from firstuse.cohort.reports import (
    compute_channel_mix,
    build_activation_funnel,
    compute_activation_curve,
)
from firstuse.cohort.rules import audit_rules, compute_remap_impact
from firstuse.config import LABEL
from firstuse.functions.numbers import cents_to_currency
from firstuse.jobs.end_to_end import build_cohort
from firstuse.plans.inputs import COHORT, signups
from firstuse.sources.scratch import scratch_folder
from firstuse.sources.tables import Tables
from firstuse.streaming.deliveries import replay_table_as_stream
from firstuse.streaming.ledger import start_ledger_merge

SECOND_LOAD_FROM = "TIMESTAMP_LTZ '2025-10-01 00:00:00Z'"


def activation_cohort_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the training table: one row per cohort user, with profile and labels."""
    return build_cohort(
        Tables(spark, data_dir), COHORT, scratch_folder(spark, "cohort")
    )


def cohort_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cohort profiles with dimension attributes, local dates and cleaned confirmations."""
    return build_cohort_profiles(Tables(spark, data_dir), COHORT)


def qualifying_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's valid wallet transactions, deduplicated by transaction ID."""
    return get_valid_transactions(Tables(spark, data_dir), COHORT).select(
        "tx_id",
        "user_id",
        "tx_date",
        "tx_type",
        cents_to_currency(F.col("cents")).alias("tx_amount"),
    )


def daily_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count and amount by cohort user, local date and transaction type."""
    daily_activity = aggregate_daily_activity(
        get_valid_transactions(Tables(spark, data_dir), COHORT)
    )
    amount = cents_to_currency(F.col("cents")).alias("tx_amount")
    return daily_activity.select("user_id", "tx_date", "tx_type", "tx_count", amount)


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the signup-confirmation-activation funnel by signup month and acquisition channel."""
    tables = Tables(spark, data_dir)
    return build_activation_funnel(
        build_cohort_profiles(tables, COHORT),
        get_valid_transactions(tables, COHORT),
        COHORT,
    )


def activation_timing_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's daily activation curve over the first 30 days from signup."""
    tables = Tables(spark, data_dir)
    transactions = get_valid_transactions(tables, COHORT)
    return compute_activation_curve(
        build_cohort_profiles(tables, COHORT), transactions, COHORT
    )


def activation_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of first-transaction channels by signup month."""
    tables = Tables(spark, data_dir)
    return compute_channel_mix(
        get_cohort_members(tables, COHORT), get_valid_transactions(tables, COHORT)
    )


def horizon_labels_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort user's exact hours to first transaction and derive horizon labels."""
    tables = Tables(spark, data_dir)
    return labels_by_hours(
        get_cohort_members(tables, COHORT), get_valid_transactions(tables, COHORT)
    )


def tx_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit transaction type rules for duplicates, conflicts, unknown types and ledger coverage."""
    tables = Tables(spark, data_dir)
    return audit_rules(
        tables["tx_type_rules"],
        tables["dim_transaction_type"],
        tables["fact_transaction"],
    )


def tx_class_remap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare activated users' transaction classes under the broad and funding rule sets."""
    activated_users = signups(spark, data_dir).filter(F.col(LABEL) == 1)
    rules = Tables(spark, data_dir).catalogue("tx_type_rules")
    return compute_remap_impact(activated_users, rules, "broad", "funding")


def cohort_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labels from ledger rows loaded before October, merge the rest and flag changes."""
    tables = Tables(spark, data_dir)
    ledger = tables["fact_transaction"]
    label_table = LabelTable(tables, COHORT, scratch_folder(spark, "labels"))
    label_table.merge(ledger.filter(f"loaded_at < {SECOND_LOAD_FROM}"), load=0)
    label_table.merge(ledger.filter(f"loaded_at >= {SECOND_LOAD_FROM}"), load=1)
    return label_table.compared_with(load=0).drop("activation_date_30d")


def stream_activation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger into the label table and return the labels of activated users."""
    tables = Tables(spark, data_dir)
    label_table = LabelTable(tables, COHORT, scratch_folder(spark, "streamed-labels"))
    start_ledger_merge(
        replay_table_as_stream(tables, "fact_transaction"), label_table
    ).awaitTermination()
    activated_users = label_table.read().filter("label_activated_30d = 1")
    return activated_users.drop("label_activated_30d", "latest_tx_date")


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger into the daily totals table and return totals by date and type."""
    tables = Tables(spark, data_dir)
    totals_table = DailyTotalsTable(
        tables, COHORT, scratch_folder(spark, "streamed-totals")
    )
    start_ledger_merge(
        replay_table_as_stream(tables, "fact_transaction"), totals_table
    ).awaitTermination()
    return totals_table.read()

"""Filter and deduplicate the ledger to the transactions that qualify as wallet activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.cohort.profiles import get_cohort_members
from firstuse.cohort.rules import ACTIVATION_RULES
from firstuse.config import CohortConfig
from firstuse.functions.localtime import local_date, within_local_days
from firstuse.functions.numbers import sum_cents
from firstuse.operators.dedup import first_per_key
from firstuse.operators.joins import join_lookup
from firstuse.sources.tables import Tables


def transaction_dedup_order() -> list[Column]:
    """Return the sort order that decides which duplicate of a transaction is kept."""
    return [
        F.asc("tx_ts"),
        F.asc_nulls_last("cents"),
        F.asc("user_id"),
        F.asc("tx_type"),
    ]


def within_window(start_col: str, window_days: int) -> Column:
    """Return whether ``tx_date`` is in ``[start_col, start_col + window_days)``."""
    return F.datediff("tx_date", start_col).between(0, window_days - 1)


def _filter_activation_types(
    ledger: DataFrame, tables: Tables, config: CohortConfig
) -> DataFrame:
    enriched = ledger.join(
        tables.catalogue("dim_transaction_type"), "transaction_type_identifier"
    )
    if config.activation_types is not None:
        return enriched.filter(
            F.col("transaction_type").isin(list(config.activation_types))
        )
    rules = tables.catalogue("tx_type_rules").filter(
        F.col("rule_set") == ACTIVATION_RULES
    )
    return enriched.join(rules, "transaction_type", "left_semi")


def get_valid_transactions(
    tables: Tables, config: CohortConfig, ledger: DataFrame | None = None
) -> DataFrame:
    """Return one row per valid cohort transaction; ``ledger`` defaults to the full fact table.

    Rows are filtered before deduplication, so a reversed or misattributed duplicate never
    displaces a valid record. Amounts stay in minor units, as ``cents``.
    """
    ledger = tables["fact_transaction"] if ledger is None else ledger
    tx_ts = F.col("transaction_date")
    in_period = within_local_days(
        tx_ts, config.cohort_start, config.tomorrow, config.zone
    )
    non_reversed = ledger.filter(in_period).filter("is_reversed_flag IS NOT TRUE")
    valid = _filter_activation_types(non_reversed, tables, config).selectExpr(
        "transaction_identifier AS tx_id",
        "user_identifier AS user_id",
        "transaction_date AS tx_ts",
        "transaction_type AS tx_type",
        "transaction_amount AS cents",
    )
    members = get_cohort_members(tables, config).select("user_id", "signup_date")
    hot_keys = config.busy_accounts
    is_hot_key = None if hot_keys is None else F.col("user_id").isin(list(hot_keys))
    cohort_transactions = join_lookup(valid, members, ["user_id"], "inner", is_hot_key)
    deduplicated = first_per_key(
        cohort_transactions, ["tx_id"], transaction_dedup_order()
    )
    return deduplicated.withColumn("tx_date", local_date("tx_ts", config.zone))


def aggregate_daily_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate ``tx_count`` and ``cents`` by user, local date and transaction type.

    This limits each user to one row per date and type, so downstream steps can window by user
    even when the ledger is heavily skewed towards one account.
    """
    return transactions.groupBy("user_id", "signup_date", "tx_date", "tx_type").agg(
        F.count("*").alias("tx_count"), sum_cents(F.col("cents")).alias("cents")
    )

"""Select users by signup period and build their profiles from account data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstuse.config import CohortConfig
from firstuse.functions.localtime import (
    hours_between,
    local_date,
    local_time_to_instant,
    within_local_days,
)
from firstuse.functions.numbers import flag
from firstuse.sources.tables import Tables

EARLY_CONFIRMATION_HOURS = 7 * 24


def _load_accounts(tables: Tables, start: date, end: date, zone: str) -> DataFrame:
    created_ts = F.col("created_account_date")
    return (
        tables["dim_user"]
        .filter(within_local_days(created_ts, start, end, zone))
        .withColumn("signup_date", local_date(created_ts, zone))
        .withColumnsRenamed(
            {"user_identifier": "user_id", "created_account_date": "signup_ts"}
        )
    )


def get_cohort_members(tables: Tables, config: CohortConfig) -> DataFrame:
    """Return ``user_id``, ``signup_date`` and ``signup_ts`` for users whose window has closed."""
    accounts = _load_accounts(
        tables, config.cohort_start, config.cohort_end, config.zone
    )
    return accounts.select("user_id", "signup_date", "signup_ts")


def build_cohort_profiles(tables: Tables, config: CohortConfig) -> DataFrame:
    """Build profiles for users whose activation window has closed."""
    return build_user_profiles(
        tables, config.cohort_start, config.cohort_end, config.zone
    )


def build_user_profiles(
    tables: Tables, start: date, end: date, zone: str, *, as_recorded: bool = False
) -> DataFrame:
    """Return signups on local dates ``[start, end)``, with dimension values and confirmations.

    A confirmation dated before signup is a data error: its timestamp is set to null unless
    ``as_recorded`` is true, but the flags still treat it as confirmed.
    """
    enriched = (
        _load_accounts(tables, start, end, zone)
        .join(tables.catalogue("dim_gender"), "gender_identifier", "left")
        .join(tables.catalogue("dim_user_channel"), "channel_user_identifier", "left")
        .join(tables.catalogue("dim_user_type"), "user_type_identifier", "left")
        .withColumns(
            {
                "phone": local_time_to_instant("phone_confirmation_date", zone),
                "email": local_time_to_instant("email_confirmation_date", zone),
            }
        )
    )
    phone_ts = F.col("phone")
    email_ts = F.col("email")
    signup_ts = F.col("signup_ts")
    phone_confirmed_early = (
        hours_between(signup_ts, phone_ts) < EARLY_CONFIRMATION_HOURS
    )
    email_confirmed_early = (
        hours_between(signup_ts, email_ts) < EARLY_CONFIRMATION_HOURS
    )
    return enriched.select(
        "user_id",
        "signup_date",
        "signup_ts",
        "user_type_identifier",
        "channel_user_identifier",
        "account_level",
        "state_name",
        F.col("gender_type").alias("gender"),
        F.col("user_type_detail").alias("user_type"),
        "channel_detail",
        local_date("birth_date", zone).alias("birth_date"),
        "birth_state",
        "card_linked_date",
        "is_active",
        flag(phone_ts.isNotNull()).alias("phn_confir"),
        flag(email_ts.isNotNull()).alias("email_confir"),
        F.when((phone_ts >= signup_ts) | as_recorded, phone_ts).alias("phone_conf_ts"),
        F.when((email_ts >= signup_ts) | as_recorded, email_ts).alias("email_conf_ts"),
        flag(phone_confirmed_early).alias("phn_confir_d7"),
        flag(email_confirmed_early).alias("email_confir_d7"),
        flag(phone_confirmed_early & email_confirmed_early).alias("both_confir_d7"),
    )


def with_loyalty_account(users: DataFrame, links: DataFrame) -> DataFrame:
    """Add each user's lowest loyalty account ID, so multiple links never fan out the join."""
    accounts = links.groupBy("user_id").agg(
        F.min("account_id").alias("loyalty_account_id")
    )
    joined = users.join(accounts, "user_id", "left")
    return joined.withColumn(
        "has_loyalty", flag(F.col("loyalty_account_id").isNotNull())
    )

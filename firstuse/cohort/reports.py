"""Activation reports by signup month and channel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstuse.cohort.ledger import within_window
from firstuse.cohort.rules import activation_channel
from firstuse.config import CohortConfig
from firstuse.functions.text import fill_null_name


def _signup_month() -> Column:
    return F.trunc("signup_date", "month").alias("signup_month")


def _aggregate_window_activity(
    transactions: DataFrame, config: CohortConfig
) -> DataFrame:
    """Return each activated user's ``tx_count`` and ``first_day`` within the activation window."""
    return (
        transactions.filter(within_window("signup_date", config.window_days))
        .groupBy("user_id")
        .agg(F.count("*").alias("tx_count"), F.min("tx_date").alias("first_day"))
    )


def build_activation_funnel(
    profiles: DataFrame, transactions: DataFrame, config: CohortConfig
) -> DataFrame:
    """Report signups, confirmations, activations and median days to activate by month and channel.

    The median aggregate keeps one counter per distinct day of the window, regardless of group size.
    """
    return (
        profiles.join(
            _aggregate_window_activity(transactions, config), "user_id", "left"
        )
        .groupBy(
            _signup_month(), fill_null_name("channel_detail").alias("channel_detail")
        )
        .agg(
            F.count("*").alias("signups"),
            F.expr("count_if(phn_confir = 1 AND email_confir = 1) AS both_confirmed"),
            F.count("tx_count").alias("activated_30d"),
            F.count_if(F.col("tx_count") >= config.target_tx_count).alias(
                "five_tx_30d"
            ),
            (F.count("tx_count") / F.count("*")).alias("activation_rate"),
            F.median(F.datediff("first_day", "signup_date")).alias("median_days"),
        )
    )


def compute_channel_mix(members: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute user counts and shares by first-transaction channel for each signup month."""
    first_tx = transactions.groupBy("user_id").agg(
        F.min_by("tx_type", F.struct("tx_ts", "tx_id")).alias("tx_type")
    )
    channel = activation_channel(F.col("tx_type")).alias("activation_channel")
    channel_counts = (
        members.join(first_tx, "user_id", "left")
        .groupBy(_signup_month(), channel)
        .agg(F.count("*").alias("n_users"), F.count("tx_type").alias("n_transacting"))
    )
    month_total = F.sum("n_users").over(Window.partitionBy("signup_month"))
    return channel_counts.withColumn("user_share", F.col("n_users") / month_total)


def compute_activation_curve(
    profiles: DataFrame, transactions: DataFrame, config: CohortConfig
) -> DataFrame:
    """Compute activations and the cumulative activation rate by channel and day of the window.

    ``hazard`` is the day's activations divided by the users not yet activated, which shows when
    a reminder has the most users left to convert.
    """
    days = range(config.window_days)
    days_to_activate = F.datediff("first_day", "signup_date").alias("waited")
    user_counts = (
        profiles.join(
            _aggregate_window_activity(transactions, config), "user_id", "left"
        )
        .groupBy(
            fill_null_name("channel_detail").alias("channel_detail"), days_to_activate
        )
        .count()
    )
    daily_counts_sql = ", ".join(f"sum(if(waited = {day}, count, 0))" for day in days)
    running_total = F.sum("activated").over(
        Window.partitionBy("channel_detail").orderBy("day")
    )
    return (
        user_counts.groupBy("channel_detail")
        .agg(
            F.sum("count").alias("signups"),
            F.expr(f"array({daily_counts_sql}) AS per_day"),
        )
        .selectExpr(
            "channel_detail", "posexplode(per_day) AS (day, activated)", "signups"
        )
        .withColumns(
            {
                "cumulative_rate": running_total / F.col("signups"),
                "hazard": F.try_divide(
                    "activated", F.expr("signups + activated") - running_total
                ),
            }
        )
    )

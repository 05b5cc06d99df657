"""Campaign profit from contacting every user at or above a score threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstuse.config import CampaignConfig
from firstuse.evaluation.decisions import outcome_counts, classification_rates
from firstuse.functions.numbers import flag, ratio_or_zero
from firstuse.operators.dedup import first_per_key


def is_contacted(threshold_pct: int) -> Column:
    """Return whether the score is at or above a threshold given as an integer percentage."""
    return F.col("score") >= threshold_pct / 100


def _highest_threshold_reached() -> Column:
    rounded_pct = F.floor(F.col("score") * 100 + 0.5)
    return (rounded_pct - flag(F.col("score") < rounded_pct / 100)).cast("int")


def with_profit_metrics(confusion_df: DataFrame, campaign: CampaignConfig) -> DataFrame:
    """Add revenue, cost, profit, ROI and classification rates to confusion matrix counts."""
    contacted = F.expr("tp + fp")
    revenue = F.col("tp") * campaign.activation_value
    cost = contacted * campaign.contact_cost
    return confusion_df.withColumns(
        {
            "contacted": contacted,
            "revenue": revenue,
            "contact_cost": cost,
            "profit": revenue - cost,
            "roi_pct": ratio_or_zero((revenue - cost) * 100.0, cost),
            **classification_rates(),
        }
    )


def sweep_profit_thresholds(
    scored_df: DataFrame, campaign: CampaignConfig = CampaignConfig()
) -> DataFrame:
    """Compute profit metrics for ``threshold_pct`` 1 to 99; ``is_best`` marks the most profitable.

    Each row is counted once, in the bucket of the highest threshold it meets. Totals then come
    from a cumulative sum over the 101 buckets.
    """
    bucket = _highest_threshold_reached().alias("threshold_pct")
    threshold_grid = scored_df.sparkSession.range(0, 101, 1, 1).selectExpr(
        "int(id)", "0", "0"
    )
    counts = (
        scored_df.select(bucket, "label", F.expr("1 - label AS negative"))
        .union(threshold_grid)
        .groupBy("threshold_pct")
        .agg(F.sum("label").alias("positives"), F.sum("negative").alias("negatives"))
    )
    cumulative_window = Window.orderBy(F.desc("threshold_pct"))
    global_window = Window.partitionBy()
    tp = F.sum("positives").over(cumulative_window)
    fp = F.sum("negatives").over(cumulative_window)
    confusion_df = counts.select(
        "threshold_pct",
        tp.alias("tp"),
        fp.alias("fp"),
        (F.sum("positives").over(global_window) - tp).alias("fn"),
        (F.sum("negatives").over(global_window) - fp).alias("tn"),
    ).filter("threshold_pct BETWEEN 1 AND 99")
    rank_window = Window.orderBy(F.desc("profit"), "threshold_pct")
    sweep_df = with_profit_metrics(confusion_df, campaign)
    return sweep_df.withColumn("is_best", F.row_number().over(rank_window) == 1)


def get_best_threshold_pct(sweep_df: DataFrame) -> int:
    """Return the most profitable threshold from a :func:`sweep_profit_thresholds` result."""
    return sweep_df.filter("is_best").first().threshold_pct


def find_best_thresholds(
    scored_df: DataFrame, campaign: CampaignConfig, by: Sequence[str]
) -> DataFrame:
    """Find each group's best ``threshold_pct`` (lowest on ties), with its contacts and profit."""
    counts = scored_df.groupBy(*by, _highest_threshold_reached().alias("reached")).agg(
        F.count("*").alias("users"), F.sum("label").alias("positives")
    )
    sweep_df = (
        counts.withColumn("threshold_pct", F.expr("explode(sequence(1, 99))"))
        .groupBy(*by, "threshold_pct")
        .agg(
            F.expr("sum(if(reached >= threshold_pct, users, 0)) AS contacted"),
            F.expr("sum(if(reached >= threshold_pct, positives, 0)) AS tp"),
        )
    )
    profit = (
        F.col("tp") * campaign.activation_value
        - F.col("contacted") * campaign.contact_cost
    )
    order_by = [F.desc("profit"), "threshold_pct"]
    return first_per_key(sweep_df.withColumn("profit", profit), by, order_by)


def compute_profit_by_split(
    scored_df: DataFrame,
    splits: Sequence[str],
    threshold_pct: int,
    campaign: CampaignConfig,
) -> DataFrame:
    """Compute profit metrics at one threshold for each of ``splits``, including empty splits."""
    split_structs = [
        F.struct(
            F.lit(split).alias("split_name"),
            F.lit(threshold_pct).alias("threshold_pct"),
            *outcome_counts(
                F.when(F.col("split_name") == split, is_contacted(threshold_pct))
            ),
        )
        for split in splits
    ]
    confusion_df = scored_df.agg(F.array(*split_structs).alias("lines")).select(
        F.inline("lines")
    )
    return with_profit_metrics(confusion_df, campaign)

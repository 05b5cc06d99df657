"""Queries on the score log for decision thresholds, campaign profit, targeting and fairness."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.config import CampaignConfig
from firstuse.evaluation.decisions import OUTCOMES, outcome_counts, classification_rates
from firstuse.evaluation.fairness import (
    compute_group_rates,
    protected_attributes,
    with_parity_gaps,
)
from firstuse.evaluation.profit import (
    get_best_threshold_pct,
    sweep_profit_thresholds,
    compute_profit_by_split,
)
from firstuse.evaluation.ranking import RANKING_ORDER
from firstuse.evaluation.thresholds import (
    CENTRAL_GRID,
    FULL_GRID,
    GroupThresholds,
    best_of_all_thresholds,
    cheapest_thresholds,
    npv_cuts,
    npv_threshold_from_sample,
)
from firstuse.functions.scores import recommendation_columns
from firstuse.functions.text import fill_null_name
from firstuse.jobs.contacts import run_campaigns
from firstuse.operators.dedup import top_per_key
from firstuse.operators.grouping import with_overall
from firstuse.operators.ordering import budget_size, find_head
from firstuse.operators.splits import TimeSplit
from firstuse.plans.inputs import COHORT, score_log
from firstuse.predictions.log import (
    closed_horizon_scores,
    labelled_scores,
    valid_scores,
)
from firstuse.predictions.targeting import recommendation_mix, target_list
from firstuse.sources.scratch import scratch_folder
from firstuse.sources.sinks import materialize_parquet

# (false positive cost, false negative cost) pairs.
COST_SETTINGS = ((1, 5), (2, 2), (5, 1))
CHANNEL_COSTS = {"POS": (1, 2), "LOYALTY": (6, 1)}

CAMPAIGNS = (CampaignConfig(), CampaignConfig(contact_cost=90))
MIN_FAIRNESS_ROWS = 50


def profit_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign profit and ROI at 99 thresholds and flag the most profitable one."""
    return sweep_profit_thresholds(labelled_scores(score_log(spark, data_dir))).select(
        *(
            "threshold_pct",
            "contacted",
            "tp",
            "fp",
            "fn",
            "revenue",
            "contact_cost",
            "profit",
        ),
        *("precision_rate", "recall_rate", "roi_pct", "is_best"),
    )


def campaign_business_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the validation and test splits at the threshold that maximizes validation profit."""
    scored = labelled_scores(score_log(spark, data_dir)).filter(
        "signup_date IS NOT NULL"
    )
    split_df = scored.withColumn("split_name", TimeSplit.of(scored).period)
    threshold_pct = get_best_threshold_pct(
        sweep_profit_thresholds(split_df.filter("split_name = 'validation'"))
    )
    return compute_profit_by_split(
        split_df, ("validation", "test"), threshold_pct, CampaignConfig()
    ).select(
        *(
            "split_name",
            "threshold_pct",
            *OUTCOMES,
            "revenue",
            "contact_cost",
            "profit",
        ),
        *("roi_pct", "precision_rate", "recall_rate", "f1"),
    )


def min_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-cost threshold on a coarse and a fine grid for three FP/FN cost pairs."""
    scored = labelled_scores(score_log(spark, data_dir))
    min_cost_df = cheapest_thresholds(scored, COST_SETTINGS, (CENTRAL_GRID, FULL_GRID))
    return min_cost_df.withColumns(classification_rates()).select(
        *("grid", "cost_fp", "cost_fn", "threshold", "total_cost", *OUTCOMES),
        *("precision_rate", "recall_rate", "npv"),
    )


def max_npv_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute negative predictive value (NPV) at up to 200 rank cutoffs per model version.

    The cutoff with the highest NPV is flagged for each version.
    """
    return npv_cuts(labelled_scores(score_log(spark, data_dir)), ["artifact_version"])


def sampled_npv_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes negative predictive value on a 150,000-row sample."""
    return npv_threshold_from_sample(labelled_scores(score_log(spark, data_dir)))


def channel_cost_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a minimum-cost threshold per large channel at its FP/FN costs, plus a global fallback."""
    scored = labelled_scores(score_log(spark, data_dir))
    thresholds = GroupThresholds.fit(scored, "channel_detail", CHANNEL_COSTS)
    materialize_parquet(thresholds.table, scratch_folder(spark, "thresholds"))
    return thresholds.summary().select(
        "group_name",
        "n_rows",
        "cost_fp",
        "cost_fn",
        "threshold",
        "fp",
        "fn",
        "total_cost",
    )


def channel_threshold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply per-channel thresholds and compute classification metrics by channel and overall."""
    scored = labelled_scores(score_log(spark, data_dir))
    thresholds = GroupThresholds.fit(scored, "channel_detail", CHANNEL_COSTS)
    decisions = thresholds.decide(
        scored.select("score_id", "channel_detail", "score", "label")
    )
    materialized_df = materialize_parquet(decisions, scratch_folder(spark, "decisions"))
    filled_df = materialized_df.withColumn(
        "channel_detail", fill_null_name("channel_detail")
    )
    return (
        with_overall(filled_df, "channel_detail")
        .groupBy("channel_detail")
        .agg(*outcome_counts(F.col("predicted")))
        .withColumns(classification_rates())
        .select("channel_detail", *OUTCOMES, "precision_rate", "recall_rate", "npv")
    )


def horizon_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each horizon's minimum-cost and maximum-F1 thresholds by exhaustive search."""
    scored = closed_horizon_scores(score_log(spark, data_dir))
    return best_of_all_thresholds(scored, ["horizon"]).select(
        *("horizon", "objective", "threshold", *OUTCOMES),
        *("total_cost", "precision_rate", "recall_rate", "f1"),
    )


def top_propensity_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring predictions per run."""
    scored = valid_scores(score_log(spark, data_dir))
    top_scores = top_per_key(scored, ["run_id"], [F.desc("score_w30"), "score_id"], 20)
    return top_scores.withColumns(recommendation_columns()).select(
        "run_id",
        "row_pos",
        "score_id",
        "user_id",
        "signup_date",
        "score_w30",
        "tx_type_reco_name",
    )


def campaign_contact_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide which not-yet-activated users are profitable to contact at low and high cost."""
    table_name = f"contacts_{uuid.uuid4().hex}"
    output_dir = scratch_folder(spark, "contacts")
    decisions = run_campaigns(
        score_log(spark, data_dir), COHORT.today, table_name, output_dir, CAMPAIGNS
    )
    return decisions.drop("activation_value")


def campaign_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of users by latest score, with each user's recommended funding method."""
    return target_list(score_log(spark, data_dir))


def recommendation_mix_by_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mix of recommended funding methods in the top 1, 2, 5 and 10% of predictions."""
    return recommendation_mix(valid_scores(score_log(spark, data_dir)), (1, 2, 5, 10))


def fairness_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TPR and FPR by gender, state and channel at the minimum-error threshold."""
    scored = labelled_scores(score_log(spark, data_dir))
    min_cost_row = cheapest_thresholds(scored).first()
    threshold = F.lit(min_cost_row.threshold if min_cost_row else None).cast("double")
    attributes = {
        name: F.col(name) for name in ("gender", "state_abbr", "channel_detail")
    }
    return (
        compute_group_rates(scored, F.col("score") >= threshold, attributes)
        .filter(f"group_name IS NOT NULL AND n_rows >= {MIN_FAIRNESS_ROWS}")
        .select(
            "attribute",
            "group_name",
            "n_rows",
            threshold.alias("threshold"),
            "tpr",
            "fpr",
        )
    )


def fairness_parity_at_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-group selection rate, TPR, FPR and parity gaps when selecting the top 10%."""
    scored = labelled_scores(score_log(spark, data_dir))
    is_selected = find_head(
        scored.select("id", "score"), RANKING_ORDER, budget_size(10)
    ).includes
    return with_parity_gaps(
        compute_group_rates(scored, is_selected, protected_attributes(scored))
    )

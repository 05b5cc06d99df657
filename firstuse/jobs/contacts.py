"""Campaign targeting for users who have not activated yet."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstuse.config import LABEL, CampaignConfig, CohortConfig
from firstuse.evaluation.profit import find_best_thresholds
from firstuse.functions.scores import is_binary, recommendation_columns
from firstuse.operators.joins import join_lookup
from firstuse.predictions.current import latest_per_user
from firstuse.sources.batches import require_columns
from firstuse.sources.scratch import materialise
from firstuse.sources.sinks import materialize_parquet, write_table

_DECISION_COLUMNS = (
    "artifact_version",
    "score_w30",
    "threshold_pct",
    "contact",
    "tx_type_reco_name",
)


def run_campaigns(
    predictions: DataFrame,
    today: date,
    table: str,
    output_dir: str,
    campaigns: Sequence[CampaignConfig] = (CampaignConfig(),),
    *,
    id_columns: Sequence[str] = ("user_id",),
    table_mode: str = "append",
) -> DataFrame:
    """Return a ``contact`` decision per campaign and eligible user, using their latest valid score.

    A user is eligible while their activation window is open and no outcome is known. Each model
    version uses the threshold that maximises profit on its labelled users, and selects no contacts
    if it has none. Writes the ``thresholds`` with contact counts and profit to ``output_dir``, and
    loads the selected users into ``table``. A new table is stored at ``<output_dir>/<table>``.
    """
    latest = latest_per_user(require_columns(predictions, id_columns)).withColumns(
        recommendation_columns()
    )
    is_in_window = F.datediff(F.lit(today), "signup_date").between(
        0, CohortConfig.window_days - 1
    )
    is_eligible = (
        is_in_window & F.col(LABEL).isNull() & F.col("activation_date_ever").isNull()
    )
    required_cols = [
        *id_columns,
        "artifact_version",
        "score_w30",
        "tx_type_reco_name",
        LABEL,
    ]
    users = materialise(
        latest.filter(is_eligible | is_binary(LABEL)).select(
            *dict.fromkeys(required_cols)
        )
    )
    labelled = users.filter(is_binary(LABEL)).selectExpr(
        "artifact_version", "score_w30 AS score", f"{LABEL} AS label"
    )

    campaign_keys = {
        campaign: F.struct(
            F.lit(campaign.contact_cost).alias("contact_cost"),
            F.lit(campaign.activation_value).alias("activation_value"),
        )
        for campaign in campaigns
    }
    campaign_thresholds = [
        find_best_thresholds(labelled, campaign, ["artifact_version"]).withColumn(
            "campaign", key
        )
        for campaign, key in campaign_keys.items()
    ]
    thresholds = materialize_parquet(
        reduce(DataFrame.union, campaign_thresholds), f"{output_dir}/thresholds"
    )
    exploded_campaigns = F.explode(F.array(*campaign_keys.values()))
    eligible_users = users.filter(F.col(LABEL).isNull()).withColumn(
        "campaign", exploded_campaigns
    )
    decisions = (
        join_lookup(eligible_users, thresholds, ["campaign", "artifact_version"])
        .withColumn(
            "contact", F.expr("coalesce(score_w30 >= threshold_pct / 100, false)")
        )
        .select("campaign.*", *dict.fromkeys([*id_columns, *_DECISION_COLUMNS]))
    )
    write_table(
        decisions.filter("contact").drop("contact"),
        table,
        table_mode,
        f"{output_dir}/{table}",
    )
    return decisions

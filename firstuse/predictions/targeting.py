"""Campaign target lists and transaction type recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstuse.evaluation.ranking import RANKING_ORDER
from firstuse.functions.scores import recommendation_columns
from firstuse.operators.ordering import budget_size, find_head, rank_rows
from firstuse.predictions.current import latest_per_user
from firstuse.sources.scratch import materialise


def target_list(predictions: DataFrame, budget_pct: int = 10) -> DataFrame:
    """Return the top ``budget_pct`` percent of users by latest score, including ties at the cutoff.

    ``within_budget`` flags exactly the budgeted number of users; ties are broken by user id.
    """
    latest_scores = latest_per_user(predictions).withColumns(recommendation_columns())
    users = materialise(
        latest_scores.select("user_id", "score_w30", "tx_type_reco_name")
    )
    sort_keys = ["-score_w30", "user_id"]
    top_k = find_head(users, sort_keys, budget_size(budget_pct))
    targets = users.filter(
        F.col("score_w30") >= (top_k.last.score_w30 if top_k.last else 0.0)
    )
    return rank_rows(targets, sort_keys).select(
        "user_id",
        "row_pos",
        "score_w30",
        (F.col("row_pos") <= top_k.size).alias("within_budget"),
        "tx_type_reco_name",
    )


def recommendation_mix(scored_df: DataFrame, budget_pcts: Sequence[int]) -> DataFrame:
    """Compute the distribution of recommended classes in the top ``k`` rows for each budget."""
    df = scored_df.withColumns(recommendation_columns()).select(
        "id", "score", "tx_type_reco_name"
    )
    within_max_budget = f"first_pos <= {budget_size(max(budget_pcts))}"
    class_counts = (
        rank_rows(df, RANKING_ORDER, keep=within_max_budget)
        .withColumn("budget_pct", F.explode(F.lit(list(budget_pcts))))
        .withColumn("k", F.expr(budget_size("budget_pct")))
        .filter("row_pos <= k AND tx_type_reco_name IS NOT NULL")
        .groupBy("budget_pct", "tx_type_reco_name", "k")
        .agg(F.count("*").alias("n_rows"))
    )
    total_recommendations = F.sum("n_rows").over(Window.partitionBy("budget_pct"))
    return class_counts.withColumn(
        "reco_share", F.col("n_rows") / total_recommendations
    )

"""Group fairness metrics: demographic parity and equalised odds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.evaluation.decisions import outcome_counts, classification_rates
from firstuse.features.states import OTHER_STATE
from firstuse.functions.text import fill_null_name
from firstuse.operators.grouping import collapse_rare_values, to_long_format
from firstuse.sources.scratch import materialise

TOP_N_STATES = 10


def protected_attributes(scored_df: DataFrame) -> dict[str, Column]:
    """Return gender, channel and state expressions, with rare states collapsed into one group."""
    return {
        "gender": fill_null_name("gender"),
        "channel_detail": fill_null_name("channel_detail"),
        "state_abbr": collapse_rare_values(
            scored_df, "state_abbr", TOP_N_STATES, OTHER_STATE
        ),
    }


def compute_group_rates(
    scored_df: DataFrame, is_selected: Column, attributes: Mapping[str, Column]
) -> DataFrame:
    """Compute the selection rate, TPR and FPR per ``attribute`` and ``group_name``."""
    decisions_df = scored_df.withColumn("selected", is_selected)
    return (
        to_long_format(
            decisions_df,
            attributes,
            "attribute",
            "group_name",
            keep=["label", "selected"],
        )
        .groupBy("attribute", "group_name")
        .agg(F.count("*").alias("n_rows"), *outcome_counts(F.col("selected")))
        .withColumns(classification_rates())
        .selectExpr(
            "attribute",
            "group_name",
            "n_rows",
            "tp + fp AS n_selected",
            "(tp + fp) / n_rows AS selection_rate",
            "recall_rate AS tpr",
            "fpr",
        )
    )


def with_parity_gaps(group_rates: DataFrame) -> DataFrame:
    """Add each attribute's demographic parity and equalised odds gaps to its group rates."""
    group_rates = materialise(group_rates)
    gaps = group_rates.groupBy("attribute").agg(
        F.expr("max(selection_rate) - min(selection_rate) AS dp_diff"),
        F.expr("greatest(max(tpr) - min(tpr), max(fpr) - min(fpr)) AS eo_diff"),
    )
    return group_rates.join(gaps, "attribute")

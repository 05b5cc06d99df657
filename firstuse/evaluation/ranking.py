"""Ranking metrics: average precision, AUC, lift, and their underlying curves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstuse.functions.numbers import ratio_or_zero
from firstuse.operators.joins import join_lookup
from firstuse.operators.ordering import (
    budget_size,
    position_filter,
    rank_rows,
    rank_values,
)
from firstuse.sources.scratch import materialise

RANKING_ORDER = ("-score", "id")

SKETCH_BINS = 8_192


def _ranking_aggregates() -> list[Column]:
    """Build metric aggregates over distinct scores with running totals in descending score order.

    Tied rows share one threshold. Average precision uses the step-wise sum because the trapezoidal
    rule in Spark ML's evaluator underestimates it.
    """
    concordant_pairs = "(ties - label) * (cum_label - label / 2)"
    return [
        F.expr("sum(ties) AS n"),
        F.expr("sum(label) AS positives"),
        F.expr("try_divide(sum(label * (cum_label / row_pos)), sum(label)) AS ap"),
        F.expr(
            f"try_divide(sum({concordant_pairs}), double(sum(label)) * sum(ties - label)) AS auc"
        ),
    ]


def _brier_score() -> Column:
    squared_errors = (
        "label * (1 - score) * (1 - score) + (ties - label) * score * score"
    )
    return F.expr(f"sum({squared_errors}) / sum(ties) AS brier")


def compute_ranking_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute ``n``, ``positives``, ``ap``, ``auc`` and ``brier`` for each non-empty group.

    For pre-aggregated input, ``weight`` names the row count column and ``label`` counts positives.
    """
    ranked_df = rank_values(
        scored_df, "score", by, ["label"], descending=True, weight=weight
    )
    return (
        ranked_df.groupBy(*by)
        .agg(*_ranking_aggregates(), _brier_score())
        .filter("n > 0")
    )


def compute_metric_suite(
    scored_df: DataFrame, by: Sequence[str], pcts: Sequence[int]
) -> DataFrame:
    """Extend :func:`compute_ranking_metrics` with ``lift_<p>`` and ``recall_<p>`` for the top p%.

    Equal scores are aggregated before the shuffle. Individual rows are ranked, by id, only when
    a cutoff falls within a group of tied scores that contains both labels.
    """
    cutoff_exprs = [
        f"""max(if({position_filter(budget_size(pct))}, struct(
            {pct} AS pct,
            score,
            {budget_size(pct)} - first_pos + 1 AS taken,
            cum_label - label AS hits_before,
            CASE WHEN label = ties THEN {budget_size(pct)} - first_pos + 1
                 WHEN label = 0 OR {budget_size(pct)} = row_pos THEN label END AS hits), NULL))"""
        for pct in pcts
    ]
    group_key = F.struct(F.lit(0), *by).alias("_group")
    ranked_df = rank_values(scored_df, "score", by, ["label"], descending=True)
    aggs = (
        *_ranking_aggregates(),
        _brier_score(),
        F.expr(f"array({', '.join(cutoff_exprs)}) AS cuts"),
    )
    metrics = materialise(
        ranked_df.groupBy(*by).agg(*aggs).filter("n > 0").select("*", group_key)
    )
    cutoffs_df = _fill_hits_at_cutoffs(
        metrics.select("_group", F.inline("cuts")),
        scored_df.select(group_key, "id", "score", "label"),
    )
    hit_exprs = [
        F.expr(f"max(if(pct = {p}, hits_before + hits, NULL)) AS hits_{p}")
        for p in pcts
    ]
    return metrics.join(
        cutoffs_df.groupBy("_group").agg(*hit_exprs), "_group"
    ).selectExpr(
        *metrics.drop("cuts", "_group").columns,
        *[
            f"try_divide(hits_{p} / {budget_size(p)}, positives / n) AS lift_{p}"
            for p in pcts
        ],
        *[f"try_divide(hits_{p}, positives) AS recall_{p}" for p in pcts],
    )


def _fill_hits_at_cutoffs(cutoffs_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Fill null ``hits`` with the number of positives in the first ``taken`` tied rows, by id."""
    join_keys = ["_group", "score"]
    cutoff_cols = ["pct", "taken", "hits_before"]
    unresolved_df = cutoffs_df.filter("hits IS NULL")
    if unresolved_df.isEmpty():
        return cutoffs_df
    lookup_df = materialise(
        unresolved_df.groupBy(*join_keys).agg(
            F.collect_list(F.struct(*cutoff_cols)).alias("cuts")
        )
    )
    tied_df = join_lookup(scored_df, lookup_df, join_keys, "inner").select(
        *join_keys, "id", "label", F.inline("cuts")
    )
    ranked_df = rank_rows(
        materialise(tied_df),
        ["id"],
        ["_group", *cutoff_cols],
        ["label"],
        position_filter("taken"),
    )
    resolved_df = ranked_df.withColumnRenamed("cum_label", "hits").select(
        *cutoffs_df.columns
    )
    return cutoffs_df.filter("hits IS NOT NULL").union(resolved_df)


def estimate_ranking_metrics(
    scored_df: DataFrame, by: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Estimate ``ap`` and ``auc`` to within ``tolerance``, usually with one small shuffle.

    Scores are counted in fixed-width bins. The error from ignoring the order within bins that hold
    several distinct scores is bounded, and that bound is computed along with the estimate.
    Groups whose bound exceeds the tolerance fall back to exact evaluation.
    """
    bins = scored_df.groupBy(
        *by, F.floor(F.col("score") * SKETCH_BINS).alias("bin")
    ).agg(
        F.expr("count(*) AS ties"),
        F.expr("sum(label) AS label"),
        F.expr("min(score) < max(score) AS mixed"),
    )
    cumulative_window = Window.partitionBy(*by).orderBy(F.desc("bin"))
    ranked_df = bins.withColumns(
        {
            "row_pos": F.sum("ties").over(cumulative_window),
            "cum_label": F.sum("label").over(cumulative_window),
        }
    )
    max_precision = "cum_label / (row_pos - ties + label)"
    min_precision = "(cum_label - label + 1) / (row_pos - label + 1)"
    error_bound = f"""greatest(
        try_divide(
            sum(if(mixed AND label > 0, label * ({max_precision} - {min_precision}), 0)),
            sum(label)),
        try_divide(
            sum(if(mixed, label / 2 * (ties - label), 0)), double(sum(label)) * sum(ties - label)),
        0) AS error"""
    estimates = materialise(
        ranked_df.groupBy(*by).agg(*_ranking_aggregates(), F.expr(error_bound))
    )
    accepted_df = estimates.filter(F.col("error") <= tolerance).drop("error")
    group_key = F.struct(*by).alias("group")
    fallback_groups = estimates.filter(F.col("error") > tolerance).select(group_key)
    if fallback_groups.isEmpty():
        return accepted_df
    fallback_df = join_lookup(
        scored_df.select("*", group_key), fallback_groups, ["group"], "left_semi"
    )
    return accepted_df.unionByName(
        compute_ranking_metrics(fallback_df, by).drop("brier")
    )


def precision_recall_curve(scored_df: DataFrame) -> DataFrame:
    """Compute the precision-recall and ROC curves, with one point per distinct score."""
    return rank_values(scored_df, "score", sums=["label"], descending=True).selectExpr(
        "score AS threshold",
        "cum_label AS tp",
        "row_pos - cum_label AS fp",
        "cum_label / row_pos AS precision_rate",
        "try_divide(cum_label, total_label) AS recall_rate",
        "try_divide(row_pos - cum_label, n - total_label) AS fpr",
    )


def gains_curve(scored_df: DataFrame) -> DataFrame:
    """Compute cumulative gain and lift at every row, for the positive and negative classes."""
    stacked_df = scored_df.selectExpr(
        "id",
        "stack(2, 1, -score, label, 0, score, 1 - label) AS (target_class, remoteness, hit)",
    )
    ranked_df = rank_rows(stacked_df, ["remoteness", "id"], ["target_class"], ["hit"])
    share = F.expr("row_pos / n")
    gain = ratio_or_zero("cum_hit", "total_hit")
    return ranked_df.select(
        "target_class",
        "row_pos",
        "id",
        F.col("cum_hit").alias("hits"),
        share.alias("population_share"),
        gain.alias("gain"),
        (gain / share).alias("lift"),
    )


def compute_budget_metrics(scored_df: DataFrame, pcts: Sequence[int]) -> DataFrame:
    """Compute precision, recall and lift when only the top ``budget_pct`` percent are contacted."""
    next_pct = (
        f"if(first_pos = 1, 0, least((first_pos * 100 + n - 1) div n, {max(pcts)}))"
    )
    cutoffs_df = rank_rows(
        scored_df,
        RANKING_ORDER,
        sums=["label"],
        keep=position_filter(budget_size(next_pct)),
    )
    return (
        cutoffs_df.withColumn("budget_pct", F.explode(F.lit(list(pcts))))
        .filter(f"row_pos = {budget_size('budget_pct')}")
        .selectExpr(
            "budget_pct",
            "row_pos AS k",
            "cum_label AS tp",
            "score AS cut_score",
            "cum_label / row_pos AS precision_rate",
            "coalesce(try_divide(cum_label, total_label), 0) AS recall_rate",
            "try_divide(cum_label / row_pos, total_label / n) AS lift",
        )
    )

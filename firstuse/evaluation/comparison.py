"""Compare metrics across periods, folds and models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstuse.evaluation.ranking import compute_ranking_metrics
from firstuse.operators.splits import TooFewRowsError, expanding_folds

# Exclusive upper bound on the absolute percentage change in average precision for each verdict.
DROP_PCT_THRESHOLDS = {"excellent": 10, "good": 20}


def drop_pct(baseline: Column, value: Column) -> Column:
    """Return the percentage drop from ``baseline`` to ``value``, or null if the baseline is 0."""
    return F.try_divide((baseline - value) * 100, baseline)


def compare_splits(
    metrics: DataFrame, metric_names: Sequence[str], splits: Sequence[str]
) -> DataFrame:
    """Pivot to one row per metric and one column per split, with the first-to-last split change.

    ``metrics`` has one row per ``split_name``. Average precision also gets a ``verdict``.
    """
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            *[
                F.expr(
                    f"max(if(split_name = '{split}', {name}, NULL)) AS {split}_value"
                )
                for split in splits
            ],
        )
        for name in metric_names
    ]
    first = F.col(f"{splits[0]}_value")
    last = F.col(f"{splits[-1]}_value")
    drop = drop_pct(first, last)
    verdicts = [
        F.when(F.abs(drop) < threshold, name)
        for name, threshold in DROP_PCT_THRESHOLDS.items()
    ]
    has_verdict = (F.col("metric") == "ap") & drop.isNotNull()
    pivoted = metrics.agg(F.array(*metric_structs).alias("lines")).select(
        F.inline("lines")
    )
    return pivoted.withColumns(
        {
            f"{splits[-1]}_delta": last - first,
            f"{splits[-1]}_drop_pct": drop,
            "verdict": F.when(has_verdict, F.coalesce(*verdicts, F.lit("review"))),
        }
    )


def compute_fold_stability(
    scored: DataFrame, num_folds: int = 5, embargo_days: int = 3
) -> DataFrame:
    """Compute metrics per embargoed time-series fold, with their mean and standard deviation."""
    dated_scores = scored.select("id", "signup_date", "score", "label")
    try:
        validation_rows = expanding_folds(
            dated_scores, "id", num_folds, embargo_days
        ).filter("is_validated")
    except TooFewRowsError:
        validation_rows = dated_scores.limit(0).withColumn("fold", F.lit(0))
    metrics = compute_ranking_metrics(validation_rows, ["fold"])
    return metrics.selectExpr(
        "fold", "n AS n_val", "ap", "auc", "brier", *_fold_summary_exprs("ap", "auc")
    )


def compute_fold_metrics(out_of_fold: DataFrame, examples: DataFrame) -> DataFrame:
    """Compute row counts and metrics per fold, with each metric's mean and standard deviation.

    ``examples`` holds the ``fold`` of every training row, including rows not used for validation.
    """
    fold_counts = (
        examples.filter("fold IS NOT NULL")
        .groupBy("fold")
        .agg(F.count("*").alias("size"))
    )
    sizes = fold_counts.selectExpr(
        "*", "sum(size) OVER (ORDER BY fold) - size AS n_train"
    )
    metric_names = "ap", "auc", "brier"
    return (
        compute_ranking_metrics(out_of_fold, ["fold"])
        .join(sizes, "fold")
        .selectExpr(
            "fold",
            "n_train",
            "n AS n_val",
            "positives",
            "size - n AS n_embargoed",
            *metric_names,
        )
        .selectExpr("*", *_fold_summary_exprs(*metric_names))
    )


def _fold_summary_exprs(*metric_names: str) -> list[str]:
    statistics = {"mean": "avg", "std": "stddev_samp"}
    return [
        f"{function}({metric}) OVER () AS {metric}_{suffix}"
        for metric in metric_names
        for suffix, function in statistics.items()
    ]


def rank_models(scored: DataFrame, task_col: str, model_col: str) -> DataFrame:
    """Compute metrics per task and model, with a per-task ``model_rank`` by average precision.

    Ranking uses rounded values so that floating-point summation order cannot break a tie.
    """
    rank_window = Window.partitionBy(task_col).orderBy(
        F.desc_nulls_last(F.round("ap", 12)), model_col
    )
    metrics = compute_ranking_metrics(scored, [task_col, model_col])
    return metrics.withColumn("model_rank", F.row_number().over(rank_window))

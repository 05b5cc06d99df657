"""Confusion matrices and metrics for binary and multiclass classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstuse.functions.numbers import ratio_or_zero
from firstuse.functions.scores import class_name

OUTCOMES = ("tp", "fp", "fn", "tn")


def outcome_counts(predicted: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for a binary prediction."""
    is_positive = F.col("label") == 1
    return [
        F.count_if(predicted & is_positive).alias("tp"),
        F.count_if(predicted & ~is_positive).alias("fp"),
        F.count_if(~predicted & is_positive).alias("fn"),
        F.count_if(~predicted & ~is_positive).alias("tn"),
    ]


def classification_rates() -> dict[str, Column]:
    """Return precision, recall, FPR, NPV and F1 from the outcome counts, each 0 if undefined."""
    fractions = {
        "precision_rate": ("tp", "tp + fp"),
        "recall_rate": ("tp", "tp + fn"),
        "fpr": ("fp", "fp + tn"),
        "npv": ("tn", "tn + fn"),
        "f1": ("2 * tp", "2 * tp + fp + fn"),
    }
    return {
        name: ratio_or_zero(*map(F.expr, operands))
        for name, operands in fractions.items()
    }


def confusion_matrix(df: DataFrame, num_classes: int) -> DataFrame:
    """Count rows for every ``true_class`` and ``predicted_class`` pair, with overall accuracy.

    Rows where either class is null are excluded. The windows run only over the matrix cells.
    """
    cells = [
        F.expr(f"""struct(
            {actual} AS true_class, {predicted} AS predicted_class,
            count_if(true_class = {actual} AND predicted_class = {predicted}) AS n)""")
        for actual in range(num_classes)
        for predicted in range(num_classes)
    ]
    global_window = Window.partitionBy()
    num_correct = F.expr("sum(if(true_class = predicted_class, n, 0))").over(
        global_window
    )
    matrix = df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
    return matrix.withColumns(
        {
            "row_share": ratio_or_zero(
                "n", F.sum("n").over(Window.partitionBy("true_class"))
            ),
            "accuracy": F.try_divide(num_correct, F.sum("n").over(global_window)),
        }
    )


def classification_report(df: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 per class, plus ``macro`` and ``weighted`` averages."""
    one_vs_rest_counts = [
        F.expr(
            f"""struct(
            {class_index} AS number,
            count_if(true_class = {class_index} AND predicted_class = {class_index}) AS tp,
            count_if(true_class != {class_index} AND predicted_class = {class_index}) AS fp,
            count_if(true_class = {class_index} AND predicted_class != {class_index}) AS fn,
            count_if(true_class != {class_index} AND predicted_class != {class_index}) AS tn)"""
        )
        for class_index in range(len(class_names))
    ]
    class_metrics = (
        df.agg(F.array(*one_vs_rest_counts).alias("classes"))
        .select(F.inline("classes"))
        .withColumns(
            {**classification_rates(), "name": class_name("number", class_names)}
        )
    )
    report_groups_sql = (
        "stack(3, name, 1L, 'macro', 1L, 'weighted', tp + fn) AS (class_name, weight)"
    )
    averages = [
        ratio_or_zero(F.expr(f"sum({metric} * weight)"), F.sum("weight")).alias(metric)
        for metric in ("precision_rate", "recall_rate", "f1")
    ]
    return (
        class_metrics.selectExpr("*", report_groups_sql)
        .groupBy("class_name")
        .agg(F.expr("sum(tp + fn) AS support"), *averages)
    )

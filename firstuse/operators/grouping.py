"""Grouping and reshaping helpers for reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.functions.text import fill_null_name
from firstuse.operators.joins import join_lookup

OVERALL_GROUP = "ALL"
GLOBAL_GROUP = "_GLOBAL_"


def with_overall(
    df: DataFrame, group_col: str, overall_label: str = OVERALL_GROUP
) -> DataFrame:
    """Duplicate each row under ``overall_label`` so one aggregation also yields the grand total."""
    return df.withColumn(group_col, F.explode(F.array(group_col, F.lit(overall_label))))


def with_global_copy(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Emit each row under its group, if non-null, and once under null (the global group)."""
    explode_expr = f"explode(if({group_col} IS NULL, array({group_col}), array({group_col}, NULL)))"
    return df.withColumn(output_col, F.expr(explode_expr))


def join_with_global_fallback(
    df: DataFrame,
    group_col: str,
    fitted_df: DataFrame,
    fitted_key: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Join each group's fitted ``value_cols``, falling back to the global values.

    ``fitted_df`` has one row per ``fitted_key``, with null as the global group (see
    :func:`with_global_copy`). In the result, ``fitted_key`` is null where the global values apply.
    """
    is_global = F.col(fitted_key).isNull()
    per_group_df = fitted_df.filter(~is_global).select(
        F.col(fitted_key).alias(group_col), fitted_key, *value_cols
    )
    global_df = fitted_df.filter(is_global)
    coalesced_cols = {
        name: F.coalesce(name, global_df.select(name).scalar()) for name in value_cols
    }
    return join_lookup(df, per_group_df, [group_col]).withColumns(coalesced_cols)


def collapse_rare_values(
    df: DataFrame, column: str, top_n: int, other_label: str
) -> Column:
    """Keep the column's ``top_n`` most frequent values and map the rest to ``other_label``.

    Null is treated as the string ``None``. Ties are broken by ascending value.
    """
    category = fill_null_name(column)
    counts_df = df.groupBy(category.alias("name")).count()
    top_values = [
        row["name"] for row in counts_df.orderBy(F.desc("count"), "name").take(top_n)
    ]
    return F.when(category.isin(top_values), category).otherwise(other_label)


def to_long_format(
    df: DataFrame,
    values: Mapping[str, Column],
    variable_col: str,
    value_col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``values`` to one row per input row and entry, so many columns share one scan."""
    wide_df = df.select(
        *keep, *[column.alias(label) for label, column in values.items()]
    )
    return wide_df.unpivot(list(keep), list(values), variable_col, value_col)

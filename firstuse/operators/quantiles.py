"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module sorts only
the value ranges around the requested positions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstuse.functions.literals import typed_literal
from firstuse.operators.ordering import rank_values
from firstuse.sources.scratch import materialise

QUARTILES = {"p25": 25, "p50": 50, "p75": 75}
# One predicate per step prunes the most ranges, but too many slow down the generated code.
MAX_STEPS_TESTED_APART = 3


def quantile_grid(
    df: DataFrame,
    value_col: str,
    num_bins: int,
    steps: Sequence[int],
    by: Sequence[str] = (),
    count_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the ``quantile`` at ``step / num_bins`` of a non-null column, per group and ``step``.

    Positions use integer arithmetic, so a quantile that falls on a value equals it exactly.
    Each row also has the group size ``n`` and ``rows_below``, the number of rows strictly below the
    quantile. Each non-negative column in ``count_cols`` is summed over those rows as ``<c>_below``
    and over the group as ``total_<c>``, which avoids a second pass when quantiles are thresholds.
    """
    first_step = f"if(first_pos = 1, 0, (first_pos - 2) * {num_bins} div (n - 1) + 1)"
    last_step = f"if(row_pos = n, {num_bins}, (row_pos * {num_bins} - 1) div (n - 1))"
    if len(steps) > MAX_STEPS_TESTED_APART:
        step_filter = (
            f"greatest({first_step}, {min(steps)}) <= least({last_step}, {max(steps)})"
        )
    else:
        step_filter = " OR ".join(
            f"({first_step} <= {step} AND {step} <= {last_step})" for step in steps
        )
    neighbours_df = (
        rank_values(df, value_col, by, count_cols, step_filter, weight=weight)
        .withColumn(
            "step", F.expr(f"explode(sequence(int({first_step}), int({last_step})))")
        )
        .filter(f"step IN ({', '.join(map(str, steps))})")
    )
    bounds_df = neighbours_df.groupBy(
        *by, "step", "n", *[f"total_{name}" for name in count_cols]
    ).agg(
        F.expr(f"double(min({value_col})) AS lower"),
        F.expr(f"double(max({value_col})) AS upper"),
        F.expr("min(first_pos) - 1 AS rows_before"),
        F.expr("min(row_pos) AS rows_through"),
        *[F.expr(f"min(cum_{name} - {name}) AS {name}_before") for name in count_cols],
        *[F.expr(f"min(cum_{name}) AS {name}_through") for name in count_cols],
    )
    fraction = f"step * (n - 1) % {num_bins} / {num_bins}"
    bounds_df = bounds_df.withColumn(
        "quantile", F.expr(f"lower + (upper - lower) * ({fraction})")
    )
    return bounds_df.selectExpr(
        *by,
        "step",
        "quantile",
        "n",
        *[f"total_{name}" for name in count_cols],
        *[
            f"if(quantile > lower, {name}_through, {name}_before) AS {name}_below"
            for name in ("rows", *count_cols)
        ],
    )


def percentiles(
    df: DataFrame,
    value_col: str,
    pcts: Mapping[str, int],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute percentiles per group, with one column per entry of ``pcts``, e.g. ``{"p50": 50}``."""
    non_null_df = df.filter(F.col(value_col).isNotNull())
    grid_df = quantile_grid(
        non_null_df, value_col, 100, list(pcts.values()), by, weight=weight
    )
    return grid_df.groupBy(*by).agg(
        *[
            F.expr(f"max(if(step = {pct}, quantile, NULL)) AS {name}")
            for name, pct in pcts.items()
        ]
    )


def column_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's distinct count and quartiles in one scan, omitting empty columns."""
    cast_exprs = ", ".join(f"double(`{name}`)" for name in columns)
    long_df = df.selectExpr(f"posexplode(array({cast_exprs})) AS (place, value)")
    value_counts_df = materialise(long_df.dropna().groupBy("place", "value").count())
    distinct_counts_df = value_counts_df.groupBy("place").agg(
        F.count("*").alias("n_distinct")
    )
    quartiles_df = percentiles(
        value_counts_df, "value", QUARTILES, ["place"], weight="count"
    )
    name = F.get(typed_literal(list(columns), "array<string>"), "place").alias(
        "column_name"
    )
    return quartiles_df.join(distinct_counts_df, "place").select(
        name, "n_distinct", *QUARTILES
    )

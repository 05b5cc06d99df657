"""Calibration curves and score distribution statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.functions.numbers import finite_or_null
from firstuse.operators.joins import join_lookup
from firstuse.operators.ordering import rank_values
from firstuse.operators.quantiles import QUARTILES, column_quartiles
from firstuse.sources.scratch import materialise


def uniform_calibration_curve(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean score and positive rate in equal-width, right-inclusive bins.

    Every row also has the expected calibration error (unweighted and weighted) and the Brier
    score. Their unpartitioned windows run only over the aggregated bins.
    """
    bin_index_sql = " + ".join(
        f"int(score > {edge / num_bins}D)" for edge in range(1, num_bins)
    )
    bin_stats = scored.groupBy(F.expr(bin_index_sql).alias("bin")).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(score) AS mean_score"),
        F.expr("avg(label) AS positive_rate"),
        F.expr("sum((score - label) * (score - label)) AS squared_error"),
    )
    return bin_stats.selectExpr(
        "bin",
        "n",
        "mean_score",
        "positive_rate",
        "avg(abs(mean_score - positive_rate)) OVER () AS ece",
        "sum(n * abs(mean_score - positive_rate)) OVER () / sum(n) OVER () AS weighted_ece",
        "sum(squared_error) OVER () / sum(n) OVER () AS brier",
    )


def quantile_calibration_curve(
    scored: DataFrame, num_bins: int, group_cols: Sequence[str] = (), min_rows: int = 1
) -> DataFrame:
    """Compute mean score and positive rate per quantile bin, for groups of at least ``min_rows``.

    A row's bin is the number of quantile edges below its score. This is derived from the score's
    first position in sort order, so the edge values never need to be computed.
    """
    bin_index = F.expr(
        f"int(if(first_pos = 1, 0, ((first_pos - 1) * {num_bins} - 1) div (n - 1)))"
    )
    return (
        rank_values(scored, "score", group_cols, ["label"])
        .filter(F.col("n") >= min_rows)
        .groupBy(*group_cols, bin_index.alias("bin"))
        .agg(
            F.expr("sum(ties) AS n_rows"),
            F.expr("min(score) AS min_score"),
            F.expr("max(score) AS max_score"),
            F.expr("sum(score * ties) / sum(ties) AS mean_score"),
            F.expr("sum(label) / sum(ties) AS positive_rate"),
        )
    )


def compute_histograms(
    df: DataFrame, breakdowns: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Compute histograms of ``score`` over each group's min-max range, including empty bins.

    Each breakdown is a group name column (null excludes the row) and a number of bins.
    """
    keys = ["breakdown", "group_name", "bins"]
    group_structs = [
        F.struct(
            F.lit(name).alias(keys[0]),
            group.alias(keys[1]),
            F.lit(num_bins).alias(keys[2]),
        )
        for name, (group, num_bins) in breakdowns.items()
    ]
    exploded = df.select("score", F.inline(F.array(*group_structs))).filter(
        "group_name IS NOT NULL"
    )
    margin = "if(min(score) = max(score), 0.5D, 0D)"
    bound_exprs = [
        F.expr(f"min(score) - {margin} AS lo"),
        F.expr(f"max(score) + {margin} AS hi"),
    ]
    bounds = materialise(exploded.groupBy(*keys).agg(*bound_exprs))
    bin_index = F.expr(
        "int(least(floor((score - lo) / (hi - lo) * bins), bins - 1)) AS bin"
    )
    counts = (
        join_lookup(exploded, bounds, keys, "inner").groupBy(*keys, bin_index).count()
    )
    return (
        bounds.selectExpr("*", "explode(sequence(0, bins - 1)) AS bin")
        .join(counts, [*keys, "bin"], "left")
        .selectExpr(
            "breakdown", "group_name", "bin", "lo", "hi", "coalesce(count, 0) AS n"
        )
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute summary statistics and exact quartiles of each column's finite values."""
    finite_values = df.withColumns(
        {name: finite_or_null(F.col(name)) for name in columns}
    )
    stat_structs = [F.expr(f"""struct(
            '{name}' AS column_name, count({name}) AS n, count(*) - count({name}) AS n_missing,
            avg({name}) AS mean_value, stddev_samp({name}) AS std_value,
            min({name}) AS min_value, max({name}) AS max_value)""") for name in columns]
    summary = finite_values.agg(F.array(*stat_structs).alias("columns")).select(
        F.inline("columns")
    )
    with_quartiles = summary.join(
        column_quartiles(finite_values, columns), "column_name", "left"
    )
    return with_quartiles.select(*summary.columns[:-1], *QUARTILES, "max_value")

"""Score and feature drift, measured by the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.functions.literals import map_lookup
from firstuse.operators.grouping import to_long_format
from firstuse.operators.joins import join_lookup
from firstuse.operators.quantiles import quantile_grid
from firstuse.operators.splits import is_in_earlier_half
from firstuse.sources.scratch import materialise

BINS = 10
# Extends the outer bin edges beyond the baseline's minimum and maximum.
EDGE_MARGIN = 1e-6
# Added to both proportions of a bin to keep the logarithm finite when the bin is empty.
PSI_EPSILON = 1e-9
# Inclusive upper PSI bound for each drift level; anything above is "high".
PSI_THRESHOLDS = {"stable": 0.1, "slight": 0.2, "moderate": 0.3}


def _decile_edges(
    baseline_df: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the eleven decile bin ``edges`` of each baseline, as an array."""
    margins = {0: -EDGE_MARGIN, BINS: EDGE_MARGIN}
    edges = [
        F.expr(f"max(if(step = {step}, quantile, NULL)) + {margins.get(step, 0)}D")
        for step in range(BINS + 1)
    ]
    deciles = quantile_grid(
        baseline_df, "score", BINS, range(BINS + 1), by, weight=weight
    )
    return deciles.groupBy(*by).agg(F.array(*edges).alias("edges"))


def _bin_counts(weight: str = "1") -> Column:
    """Count rows per bin. Bins include their lower edge; the last also includes its upper edge."""
    counts = []
    for bin_index in range(BINS):
        upper_op = "<=" if bin_index == BINS - 1 else "<"
        in_bin = (
            f"score >= edges[{bin_index}] AND score {upper_op} edges[{bin_index + 1}]"
        )
        counts.append(f"sum(if({in_bin}, {weight}, 0))")
    return F.expr(f"array({', '.join(counts)})")


def _sum_counts(counts_col: str) -> Column:
    return F.aggregate(counts_col, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _psi_term(expected: Column, observed: Column) -> Column:
    return (observed - expected) * F.log(
        (observed + PSI_EPSILON) / (expected + PSI_EPSILON)
    )


def _with_drift_level(rows: DataFrame) -> DataFrame:
    levels = [
        F.when(F.col("psi") <= limit, name) for name, limit in PSI_THRESHOLDS.items()
    ]
    return rows.withColumn("drift", F.coalesce(*levels, F.lit("high")))


def _with_psi(rows: DataFrame, expected: str, observed: str) -> DataFrame:
    def bin_psi(expected_count: Column, observed_count: Column) -> Column:
        expected_share = expected_count / F.greatest(_sum_counts(expected), F.lit(1))
        return _psi_term(
            expected_share, observed_count / F.greatest(_sum_counts(observed), F.lit(1))
        )

    terms = F.zip_with(expected, observed, bin_psi)
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    return _with_drift_level(rows.withColumn("psi", psi))


def drift_between_halves(rows: DataFrame) -> DataFrame:
    """Compute the PSI of the later half of signups against the earlier half, one row per bin."""
    is_early = is_in_earlier_half(rows, "id")
    count_exprs = F.count_if(is_early).alias("early_rows"), F.count_if(~is_early).alias(
        "late_rows"
    )
    score_counts = materialise(rows.groupBy("score").agg(*count_exprs))
    deciles = (
        _decile_edges(score_counts.filter("early_rows > 0"), [], "early_rows")
        .first()
        .edges
    )
    edges = F.lit(deciles).cast("array<double>")
    bin_counts = score_counts.withColumn("edges", edges).agg(
        _bin_counts("early_rows").alias("early"), _bin_counts("late_rows").alias("late")
    )
    return (
        _with_psi(bin_counts, "early", "late")
        .filter(F.lit(deciles[0] is not None))
        .select(
            "*", edges.alias("edges"), F.posexplode("early").alias("bin", "n_early")
        )
        .selectExpr(
            "bin",
            "edges[bin] AS lo",
            "edges[bin + 1] AS hi",
            "n_early",
            "late[bin] AS n_late",
            "psi",
            "drift",
        )
    )


def compute_score_drift(rows: DataFrame, series: str, period: str) -> DataFrame:
    """Compute the PSI of each ``period`` against ``baseline``, the first period of its ``series``.

    ``n_outside`` counts scores that are outside the baseline's range and so fall in no bin.
    """
    first_periods = materialise(rows.groupBy(series).agg(F.min(period).alias(period)))
    baseline_df = materialise(
        join_lookup(
            rows.select(series, period, "score"),
            first_periods,
            [series, period],
            "left_semi",
        )
    )
    edges = materialise(_decile_edges(baseline_df, [series]))
    bin_counts = materialise(
        join_lookup(rows, edges, [series], "inner")
        .groupBy(series, period)
        .agg(F.count("*").alias("n_rows"), _bin_counts().alias("observed"))
    )
    baseline_counts = bin_counts.groupBy(series).agg(
        F.min(period).alias("baseline"), F.min_by("observed", period).alias("expected")
    )
    n_outside = (F.col("n_rows") - _sum_counts("observed")).alias("n_outside")
    psi_df = _with_psi(bin_counts.join(baseline_counts, series), "expected", "observed")
    return psi_df.select(
        series, period, "baseline", "n_rows", n_outside, "psi", "drift"
    )


def compute_feature_drift(
    train_df: DataFrame,
    batch_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Compute both inputs' null rates and the batch's PSI against training, per ``feature``.

    Categorical features get one bin per value, numeric features are binned by training decile, and
    nulls get a separate bin. Each input is scanned once. The result is empty if either input is.
    """
    struct_template = "struct(string({}) AS code, double({}) AS amount)"
    values = {
        name: F.expr(struct_template.format(name, "NULL")) for name in categorical_cols
    }
    values |= {
        name: F.expr(struct_template.format("NULL", name)) for name in numeric_cols
    }
    long_dfs = [
        to_long_format(df, values, "feature").selectExpr(
            "feature", "value.*", f"{is_train} AS trains"
        )
        for df, is_train in ((train_df, "true"), (batch_df, "false"))
    ]
    count_exprs = F.expr("count_if(trains) AS before"), F.expr(
        "count_if(NOT trains) AS after"
    )
    counts = materialise(
        DataFrame.union(*long_dfs)
        .groupBy("feature", "code", "amount")
        .agg(*count_exprs)
    )
    cell_counts = counts.agg(F.sum("before"), F.sum("after")).first()
    row_counts = [(count or 0) // len(values) for count in cell_counts]

    train_counts = counts.filter("amount IS NOT NULL AND before > 0")
    grid = quantile_grid(
        train_counts, "amount", BINS, range(1, BINS), ["feature"], weight="before"
    )
    deciles = dict(grid.groupBy("feature").agg(F.collect_list("quantile")).collect())
    edges = F.coalesce(map_lookup("feature", deciles, "array<double>"), F.array())
    bin_index = F.array_size(F.filter(edges, lambda edge: edge <= F.col("amount")))
    bin_key = F.coalesce(
        "code", F.when(F.col("amount").isNotNull(), bin_index.cast("string"))
    )
    shares = [
        (F.sum(col) / max(1, n)).alias(col)
        for col, n in zip(("before", "after"), row_counts)
    ]
    bins = (
        counts.filter(F.lit(all(row_counts)))
        .groupBy("feature", bin_key.alias("bin"))
        .agg(*shares)
    )
    return _with_drift_level(
        bins.groupBy("feature").agg(
            F.expr("sum(if(bin IS NULL, before, 0)) AS train_null_share"),
            F.expr("sum(if(bin IS NULL, after, 0)) AS batch_null_share"),
            F.sum(_psi_term(F.col("before"), F.col("after"))).alias("psi"),
        )
    )

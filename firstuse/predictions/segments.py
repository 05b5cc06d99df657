"""Day, week and month scores and segments, derived from the horizon probabilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.functions.horizons import days_to_first
from firstuse.functions.scores import propensity_segment
from firstuse.operators.joins import join_lookup
from firstuse.sources.scratch import materialise

# Published period -> (probability columns added to the previous period's score, last day).
PERIODS = {
    "dia": (("p_w0", "p_w1"), 1),
    "semana": (("p_w7",), 7),
    "mes": (("p_w30",), 30),
}

SEGMENT_COLUMNS = tuple(
    f"{prefix}_{period}"
    for prefix in ("score", "seg_first_tx", "canal_tx_mas_viable")
    for period in PERIODS
)


def most_common_first_tx_types(df: DataFrame) -> DataFrame:
    """Return the most frequent first transaction type per channel and period; ties use the lowest name."""
    days = days_to_first()
    count_exprs = [
        F.count_if(days.between(0, end)).alias(period)
        for period, (_, end) in PERIODS.items()
    ]
    counts = (
        df.filter("channel_detail IS NOT NULL AND first_tx_type IS NOT NULL")
        .groupBy("channel_detail", "first_tx_type")
        .agg(*count_exprs)
    )
    mode_exprs = [
        F.expr(f"""min_by(first_tx_type, struct(-{period}, first_tx_type))
                   FILTER (WHERE {period} > 0) AS canal_tx_mas_viable_{period}""")
        for period in PERIODS
    ]
    return counts.groupBy("channel_detail").agg(*mode_exprs)


def period_scores() -> dict[str, Column]:
    """Build cumulative day, week and month scores, clipped to [0, 1]. Null and NaN count as 0."""
    columns, score, zero = {}, F.lit(0.0), F.lit(0.0)
    for period, (probability_cols, _) in PERIODS.items():
        for name in probability_cols:
            score += F.coalesce(F.nanvl(name, zero), zero)
        columns[f"score_{period}"] = score = F.least(
            F.greatest(score, zero), F.lit(1.0)
        )
    return columns


def with_segments(df: DataFrame) -> DataFrame:
    """Add ``SEGMENT_COLUMNS``: :func:`period_scores`, segments and most frequent first transaction types."""
    segments = {
        f"seg_first_tx_{period}": propensity_segment(F.col(f"score_{period}"))
        for period in PERIODS
    }
    scored_df = df.withColumns(period_scores()).withColumns(segments)
    return join_lookup(
        scored_df, materialise(most_common_first_tx_types(df)), ["channel_detail"]
    )

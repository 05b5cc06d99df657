"""Views of the prediction log in the schema expected by the evaluation operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstuse.config import LABEL
from firstuse.functions.horizons import DISJOINT_HORIZONS, Horizon, days_to_first
from firstuse.functions.scores import is_binary, is_probability


def valid_scores(score_log: DataFrame) -> DataFrame:
    """Return predictions with a valid activation probability; ``label`` is null until known."""
    return score_log.filter(is_probability("score_w30")).withColumns(
        {
            "id": F.col("score_id"),
            "score": F.col("score_w30"),
            "label": F.when(is_binary(LABEL), F.col(LABEL)),
        }
    )


def labelled_scores(score_log: DataFrame) -> DataFrame:
    """Return valid predictions with a known label."""
    return valid_scores(score_log.filter(is_binary(LABEL)))


def scores_by_horizon(
    df: DataFrame,
    keep_cols: Sequence[str],
    horizons: Sequence[Horizon] = DISJOINT_HORIZONS,
) -> DataFrame:
    """Unpivot scores to one row per input row and ``horizon``, dropping invalid probabilities."""
    days = days_to_first()
    horizon_structs = [
        F.struct(
            F.lit(horizon.name).alias("horizon"),
            F.col(horizon.score).alias("score"),
            horizon.label_by_days(days).alias("label"),
        )
        for horizon in horizons
    ]
    return df.select(*keep_cols, F.inline(F.array(*horizon_structs))).filter(
        is_probability("score")
    )


def closed_horizon_scores(
    score_log: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`scores_by_horizon` to users whose activation window has closed."""
    return scores_by_horizon(
        score_log.filter(f"signup_date IS NOT NULL AND {LABEL} IS NOT NULL"), keep_cols
    )

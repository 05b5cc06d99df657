"""Column expressions for score validation, class recommendations and propensity segments."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstuse.config import FUNDING_CLASSES
from firstuse.functions.literals import typed_literal

# Inclusive lower bounds of the high and middle propensity segments.
HIGH_SEGMENT_THRESHOLD = 0.70
MIDDLE_SEGMENT_THRESHOLD = 0.40


def class_columns(
    prefix: str, class_names: Sequence[str] = FUNDING_CLASSES
) -> list[str]:
    """Return a sanitised column name per class, such as ``score_cash_in`` for ``Cash_In``."""
    return [
        "_".join([prefix, *re.findall(r"[^\W_]+", name.lower())])
        for name in class_names
    ]


def is_probability(score_col: str) -> Column:
    """Check whether the score is in [0, 1]; false for NaN."""
    return F.col(score_col).between(0.0, 1.0)


def is_binary(label_col: str) -> Column:
    """Check whether the label is 0 or 1."""
    return F.col(label_col).isin(0, 1)


def argmax_class(score_cols: Sequence[str]) -> Column:
    """Return the highest score's index (first on ties), or null unless all are probabilities."""
    max_score = F.greatest(*score_cols)
    all_valid = F.lit(True)
    for name in score_cols:
        all_valid &= is_probability(name)
    matches = [
        F.when(F.col(name) == max_score, index) for index, name in enumerate(score_cols)
    ]
    return F.when(all_valid, F.coalesce(*matches))


def class_name(
    index: Column | str, class_names: Sequence[str] = FUNDING_CLASSES
) -> Column:
    """Map a class index to its name, preserving nulls."""
    return F.get(typed_literal(list(class_names), "array<string>"), index)


def recommendation_columns(
    class_names: Sequence[str] = FUNDING_CLASSES,
) -> dict[str, Column]:
    """Derive ``tx_type_reco`` and ``tx_type_reco_name`` from a row's class scores."""
    index = argmax_class(class_columns("score", class_names))
    return {"tx_type_reco": index, "tx_type_reco_name": class_name(index, class_names)}


def propensity_segment(score: Column) -> Column:
    """Bucket a score into a campaign propensity segment: Alta, Media or Baja."""
    return (
        F.when(score >= HIGH_SEGMENT_THRESHOLD, "Alta")
        .when(score >= MIDDLE_SEGMENT_THRESHOLD, "Media")
        .otherwise("Baja")
    )

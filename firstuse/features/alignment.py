"""Align a batch's schema with the feature list a model was trained on."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firstuse.sources.batches import MissingColumnsError

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AlignmentResult:
    """The aligned DataFrame, the dropped columns, and the missing features filled with null."""

    rows: DataFrame
    dropped: list[str]
    missing: list[str]


def align_features(
    df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    strict: bool = True,
) -> AlignmentResult:
    """Select the ``keep`` columns followed by ``features``, in order and cast to double.

    Missing features raise an error if ``strict`` is true and are filled with null otherwise.
    """
    input_cols = df.columns
    missing = [name for name in features if name not in input_cols]
    if missing and strict:
        raise MissingColumnsError(f"missing features: {', '.join(missing)}")
    if missing:
        log.warning(
            "features missing from the batch count as null: %s", ", ".join(missing)
        )
    sources = {name: "NULL" if name in missing else f"`{name}`" for name in features}
    casts = [f"double({source}) AS `{name}`" for name, source in sources.items()]
    dropped = [name for name in input_cols if name not in features and name not in keep]
    return AlignmentResult(
        df.selectExpr(*[f"`{name}`" for name in keep], *casts), dropped, missing
    )

"""Compact feature vectors for tree models that preserve the candidate splits of ``features``.

Spark ML scans every element of every row at each tree level, and most features are one-hot flags.
Two mutually exclusive flags can be bundled into one element, encoded as -1 and 1. Its two thresholds
split the rows exactly as the flags did. Floating-point sums round differently, which can affect
tie-breaking between equally good splits.

Stored examples are packed further: each one-hot group is reduced to the index of its active flag.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.functions.literals import typed_literal
from firstuse.models.blocks import feature_index_ranges
from firstuse.sources.scratch import materialise

VECTOR = "_vector"
PACKED = "_packed"
# Smaller training sets gain little from pairing flags and often have tied splits.
MIN_PAIRED_ROWS = 100_000

_PAIRS = "flag_pairs"
_FLAGS = "packed_flags"


def with_one_hot_metadata(
    rows: DataFrame, one_hot_groups: Iterable[range]
) -> DataFrame:
    """Record which one-hot flags can be paired in the ``features`` column metadata.

    Each group is a range of feature indices whose values are all 0 except for at most one 1.
    """
    return rows.withMetadata("features", {_PAIRS: _first_of_pairs(one_hot_groups)})


def _first_of_pairs(one_hot_groups: Iterable[range]) -> list[int]:
    return [idx for group in one_hot_groups for idx in group[:-1:2]]


def with_unpacked_features(rows: DataFrame, flags: Sequence[int]) -> DataFrame:
    """Decode ``PACKED`` into a lazily evaluated ``features`` column.

    ``flags`` gives the one-hot width of each packed element, or 0 for a numeric feature. A
    categorical element holds the index of its active flag, or the width if no flag is set.
    """
    segments = []
    for count, run in groupby(range(len(flags)), flags.__getitem__):
        indices = list(run)
        if count:
            one_hot_vectors = [
                [float(idx == category) for idx in range(count)]
                for category in range(count + 1)
            ]
            one_hot_lookup = typed_literal(one_hot_vectors, "array<array<double>>")
            segments += [
                F.get(one_hot_lookup, F.col(PACKED)[idx].cast("int")) for idx in indices
            ]
        else:
            segments.append(F.slice(PACKED, indices[0] + 1, len(indices)))
    metadata = {
        _PAIRS: _first_of_pairs(feature_index_ranges(flags)),
        _FLAGS: list(flags),
    }
    return rows.withColumn("features", F.concat(*segments)).withMetadata(
        "features", metadata
    )


def packed_flags(rows: DataFrame) -> list[int]:
    """Return the ``flags`` recorded by :func:`with_unpacked_features`.

    The list is empty if ``features`` has been modified or the ``PACKED`` column is missing.
    """
    return (
        rows.schema["features"].metadata.get(_FLAGS, [])
        if PACKED in rows.columns
        else []
    )


def select_with_features(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``features`` and the given columns, plus the packed features if available."""
    return rows.select("features", *columns, *([PACKED] if packed_flags(rows) else []))


def drop_unpacked_features(rows: DataFrame) -> DataFrame:
    """Replace ``features`` with its packed form, if available, and drop ``PACKED``."""
    return (
        rows.withColumn("features", F.col(PACKED)) if packed_flags(rows) else rows
    ).drop(PACKED)


def materialise_packed(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Materialise the given columns and the packed features; unpacked features are never stored."""
    return with_unpacked_features(
        materialise(rows.select(*columns, PACKED)), packed_flags(rows)
    )


def with_split_codegen(array_col: Column) -> Column:
    """Exclude a large ``array<double>`` expression from whole-stage codegen, preserving its value.

    Whole-stage codegen would emit a single method too long for the JVM to compile. A no-op
    higher-order function forces a separate projection, whose code is split into short methods.
    """
    return F.concat(
        array_col, F.transform(F.array().cast("array<double>"), lambda x: x)
    )


@dataclass(frozen=True)
class VectorLayout:
    """Feature vector layout: the feature count and the first index of each bundled flag pair."""

    width: int = 0
    pairs: Sequence[int] = ()

    @classmethod
    def of(cls, examples_df: DataFrame, count: int, width: int) -> "VectorLayout":
        """Build a layout from the metadata set by :func:`with_one_hot_metadata`.

        Flags are paired only if the row ``count`` is at least ``MIN_PAIRED_ROWS``.
        """
        pairs = examples_df.schema["features"].metadata.get(_PAIRS, ())
        return cls(width, pairs if count >= MIN_PAIRED_ROWS else ())

    def dense(self) -> Column:
        """Convert ``features`` to a dense vector, bundling any paired flags."""
        if not self.pairs:
            return array_to_vector(F.col("features"))
        element_exprs = [
            (
                f"features[{idx + 1}] - features[{idx}]"
                if idx in self.pairs
                else f"features[{idx}]"
            )
            for idx in range(self.width)
            if idx - 1 not in self.pairs
        ]
        return array_to_vector(
            with_split_codegen(F.expr(f"array({', '.join(element_exprs)})"))
        )

    def with_compressed(self, rows: DataFrame) -> DataFrame:
        """Add the vector compressed to omit zeros, as training checks each stored value on every pass."""
        size_metadata = {"ml_attr": {"num_attrs": self.width - len(self.pairs)}}
        dense_df = rows.select(
            "*", self.dense().alias("_dense", metadata=size_metadata)
        )
        assembled_df = VectorAssembler(
            inputCols=["_dense"], outputCol=VECTOR
        ).transform(dense_df)
        return assembled_df.withMetadata(VECTOR, {}).drop("_dense")

"""Convert labelled signups into materialised training examples that are reused across fits."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.config import TrainingConfig
from firstuse.features.matrix import FeatureMatrix
from firstuse.functions.literals import map_lookup
from firstuse.functions.scores import is_binary
from firstuse.models.vectors import PACKED, materialise_packed, with_unpacked_features
from firstuse.operators.sampling import random_sample
from firstuse.operators.splits import expanding_folds
from firstuse.session import in_parallel
from firstuse.sources.batches import REQUIRED_COLUMNS, require_columns

# Spark's trees reject NaN. A sentinel below all real values lets a split isolate missing values.
MISSING = -1e12

# A fit runs hundreds of short jobs, so partitions should be large enough to amortise task
# overhead and small enough to stay cached.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000
# Partitions grow beyond the minimum size only once a fit has this many tasks.
SMALL_TASKS = 64
# Boosting launches every task twice per tree level and shuffles histograms between all tasks.
BOOSTED_ROWS_PER_TASK = 150_000


def feature_array(
    columns: Sequence[str], fill_values: Mapping[str, float] | None = None
) -> Column:
    """Assemble ``columns`` into ``features``, filling nulls from ``fill_values`` or with MISSING."""
    fill_values = fill_values or {}
    exprs = [
        f"coalesce(double(`{name}`), {fill_values.get(name, MISSING)!r}D)"
        for name in columns
    ]
    return F.expr(f"array({', '.join(exprs)})").alias("features")


def with_features(
    signups: DataFrame,
    matrix: FeatureMatrix,
    keep_cols: Sequence[str],
    strict: bool = True,
) -> DataFrame:
    """Return ``keep_cols`` and the encoded ``features``, with the one-hot state flags packed."""
    encoded_df = matrix.transform(
        signups, list(dict.fromkeys([*keep_cols, "state_abbr"])), strict
    )
    numeric_cols = matrix.feature_names[: matrix.state_places.start]
    num_states = len(matrix.vocabulary)
    state_index = map_lookup(
        "state_abbr", {code: i for i, code in enumerate(matrix.vocabulary)}
    )
    packed_col = feature_array([*numeric_cols, "_state"], {"_state": num_states}).alias(
        PACKED
    )
    packed_df = encoded_df.withColumn("_state", state_index).select(
        *keep_cols, packed_col
    )
    return with_unpacked_features(packed_df, [0] * len(numeric_cols) + [num_states])


def repartition_for_training(
    df: DataFrame, num_rows: int, min_rows: int = MIN_ROWS_PER_TASK
) -> DataFrame:
    """Repartition and sort by ``id``, choosing the partition count for about ``num_rows`` rows.

    This spreads every time fold across all partitions. The layout depends only on the data, so a
    seed gives the same model on any cluster, regardless of how input files are ordered or split.
    """
    preferred_partitions = min(SMALL_TASKS, math.ceil(num_rows / min_rows))
    num_partitions = max(
        1, preferred_partitions, math.ceil(num_rows / MAX_ROWS_PER_TASK)
    )
    return df.repartition(num_partitions, "id").sortWithinPartitions("id")


def labelled_users(signups: DataFrame, label_col: str) -> DataFrame:
    """Filter to signups with a known outcome and add ``id`` and ``label`` columns."""
    labelled_df = require_columns(
        signups, ["user_id", label_col, *REQUIRED_COLUMNS]
    ).filter(is_binary(label_col))
    return labelled_df.withColumns(
        {"id": F.col("user_id"), "label": F.col(label_col).cast("int")}
    )


@dataclass(frozen=True)
class Fold:
    """A time-based cross-validation fold: a training set and a later validation set."""

    number: int
    training: DataFrame
    validation: DataFrame


@dataclass(frozen=True)
class Examples:
    """Materialised examples for the activation model, with the feature matrix that encoded them.

    Rows also have ``signup_date``, ``fold`` and ``is_validated`` columns. ``fold`` is null for
    rows that must be excluded from training.
    """

    rows: DataFrame
    matrix: FeatureMatrix
    fold_count: int

    @classmethod
    def prepare(
        cls,
        users: DataFrame,
        is_training: Column,
        spellings: DataFrame,
        config: TrainingConfig,
        keep_cols: Sequence[str] = (),
        *,
        scale: bool = True,
        with_folds: bool = True,
    ) -> "Examples":
        """Fit the feature matrix and assign folds on the training rows, then encode all users."""
        training_period_df = users.filter(is_training)
        fit_features = partial(
            FeatureMatrix.fit, training_period_df, spellings, config.zone, scale
        )
        if config.sample_pct < 100:
            size_expr = f"n * {config.sample_pct} div 100"
            sample = random_sample(
                users.filter(is_training), "id", size_expr, config.boosting.seed
            )
            is_training &= sample.includes
        training_df = users.filter(is_training)

        def assign_folds() -> DataFrame:
            if with_folds:
                return expanding_folds(
                    training_df, "id", config.folds, config.embargo_days
                )
            return training_df.withColumns(
                {"fold": F.lit(0), "is_validated": F.lit(False)}
            )

        tasks = [fit_features, assign_folds, users.count]
        matrix, folds_df, num_rows = in_parallel(users.sparkSession, tasks)
        combined_df = folds_df.unionByName(
            users.filter(~is_training), allowMissingColumns=True
        )
        columns = ["id", "label", "signup_date", "fold", "is_validated", *keep_cols]
        encoded_df = with_features(
            repartition_for_training(combined_df, num_rows), matrix, columns
        )
        materialised_df = materialise_packed(encoded_df, *columns)
        return cls(materialised_df, matrix, config.folds if with_folds else 0)

    @property
    def training(self) -> DataFrame:
        """All rows eligible for training."""
        return self.rows.filter("fold IS NOT NULL")

    @property
    def folds(self) -> list[Fold]:
        """The expanding-window folds, in chronological order."""
        return [
            Fold(
                n,
                self.rows.filter(f"fold < {n}"),
                self.rows.filter(f"fold = {n} AND is_validated"),
            )
            for n in range(1, self.fold_count + 1)
        ]

"""Time-based splits and cross-validation folds that prevent temporal leakage."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.functions.literals import typed_literal
from firstuse.functions.localtime import MICROS_PER_DAY
from firstuse.operators.ordering import position_filter, find_head, rank_rows
from firstuse.sources.scratch import materialise

# Test period length as a fraction of the holdout length, rounded down to whole days.
TEST_SHARE_OF_HOLDOUT = 0.6
MIN_VALIDATION_ROWS = 100


class TooFewRowsError(ValueError):
    """Raised when the input has too few rows for the requested folds or model."""


@dataclass(frozen=True)
class TimeSplit:
    """Time-based split on ``signup_date``, with cutoffs relative to the latest signup date."""

    latest: date | None
    holdout_days: int = 14

    @classmethod
    def of(cls, df: DataFrame, holdout_days: int = 14) -> "TimeSplit":
        """Create a split that ends at the latest signup date in ``df``."""
        return cls(df.agg(F.max("signup_date")).first()[0], holdout_days)

    def _last(self, days: int) -> Column:
        return F.col("signup_date") >= F.date_sub(F.lit(self.latest).cast("date"), days)

    @property
    def is_holdout(self) -> Column:
        """Whether a row is in the holdout period (the latest days) of the train/holdout split."""
        return self._last(self.holdout_days)

    @property
    def period(self) -> Column:
        """The row's period in the disjoint ``train``/``validation``/``test`` split."""
        test_days = int(self.holdout_days * TEST_SHARE_OF_HOLDOUT)
        return (
            F.when(self._last(test_days), "test")
            .when(self._last(test_days + self.holdout_days), "validation")
            .otherwise("train")
        )

    def summary(self, df: DataFrame, label_col: str) -> DataFrame:
        """Summarise row count, positive rate and date range, overall and for each split."""
        split_conditions = {
            "total": F.lit(True),
            **{name: self.period == name for name in ("train", "validation", "test")},
            "holdout": self.is_holdout,
            "before_holdout": ~self.is_holdout,
        }
        flagged_df = df.select(label_col, "signup_date").withColumns(split_conditions)
        summary_aggs = [
            F.expr(f"""struct(
                '{name}' AS split_name,
                count_if({name}) AS n,
                count_if({name} AND {label_col} = 1) AS positives,
                avg(if({name}, {label_col}, NULL)) AS positive_rate,
                min(if({name}, signup_date, NULL)) AS date_min,
                max(if({name}, signup_date, NULL)) AS date_max)""")
            for name in split_conditions
        ]
        return flagged_df.agg(F.array(*summary_aggs).alias("parts")).select(
            F.inline("parts")
        )


def expanding_folds(
    df: DataFrame, key: str, folds: int = 5, embargo_days: int = 3
) -> DataFrame:
    """Assign expanding-window cross-validation folds, ordered by (``signup_date``, key).

    Adds ``row_pos``, ``fold``, ``train_end`` and ``is_validated``.

    The last ``folds`` blocks of ``n // (folds + 1)`` rows are folds 1 and up; earlier rows are
    fold 0. Each fold trains on all rows before its block. It validates on its rows dated at least
    ``embargo_days`` after the last training row, or on the whole block if too few would remain.

    The embargo is computed from daily counts, so the collected data is bounded by the date range.
    """
    daily_counts = sorted(df.groupBy("signup_date").count().collect())
    days = [day for day, _ in daily_counts]
    day_offsets = [0, *accumulate(count for _, count in daily_counts)]
    total_rows = day_offsets[-1]
    fold_size = total_rows // (folds + 1)
    if fold_size == 0:
        raise TooFewRowsError(
            f"{folds} folds need at least {folds + 1} rows, got {total_rows}"
        )
    initial_size = total_rows - folds * fold_size

    train_ends = [None]
    validation_starts = [total_rows + 1]
    for train_size in range(initial_size, total_rows, fold_size):
        train_end = days[bisect_left(day_offsets, train_size) - 1]
        embargo_end_pos = day_offsets[
            bisect_left(days, train_end + timedelta(days=embargo_days))
        ]
        has_enough_rows = (
            train_size + fold_size - embargo_end_pos >= MIN_VALIDATION_ROWS
        )
        train_ends.append(train_end)
        validation_starts.append(
            (embargo_end_pos if has_enough_rows else train_size) + 1
        )

    fold = F.expr(
        f"int(if(row_pos <= {initial_size}, 0, (row_pos - {initial_size} - 1) div {fold_size} + 1))"
    )
    ranked_df = (
        rank_rows(df, ["signup_date", key], count=total_rows)
        .drop("n")
        .withColumn("fold", fold)
    )
    validation_start = F.get(typed_literal(validation_starts, "array<bigint>"), "fold")
    return ranked_df.withColumns(
        {
            "train_end": F.get(typed_literal(train_ends, "array<date>"), "fold"),
            "is_validated": F.col("row_pos") >= validation_start,
        }
    )


def is_in_earlier_half(df: DataFrame, key: str) -> Column:
    """Return a predicate for the first ``n // 2`` rows, ordered by (``signup_date``, key).

    The cutoff date is found from daily counts, so only that date's keys are ranked. Rows with a
    null date are excluded from the count and evaluate to null.
    """
    daily_counts = sorted(df.groupBy("signup_date").count().dropna().collect())
    cumulative_counts = list(accumulate(count for _, count in daily_counts))
    half_size = cumulative_counts[-1] // 2 if daily_counts else 0
    if half_size == 0:
        return F.lit(False)
    cutoff_idx = bisect_left(cumulative_counts, half_size)
    (cutoff_date, count), signup_date = daily_counts[cutoff_idx], F.col("signup_date")
    keys_df = materialise(df.filter(signup_date == cutoff_date).select(key))
    head = find_head(
        keys_df, [key], str(count - (cumulative_counts[cutoff_idx] - half_size)), count
    )
    return (signup_date < cutoff_date) | ((signup_date == cutoff_date) & head.includes)


@dataclass(frozen=True)
class PurgedFold:
    """A validation interval on ``signup_ts``, in epoch microseconds; the last fold is open-ended."""

    number: int
    start: int
    end: int | None

    @staticmethod
    def _before(micros: int) -> Column:
        return F.expr(f"signup_ts < timestamp_micros({micros})")

    @property
    def validates(self) -> Column:
        """Whether a row falls within the validation interval."""
        at_or_after_start = ~self._before(self.start)
        return (
            at_or_after_start
            if self.end is None
            else at_or_after_start & self._before(self.end)
        )

    def trains(self, gap_days: int) -> Column:
        """Return a predicate for signups more than ``gap_days`` before the validation interval."""
        return self._before(self.start - gap_days * MICROS_PER_DAY)

    def role(self, gap_days: int) -> Column:
        """Label rows ``train``, ``purged`` or ``validation``; null after the validation interval."""
        return (
            F.when(self.trains(gap_days), "train")
            .when(self._before(self.start), "purged")
            .when(self.validates, "validation")
        )


def purged_folds(df: DataFrame, folds: int = 5) -> list[PurgedFold]:
    """Split the distinct signup timestamps evenly into folds, keeping ties in the same fold.

    Fold 0 is omitted because it has no earlier data to train on.
    """
    timestamps_df = materialise(
        df.select(F.unix_micros("signup_ts").alias("instant")).distinct()
    )
    start_positions = [f"{fold} * (n - 1) div {folds} + 1" for fold in range(folds)]
    boundary_rows = sorted(
        rank_rows(
            timestamps_df, ["instant"], keep=position_filter(*start_positions)
        ).collect()
    )
    if not boundary_rows or boundary_rows[0].n <= folds:
        raise TooFewRowsError(
            f"{folds} folds need at least {folds + 1} distinct signup instants"
        )
    starts = [row.instant for row in boundary_rows] + [None]
    return [
        PurgedFold(fold, starts[fold], starts[fold + 1]) for fold in range(1, folds)
    ]


def fold_membership(
    df: DataFrame, folds: Sequence[PurgedFold], gaps: Sequence[int]
) -> DataFrame:
    """Return each user's role, with one ``gap<days>_fold<number>`` column per gap and fold."""
    role_cols = {
        _role_column(gap, fold): fold.role(gap) for gap in gaps for fold in folds
    }
    return df.select("user_id", "signup_ts").withColumns(role_cols)


def fold_sizes(
    membership_df: DataFrame, folds: Sequence[PurgedFold], gaps: Sequence[int]
) -> DataFrame:
    """Return time bounds and row counts for each gap and fold with training and validation rows."""
    summary_aggs = [
        F.expr(f"""struct(
            {gap} AS gap_days,
            {fold.number} AS fold,
            timestamp_micros({fold.start}) AS val_start,
            max(if({_role_column(gap, fold)} = 'train', signup_ts, NULL)) AS train_end,
            count_if({_role_column(gap, fold)} = 'train') AS n_train,
            count_if({_role_column(gap, fold)} = 'purged') AS n_purged,
            count_if({_role_column(gap, fold)} = 'validation') AS n_val)""")
        for gap in gaps
        for fold in folds
    ]
    sizes_df = membership_df.agg(F.array(*summary_aggs).alias("sizes")).select(
        F.inline("sizes")
    )
    return sizes_df.filter("n_train > 0 AND n_val > 0")


def _role_column(gap_days: int, fold: PurgedFold) -> str:
    return f"gap{gap_days}_fold{fold.number}"

"""Prediction horizons for the first transaction after signup, and their labels."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstuse.functions.numbers import flag


@dataclass(frozen=True)
class Horizon:
    """A prediction window after signup, with the feature cutoff for its model.

    ``days`` includes both bounds. ``hours`` includes its upper bound, and its lower bound only at 0.
    The model uses onboarding data as of ``known_days`` after signup, and validation leaves a gap of
    ``gap_days`` between training and validation rows.
    """

    name: str
    suffix: str
    days: tuple[int, int]
    hours: tuple[int, int]
    known_days: int = 0
    gap_days: int = 0

    @property
    def label(self) -> str:
        """Name of the label column."""
        return f"y_{self.suffix}"

    @property
    def score(self) -> str:
        """Name of the predicted probability column."""
        return f"p_{self.suffix}"

    def label_by_days(self, days: Column) -> Column:
        """Return 1 if the calendar days to the first transaction fall in the window, else 0."""
        return flag(days.between(*self.days))

    def label_by_hours(self, hours: Column) -> Column:
        """Return 1 if the exact hours to the first transaction fall in the window, else 0."""
        lower_bound, upper_bound = self.hours
        return flag(
            (hours > lower_bound if lower_bound else hours >= 0)
            & (hours <= upper_bound)
        )


DISJOINT_HORIZONS = (
    Horizon("W0", "w0", days=(0, 0), hours=(0, 1)),
    Horizon("W1", "w1", days=(1, 1), hours=(1, 24)),
    Horizon("W7", "w7", days=(2, 7), hours=(24, 168), known_days=1, gap_days=1),
    Horizon("W30", "w30", days=(8, 30), hours=(168, 720), known_days=7, gap_days=7),
)
WITHIN_WEEK = Horizon("W7_cum", "cum7", days=(0, 7), hours=(0, 168))
WITHIN_MONTH = Horizon("W30_cum", "cum30", days=(0, 30), hours=(0, 720))
CUMULATIVE_HORIZONS = (WITHIN_WEEK, WITHIN_MONTH)
HORIZONS = DISJOINT_HORIZONS + CUMULATIVE_HORIZONS


def days_to_first() -> Column:
    """Return the calendar days from ``signup_date`` to ``activation_date_ever``."""
    return F.datediff("activation_date_ever", "signup_date")

"""Rule-based Mexican holidays and paydays for any year."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statutory holidays: (month, day) for fixed dates, (month, n) for the n-th Monday of a month.
FIXED_HOLIDAYS = ((1, 1), (5, 1), (9, 16), (12, 25))
MONDAY_HOLIDAYS = ((2, 1), (3, 3), (11, 3))
# The presidential inauguration is a holiday on 1 October every six years.
FIRST_INAUGURATION_YEAR = 2024
INAUGURATION_INTERVAL_YEARS = 6

PAYDAY_TOLERANCE_DAYS = 3


def is_holiday(day: Column) -> Column:
    """Return whether ``day`` is a statutory holiday."""
    year = F.year(day)
    month = F.month(day)
    day_of_month = F.day(day)
    condition = (
        (month == 10)
        & (day_of_month == 1)
        & (year >= FIRST_INAUGURATION_YEAR)
        & ((year - FIRST_INAUGURATION_YEAR) % INAUGURATION_INTERVAL_YEARS == 0)
    )
    for holiday_month, holiday_day in FIXED_HOLIDAYS:
        condition |= (month == holiday_month) & (day_of_month == holiday_day)
    is_monday = F.weekday(day) == 0
    week_of_month = F.ceil(day_of_month / 7)
    for holiday_month, holiday_week in MONDAY_HOLIDAYS:
        condition |= (
            (month == holiday_month) & is_monday & (week_of_month == holiday_week)
        )
    return condition


def payday_proximity_flags(
    day: Column, tolerance_days: int = PAYDAY_TOLERANCE_DAYS
) -> dict[str, Column]:
    """Flag whether ``day`` is within ``tolerance_days`` of the 1st, the 15th and month end.

    Distances do not cross month boundaries: the 31st is not near the 1st.
    """
    paydays = {"1st": 1, "15": 15, "eom": F.day(F.last_day(day))}
    return {
        name: F.abs(F.day(day) - payday) <= tolerance_days
        for name, payday in paydays.items()
    }

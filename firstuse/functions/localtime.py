"""Conversions between timestamps, wall-clock times and local dates.

Spark's casts and interval arithmetic depend on the session time zone. These functions use epoch
values and an explicit time zone instead, so their results are the same in every session.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _local_seconds(timestamp: Column | str, zone: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(timestamp, zone))


def local_date(timestamp: Column | str, zone: str) -> Column:
    """Return the timestamp's calendar date in ``zone``."""
    epoch_days = F.floor(_local_seconds(timestamp, zone) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def local_hour(timestamp: Column | str, zone: str) -> Column:
    """Return the timestamp's hour of day (0 to 23) in ``zone``."""
    seconds_of_day = F.pmod(_local_seconds(timestamp, zone), SECONDS_PER_DAY)
    return (seconds_of_day / SECONDS_PER_HOUR).cast("int")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of the start of ``day`` in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def local_midnight(day: Column | str, zone: str) -> Column:
    """Return the timestamp of the start of ``day`` in ``zone``."""
    return F.to_utc_timestamp(utc_midnight(day), zone)


def local_time_to_instant(local_time: Column | str, zone: str) -> Column:
    """Convert a local time to a timestamp, using the earlier offset during a DST transition."""
    fields = [
        extract(local_time) for extract in (F.year, F.month, F.day, F.hour, F.minute)
    ]
    return F.make_timestamp(
        *fields, F.extract(F.lit("second"), local_time), F.lit(zone)
    )


def within_local_days(timestamp: Column, start: date, end: date, zone: str) -> Column:
    """Check whether the timestamp's local date is in ``[start, end)``.

    Converts the bounds rather than the column to allow predicate pushdown to the Parquet scan.
    """
    return (timestamp >= local_midnight(F.lit(start), zone)) & (
        timestamp < local_midnight(F.lit(end), zone)
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def whole_days_since(day: Column | str, timestamp: Column | str) -> Column:
    """Return the number of days from midnight UTC of ``day`` to the timestamp, rounded down."""
    return (
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY) - F.unix_date(day)
    ).cast("int")


def add_days(timestamp: Column | str, days: Column) -> Column:
    """Add ``days`` 24-hour periods to the timestamp, regardless of DST transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + days.cast("long") * MICROS_PER_DAY
    )

"""Strict parsing of raw strings. Values that do not exactly match the format become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOURS_MINUTES_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN} {_HOURS_MINUTES_PATTERN}:[0-5]\d([+-]{_HOURS_MINUTES_PATTERN})?"
)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-mm-dd`` format."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse ``yyyy-mm-dd hh:mm:ss``, as UTC unless a ``+hh:mm`` or ``-hh:mm`` offset follows."""
    as_utc = F.concat(text.substr(1, 19), F.lit("Z")).try_cast("timestamp")
    offset = (
        text.substr(21, 2).try_cast("int") * 3600
        + text.substr(24, 2).try_cast("int") * 60
    )
    sign = text.substr(20, 1)
    signed_offset = F.when(sign == "+", offset).when(sign == "-", -offset).otherwise(0)
    timestamp = F.timestamp_seconds(F.unix_seconds(as_utc) - signed_offset)
    return F.when(text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), timestamp)


def parse_flag(text: Column) -> Column:
    """Parse ``0`` or ``1`` as an integer flag."""
    return F.when(text == "1", 1).when(text == "0", 0)

"""Null-safe arithmetic shared by labels, features and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_cents(cents: Column) -> Column:
    """Sum cents as exact decimals to avoid 64-bit integer overflow."""
    return F.sum(cents.cast("decimal(28,0)"))


def cents_to_currency(cents: Column) -> Column:
    """Convert cents to major currency units."""
    return cents.cast("double") / 100


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)

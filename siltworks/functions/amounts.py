"""Sums and ratios with explicit null and zero handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000


def micros_to_units(micros: Column) -> Column:
    """Convert micros (millionths of a currency unit) to currency units."""
    return micros / MICROS_PER_UNIT


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns in double precision, returning null if the denominator is 0."""
    return F.try_divide(
        F.col(numerator).cast("double"), F.col(denominator).cast("double")
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return F.coalesce(F.sum(column), F.lit(0))


def sums(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. A sum is null if all its values are null."""
    return [F.sum(column).alias(column) for column in columns]


def sums_or_zero(*columns: str) -> list[Column]:
    """Sum each column, keeping its name and treating nulls as 0."""
    return [sum_or_zero(column).alias(column) for column in columns]

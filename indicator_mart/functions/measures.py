"""Arithmetic on observed values. All expressions are safe under ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from indicator_mart.codes import ABOVE_AVERAGE, BELOW_AVERAGE


def is_finite(value: Column | str) -> Column:
    return F.abs(value) < math.inf


def round_half_up(value: Column | str, scale: int = 2) -> Column:
    """Round a value for reporting, with ties away from zero. Apply after all arithmetic."""
    return F.round(value, scale)


def clip_to_range(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is zero or null."""
    return try_divide(current - previous, previous) * 100


def years_between(start_year: Column, end_year: Column) -> Column:
    """Return the difference between two years as a bigint to avoid 32-bit overflow."""
    return end_year.cast("bigint") - start_year


def benchmark_label(is_above: Column) -> Column:
    """Return the benchmark label. Ties and null comparisons count as below average."""
    return when(is_above, ABOVE_AVERAGE).otherwise(BELOW_AVERAGE)

"""Arithmetic on double columns: missing values, rounding and percentiles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits more than this many places beyond the target precision are treated as floating-point error.
_DENOISE_DECIMALS = 7


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.coalesce(finite_or_null(value), F.lit(0.0))


def whole_number(value: Column) -> Column:
    """Cast ``value`` to int, returning null if it has a fractional part or overflows."""
    return F.when(value == F.rint(value), value.try_cast("int"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part, total) * 100


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, removing floating-point error first so that summation order cannot affect ties."""
    return F.bround(F.round(value, decimals + _DENOISE_DECIMALS), decimals)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def percentile_position(fraction: float, count: Column) -> Column:
    """Return the zero-based fractional index of a percentile among ``count`` sorted values."""
    return F.lit(float(fraction)) * (count - 1)


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate between adjacent sorted values at ``position``. The result is never less than ``lower``."""
    return lower + (upper - lower) * (position - F.floor(position))


def sorted_percentile(sorted_values: Column, fraction: float) -> Column:
    """Return the linearly interpolated percentile of an array sorted in ascending order."""
    position = percentile_position(fraction, F.size(sorted_values))
    lower, upper = (
        F.get(sorted_values, index.cast("int"))
        for index in (F.floor(position), F.ceil(position))
    )
    return interpolate(lower, upper, position)

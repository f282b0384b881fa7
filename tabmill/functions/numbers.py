"""Numeric expressions that propagate nulls and never raise."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabmill.functions.expressions import lookup_literal

ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12
"""Widens an outlier bound so that floating-point error cannot push a boundary value outside it."""


def to_double_or_null(value: Column) -> Column:
    """Cast to double and replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value.cast("double"), F.lit(None))


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite."""
    return F.abs(value.cast("double")) < float("inf")


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round half to even by scaling in double precision, e.g. 0.125 becomes 0.12."""
    scale = float(10**digits)
    return F.rint(value * scale) / scale


def clip_lower(value: Column, low: float = 0.0) -> Column:
    """Clip values to a minimum of ``low``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < low, low).otherwise(value)


def hhmm_to_minutes(clock: Column) -> Column:
    """Convert a numeric HHMM time to minutes since midnight, e.g. 1330 becomes 810."""
    return F.floor(clock / 100) * 60 + F.pmod(clock, 100)


def hhmm_to_hours(clock: Column) -> Column:
    """Convert a numeric HHMM time to decimal hours, e.g. 1330 becomes 13.5."""
    return F.floor(clock / 100) + F.pmod(clock, 100) / 60


def rate_per_hour(amount: Column, minutes: Column) -> Column:
    """Return ``amount`` per hour, or null if ``minutes`` is 0."""
    return F.try_divide(amount * 60.0, minutes)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the 0-based bin index of ``value``. Bins are left-closed, and the last also includes ``high``."""
    bin_index = F.floor((value - low) * num_bins / (high - low))
    return (
        F.when(high > low, F.least(bin_index, F.lit(num_bins - 1)))
        .otherwise(0)
        .cast("int")
    )


def decode_values(code: Column, labels: Mapping[object, str]) -> Column:
    """Map codes to labels. Unmapped codes are returned as strings."""
    return F.coalesce(lookup_literal(code, labels), code.cast("string"))

"""Threshold checks, range checks and order-independent sums."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Band = tuple[float, float]

_MILLION = 1e6


def is_finite(value: str) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null."""
    return F.abs(value) < float("inf")


def is_above(value: str, threshold: float, inclusive: bool = False) -> Column:
    """Return ``value > threshold``, or ``value >= threshold`` if ``inclusive``."""
    return F.col(value) >= threshold if inclusive else F.col(value) > threshold


def in_band(value: str, band: Band, inclusive: bool = True) -> Column:
    """Return whether ``value`` is within the band, including its bounds if ``inclusive``."""
    low, high = band
    column = F.col(value)
    return column.between(low, high) if inclusive else (column > low) & (column < high)


def exact_sum(
    value: str | Column, sum_fn: Callable[[Column], Column] = F.sum
) -> Column:
    """Sum values rounded to six decimal places, with halves rounded away from zero.

    Whole units and millionths are summed separately as integers, so row order cannot push a total
    across a threshold such as 100 mm. For up to 15 integer digits this matches DECIMAL arithmetic
    at a fraction of the cost. Larger values lose precision but never fail the job.
    ``sum_fn`` overrides the default aggregate, for example to sum over a window.
    """
    column = F.col(value) if isinstance(value, str) else value
    fraction = (column - F.rint(column)) * _MILLION + F.signum(column) / _MILLION
    units = sum_fn(F.rint(column))
    millionths = sum_fn(F.rint(fraction).try_cast("long"))
    rounded_once = (units * _MILLION + millionths) / _MILLION
    return F.when(F.abs(units) < 1e9, rounded_once).otherwise(
        units + millionths / _MILLION
    )


def exact_mean(value: str, frequency: Column | None = None) -> Column:
    """Average values rounded to six decimal places, weighted by ``frequency`` (default 1)."""
    frequency = F.lit(1) if frequency is None else frequency
    return exact_sum(value, lambda part: F.sum(part * frequency)) / F.sum(frequency)


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array from one string, as a JVM call per element is slow for long arrays."""
    serialized = ",".join(repr(float(value)) for value in values)
    return F.array_remove(F.split(F.lit(serialized), ","), "").cast("array<double>")

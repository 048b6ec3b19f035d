"""Gaussian kernels for weighting historical readings by their proximity to a target."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions.calendar import hour_distance, season_distance

# Weights below this are close to underflow and too imprecise to divide by.
NEGLIGIBLE_WEIGHT = 1e-300


@dataclass(frozen=True)
class Bandwidths:
    """Kernel bandwidths for distance, season and hour. A weight decays to 1/e at one bandwidth."""

    km: float = 100
    days: float = 10
    hours: float = 2

    def __post_init__(self) -> None:
        if not min(self.km, self.days, self.hours) > 0:
            raise ValueError(f"bandwidths must be positive: {self}")


def gaussian(gap: Column, width: float | Column) -> Column:
    """Return ``exp(-(gap / width)^2)``, with no factor of one half and no normalising constant."""
    return F.exp(-F.pow(gap / width, 2))


def season_weight(days_apart: Column, width: float | Column) -> Column:
    """Return the weight of a reading taken ``days_apart`` days from the target date."""
    return gaussian(season_distance(days_apart), width)


def hour_weight(hours_apart: Column, width: float | Column) -> Column:
    """Return the weight of a reading taken ``hours_apart`` hours from the target hour."""
    return gaussian(hour_distance(hours_apart), width)


def zero_if_negligible(weight: Column) -> Column:
    """Replace weights near underflow with 0 for display."""
    return F.when(weight < NEGLIGIBLE_WEIGHT, 0.0).otherwise(weight)


def weighted_mean(weighted_total: str, weight: str) -> Column:
    """Return ``weighted_total / weight``, or null if the weight is negligible."""
    return F.when(
        F.col(weight) >= NEGLIGIBLE_WEIGHT, F.col(weighted_total) / F.col(weight)
    )

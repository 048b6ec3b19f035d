"""Training data and features, built from readings joined to station positions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.readings import in_hour_sample, filter_hourly_readings
from isotherm.operators.stations import with_position

# Unscaled numeric features for the tree models. The label is ``temp_c``.
FEATURES = ["year", "month", "day", "hour", "lat", "lon"]


def features(day: str, hour: str, lat: str, lon: str) -> list[Column]:
    """Build the :data:`FEATURES`, in order, from the named date, hour and position columns."""
    columns = [
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.col(hour),
        F.col(lat),
        F.col(lon),
    ]
    return [column.alias(name) for name, column in zip(FEATURES, columns)]


def reading_features() -> list[Column]:
    """Return the feature columns for readings with a station position."""
    return features("obs_date", "obs_hour", "lat", "lon")


def target_features() -> list[Column]:
    """Return the feature columns for targets. Hour 24 does not roll over to the next date."""
    return features("target_date", "target_hour", "target_lat", "target_lon")


def build_located_history(
    temperature: DataFrame,
    positions: DataFrame,
    before: date | None = None,
    fraction: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Return readings that have a date, hour, value and position, optionally sampled.

    The date filter and sampling run first to reduce the join input.
    """
    readings = filter_hourly_readings(temperature, before).select(
        "station", "obs_date", "obs_hour", "temp_c"
    )
    return with_position(readings.filter(in_hour_sample(fraction, seed)), positions)


def build_training_table(history: DataFrame) -> DataFrame:
    """Select ``station``, the six features and the label from the history."""
    return history.select("station", *reading_features(), "temp_c")

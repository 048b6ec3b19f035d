"""Forecast targets: rows of ``target_lat, target_lon, target_date, target_hour``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.calendar import hour_label
from isotherm.functions.geo import is_valid_position
from isotherm.functions.numbers import double_array
from isotherm.session import create_small_df

PLACE_DATE_KEY = ["target_lat", "target_lon", "target_date"]
TARGET_KEY = [*PLACE_DATE_KEY, "target_hour"]

# The hours of a full-day forecast. Hour 24 is midnight at the end of the target date.
FORECAST_HOURS = tuple(range(4, 25, 2))


@dataclass(frozen=True)
class Place:
    """A position and date to forecast. The defaults define the standard forecast."""

    lat: float = 59.4113
    lon: float = 18.0578
    day: date = date(2013, 7, 4)

    def __post_init__(self) -> None:
        if not (abs(self.lat) <= 90 and abs(self.lon) <= 180):
            raise ValueError(f"not a position on Earth: {self.lat}, {self.lon}")

    def as_table(self, spark: SparkSession) -> DataFrame:
        schema = "target_lat double, target_lon double, target_date date"
        return create_small_df(spark, [(self.lat, self.lon, self.day)], schema)


def at_hours(places: DataFrame, hours: Sequence[int] = FORECAST_HOURS) -> DataFrame:
    """Explode each place into one row per ``target_hour``."""
    return places.withColumn("target_hour", F.explode(F.lit(list(hours))))


def is_valid_request() -> Column:
    """Return whether a request has a date, an hour and a valid position. Never null."""
    has_date_and_hour = (
        F.col("target_date").isNotNull() & F.col("target_hour").isNotNull()
    )
    return (
        has_date_and_hour & is_valid_position("target_lat", "target_lon")
    ).eqNullSafe(True)


def build_place_grid(
    spark: SparkSession,
    lat_range: tuple[float, float],
    lon_range: tuple[float, float],
    step: float,
    day: date,
) -> DataFrame:
    """Build a regular grid of points spanning the given latitude and longitude ranges."""
    grid = create_small_df(spark, [(day,)], "target_date date")
    for name, (start, end) in {
        "target_lat": lat_range,
        "target_lon": lon_range,
    }.items():
        coordinates = (start + n * step for n in range(round((end - start) / step) + 1))
        grid = grid.withColumn(name, F.explode(double_array(coordinates)))
    return grid.select(*PLACE_DATE_KEY)


def build_full_day_targets(
    requests: DataFrame, hours: Sequence[int] = FORECAST_HOURS
) -> DataFrame:
    """Expand each requested place and date to all ``hours``, with the request count per hour."""
    valid_df = requests.filter(
        F.col("target_date").isNotNull() & is_valid_position("target_lat", "target_lon")
    )
    hourly_counts = [
        F.struct(
            F.lit(hour).alias("target_hour"),
            F.count_if(F.col("target_hour") == hour).alias("n_requests"),
        )
        for hour in hours
    ]
    place_dates = valid_df.groupBy(*PLACE_DATE_KEY).agg(
        F.array(*hourly_counts).alias("demand")
    )
    targets = place_dates.select(*PLACE_DATE_KEY, F.inline("demand"))
    return targets.select(
        *TARGET_KEY, hour_label("target_hour").alias("target_time"), "n_requests"
    )

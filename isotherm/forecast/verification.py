"""Verify forecasts against the nearest station's observations at the target time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.geo import AXES, great_circle_km, cartesian_coordinates
from isotherm.operators.joins import skew_safe_join
from isotherm.session import materialize

_HOUR_KEY = ["obs_date", "obs_hour"]
_TARGET_KEY = ["target_lat", "target_lon", *_HOUR_KEY]
_CELL_KEY = [*_HOUR_KEY, "reach_km", *AXES]
# Each grid level has a quarter of the previous level's search radius.
_GRID_LEVELS = 6
_TOLERANCE_KM = 1e-6


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate / (2 * F.col("reach_km")))


def _assign_grid_cells(
    points: DataFrame, lat: str, lon: str, radii: Column
) -> DataFrame:
    cells = {
        axis: _cell_index(value)
        for axis, value in cartesian_coordinates(lat, lon).items()
    }
    return points.withColumn("reach_km", F.explode(radii)).withColumns(cells)


def _find_nearest_stations(
    targets: DataFrame, observations: DataFrame, max_km: float
) -> DataFrame:
    """Find each target's nearest station within ``max_km`` that has an observation for its hour.

    One station from each of a target's nested cells gives an upper bound on the distance. Only cells
    within that bound are searched, at the matching grid level, so a denser network adds no pairs.
    """
    radii = F.lit([max_km / 4**level for level in range(_GRID_LEVELS)])
    distance_km = great_circle_km("lat", "lon", "target_lat", "target_lon")
    stations = _assign_grid_cells(observations, "lat", "lon", radii)
    probes = stations.groupBy(*_CELL_KEY).agg(
        F.min(F.struct("lat", "lon")).alias("probe")
    )
    bound = F.col("bound_km")
    search_cells = (
        _assign_grid_cells(targets, "target_lat", "target_lon", radii)
        .join(probes.select(*_CELL_KEY, "probe.*"), _CELL_KEY, "left")
        .groupBy(*_TARGET_KEY)
        .agg(
            F.least(
                F.min(F.when(F.col("lat").isNotNull(), distance_km)), radii[0]
            ).alias("bound_km")
        )
        .withColumn(
            "reach_km", F.array_min(F.filter(radii, lambda radius: radius >= bound))
        )
    )
    for axis, centre in cartesian_coordinates("target_lat", "target_lon").items():
        min_cell, max_cell = (
            _cell_index(centre + sign * (bound + _TOLERANCE_KM)) for sign in (-1, 1)
        )
        search_cells = search_cells.withColumn(
            axis, F.explode(F.sequence(min_cell, max_cell))
        )
    match = F.struct(distance_km.alias("distance_km"), "station", "observed_c")
    candidates = search_cells.join(stations, _CELL_KEY).filter(distance_km <= max_km)
    return (
        candidates.groupBy(*_TARGET_KEY)
        .agg(F.min(match).alias("match"))
        .select(*_TARGET_KEY, "match.*")
    )


def observation_time_columns() -> list[Column]:
    """Return a target's ``obs_date, obs_hour`` columns, mapping hour 24 to hour 0 of the next day."""
    day_offset = (F.col("target_hour") == 24).cast("int")
    hour = F.col("target_hour") - 24 * day_offset
    return [
        F.date_add("target_date", day_offset).alias("obs_date"),
        hour.alias("obs_hour"),
    ]


def verify_forecasts(
    forecasts: DataFrame,
    hourly_means: DataFrame,
    positions: DataFrame,
    max_km: float = 100.0,
) -> DataFrame:
    """Return ``target_id, predicted_temp_c, station, distance_km, observed_c, error_c`` per forecast.

    ``forecasts`` must have a target position and :func:`observation_time_columns`; ``hourly_means``
    holds each station's ``observed_c``. Uses the nearest station with an observation for that hour,
    breaking ties by lowest ID. If there is none within ``max_km``, the last four columns are null.
    """
    targets = materialize(forecasts.select(*_TARGET_KEY).distinct(), "verified-targets")
    target_hour_means = skew_safe_join(
        hourly_means, targets.select(*_HOUR_KEY).distinct(), _HOUR_KEY, "left_semi"
    )
    observations = materialize(target_hour_means.join(positions, "station"), "measured")
    matches = materialize(
        _find_nearest_stations(targets, observations, max_km), "matches"
    )
    error = (F.col("predicted_temp_c") - F.col("observed_c")).alias("error_c")
    return skew_safe_join(forecasts, matches, _TARGET_KEY, "left").select(
        "target_id", "predicted_temp_c", "station", "distance_km", "observed_c", error
    )

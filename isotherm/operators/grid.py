"""Monthly temperature aggregates and derived statistics on a latitude-longitude grid.

Stations cluster around towns, so averaging per cell first reduces spatial sampling bias. Cell
totals also allow comparing each station with its neighbours without a pairwise self-join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.joins import skew_safe_join
from isotherm.operators.summaries import station_monthly_mean
from isotherm.session import checkpoint

_CELL_MONTH_KEY = ["south", "west", "year", "month"]


@dataclass(frozen=True)
class Grid:
    """Grid cell size in degrees. Default cells are roughly square at latitude 60."""

    lat_step: float = 2.0
    lon_step: float = 4.0

    def __post_init__(self) -> None:
        if not min(self.lat_step, self.lon_step) > 0:
            raise ValueError(f"cells must have a positive size: {self}")

    def corner(self) -> dict[str, Column]:
        """Return the ``south`` and ``west`` bounds of the cell containing ``lat, lon``."""
        south = F.floor(F.col("lat") / self.lat_step) * self.lat_step
        west = F.floor(F.col("lon") / self.lon_step) * self.lon_step
        # No cell starts at the North Pole, so assign stations there to the cell just south of it.
        return {
            "south": F.when(south < 90, south).otherwise(90 - self.lat_step),
            "west": west,
        }

    def relative_area(self) -> Column:
        """Return a weight proportional to the cell's surface area, given its ``south`` bound."""
        south = F.greatest(F.col("south"), F.lit(-90))
        north = F.least(F.col("south") + self.lat_step, F.lit(90))
        return F.sin(F.radians(north)) - F.sin(F.radians(south))


def _get_station_means_with_cell(
    temperature: DataFrame, positions: DataFrame, grid: Grid
) -> DataFrame:
    station_cells = positions.withColumns(grid.corner()).select(
        "station", "south", "west"
    )
    return station_monthly_mean(temperature).join(station_cells, "station")


def _aggregate_by_cell(station_means: DataFrame) -> DataFrame:
    grouped = station_means.groupBy(*_CELL_MONTH_KEY)
    return grouped.agg(
        F.count("*").alias("n_stations"), F.sum("avg_temp_c").alias("total_c")
    )


def compute_area_weighted_mean(
    temperature: DataFrame, positions: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Compute the area-weighted monthly mean temperature over cells with data.

    Returns ``year, month, n_cells, n_stations, avg_temp_c``.
    """
    area = grid.relative_area()
    cell_mean = F.col("total_c") / F.col("n_stations")
    return (
        _aggregate_by_cell(_get_station_means_with_cell(temperature, positions, grid))
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("n_stations").alias("n_stations"),
            (F.sum(area * cell_mean) / F.sum(area)).alias("avg_temp_c"),
        )
    )


def compute_neighbour_departures(
    temperature: DataFrame, positions: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Compute each station's mean monthly departure from the other stations in its cell.

    ``departure_c`` is positive when the station is warmer, and ``n_months`` counts the months with
    at least one neighbour. A large ``departure_c`` with a small ``spread_c`` suggests a biased
    sensor or incorrect coordinates, either of which distorts nearby forecasts.
    """
    station_means = checkpoint(
        _get_station_means_with_cell(temperature, positions, grid)
    )
    multi_station_cells = checkpoint(
        _aggregate_by_cell(station_means).filter(F.col("n_stations") > 1)
    )
    station_temp = F.col("avg_temp_c")
    departure = station_temp - (F.col("total_c") - station_temp) / (
        F.col("n_stations") - 1
    )
    return (
        skew_safe_join(station_means, multi_station_cells, _CELL_MONTH_KEY)
        .groupBy("station")
        .agg(
            F.count("*").alias("n_months"),
            F.avg(departure).alias("departure_c"),
            F.stddev_pop(departure).alias("spread_c"),
        )
    )

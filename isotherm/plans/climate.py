"""Climate analyses of the typed archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import (
    climate,
    grid,
    indices,
    network_series,
    sites,
    storms,
    zones,
)
from isotherm.plans import inputs


def station_monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly anomalies for 1960-2014 against its calendar-month normals."""
    return climate.compute_station_anomalies(inputs.temperature(spark, data_dir))


def regional_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's monthly mean for 1960-2014 and its anomaly from the regional normal."""
    return climate.compute_regional_anomalies(
        inputs.temperature(spark, data_dir), inputs.members(spark, data_dir)
    )


def station_warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's seasonally adjusted warming trend per decade."""
    return climate.compute_warming_trends(inputs.temperature(spark, data_dir))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of consecutive days above 10 degrees."""
    return climate.find_warm_spells(inputs.temperature(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of consecutive days with under 1 mm, a drought indicator."""
    return indices.find_dry_spells(inputs.precipitation(spark, data_dir))


def station_temperature_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frost, ice and summer days, tropical nights and heating demand per station-year."""
    return indices.compute_temperature_indices(inputs.temperature(spark, data_dir))


def wettest_five_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wettest five-day period per station and year, a flood risk indicator."""
    return climate.find_wettest_periods(inputs.precipitation(spark, data_dir))


def precipitation_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 10-, 50- and 100-year return levels of daily station rainfall per region."""
    return indices.estimate_precipitation_return_levels(
        inputs.precipitation(spark, data_dir), inputs.members(spark, data_dir)
    )


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a station broke its own record high or low for the calendar month."""
    return climate.find_record_breaking_days(inputs.temperature(spark, data_dir))


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into sites by single-linkage clustering with a 500-metre threshold."""
    return sites.station_sites(inputs.positions(spark, data_dir))


def station_climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five zones by seasonally adjusted temperature mean and variability."""
    return zones.assign_climate_zones(inputs.temperature(spark, data_dir))


def station_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a network-wide monthly series adjusted for station openings and closures."""
    return network_series.compute_adjusted_series(inputs.temperature(spark, data_dir))


def area_weighted_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's area-weighted monthly mean, correcting for uneven station density."""
    return grid.compute_area_weighted_mean(*inputs.read_network(spark, data_dir))


def station_neighbour_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature departures from neighbours to detect biased or mislocated stations."""
    return grid.compute_neighbour_departures(*inputs.read_network(spark, data_dir))


def rainstorm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster station-days of 20 mm or more into storms, linking those within a day and 100 km."""
    precipitation = inputs.precipitation(spark, data_dir)
    return storms.rainstorm_events(precipitation, inputs.positions(spark, data_dir))

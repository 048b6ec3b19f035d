"""Climate reports over the typed archive, each sorted by its metric in descending order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators import reports, summaries
from isotherm.operators.ordering import largest_first, largest_period_first
from isotherm.plans import inputs
from isotherm.session import checkpoint


def _filter_by_kind(extremes: DataFrame, kind: str) -> DataFrame:
    return extremes.filter(F.col("kind") == kind).drop("kind")


def _build_extremes_report(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    extremes = reports.yearly_extremes(inputs.temperature(spark, data_dir))
    return largest_period_first(_filter_by_kind(extremes, kind), "temp_c")


def _build_tied_extremes_report(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    extreme_readings = reports.readings_at_yearly_extremes(
        inputs.temperature(spark, data_dir)
    )
    # Checkpoint before sorting so that the sort's sampling pass does not rescan the archive.
    return largest_first(checkpoint(_filter_by_kind(extreme_readings, kind)), "temp_c")


def _build_warm_readings_report(
    spark: SparkSession, data_dir: str, inclusive: bool
) -> DataFrame:
    counts = reports.count_warm_readings_by_month(
        inputs.temperature(spark, data_dir), inclusive=inclusive
    )
    return largest_period_first(counts, "n_readings")


def _build_warm_stations_report(
    spark: SparkSession, data_dir: str, inclusive: bool
) -> DataFrame:
    counts = reports.compute_monthly_warm_counts(
        inputs.temperature(spark, data_dir), inclusive=inclusive
    )
    return largest_period_first(counts.drop("n_readings"), "n_stations")


def _build_warm_wet_report(
    spark: SparkSession, data_dir: str, inclusive: bool
) -> DataFrame:
    readings = inputs.temperature(spark, data_dir), inputs.precipitation(
        spark, data_dir
    )
    stations = reports.warm_wet_stations(*readings, inclusive=inclusive)
    return largest_first(stations, "max_daily_precip_mm")


def _build_regional_precipitation_report(
    spark: SparkSession, data_dir: str, count_repeats: bool
) -> DataFrame:
    members = inputs.read_delivered_region_members(spark, data_dir)
    monthly_means = reports.regional_monthly_precipitation(
        inputs.precipitation(spark, data_dir), members, count_repeats=count_repeats
    )
    return largest_period_first(monthly_means, "avg_precip_mm")


def yearly_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature per year in 1950-2014, with one station that recorded it."""
    return _build_extremes_report(spark, data_dir, "max")


def yearly_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum temperature per year in 1950-2014, with one station that recorded it."""
    return _build_extremes_report(spark, data_dir, "min")


def yearly_max_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings in 1950-2014 that equal their year's maximum temperature."""
    return _build_tied_extremes_report(spark, data_dir, "max")


def yearly_min_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings in 1950-2014 that equal their year's minimum temperature."""
    return _build_tied_extremes_report(spark, data_dir, "min")


def monthly_readings_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings above 10 degrees per month in 1950-2014."""
    return _build_warm_readings_report(spark, data_dir, inclusive=False)


def monthly_readings_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings of at least 10 degrees per month in 1950-2014."""
    return _build_warm_readings_report(spark, data_dir, inclusive=True)


def monthly_stations_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct stations with a reading above 10 degrees per month in 1950-2014."""
    return _build_warm_stations_report(spark, data_dir, inclusive=False)


def monthly_stations_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct stations with a reading of at least 10 degrees per month in 1950-2014."""
    return _build_warm_stations_report(spark, data_dir, inclusive=True)


def station_monthly_mean_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean temperature per station for all years."""
    means = summaries.station_monthly_mean(inputs.temperature(spark, data_dir))
    return largest_first(means, "avg_temp_c")


def station_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean temperature per station in 1960-2014."""
    means = summaries.station_monthly_mean(
        inputs.temperature(spark, data_dir), reports.MEAN_YEARS
    )
    return largest_first(means, "avg_temp_c")


def warm_wet_stations_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with maxima of 25-30 degrees and 100-200 mm per day, bounds included."""
    return _build_warm_wet_report(spark, data_dir, inclusive=True)


def warm_wet_stations_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with maxima of 25-30 degrees and 100-200 mm per day, bounds excluded."""
    return _build_warm_wet_report(spark, data_dir, inclusive=False)


def regional_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed region's mean monthly precipitation in 1993-2016, over distinct members."""
    return _build_regional_precipitation_report(spark, data_dir, count_repeats=False)


def regional_monthly_precipitation_joined(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the listed region's mean monthly precipitation, without deduplicating members."""
    return _build_regional_precipitation_report(spark, data_dir, count_repeats=True)


def all_regions_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean monthly precipitation and reporting station counts per region in 1993-2016."""
    monthly_means = reports.compute_all_regions_monthly_precipitation(
        inputs.precipitation(spark, data_dir), inputs.members(spark, data_dir)
    )
    return largest_first(monthly_means, "avg_precip_mm")

"""Summaries, exports and quality checks of the typed archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.jobs.clean import cleaning_job
from isotherm.jobs.load import locate_readings
from isotherm.jobs.sql import FREEZING_PRECIPITATION_SQL, sql_job
from isotherm.operators import ordering, quality, reports, sketches, stations, summaries
from isotherm.operators.readings import sample_rows
from isotherm.plans import inputs
from isotherm.session import new_scratch_path
from isotherm.sources.reports import write_report
from isotherm.sources.warehouse import read_table, register_views, write_table


def _standard_warm_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.filter_warm_readings(
        inputs.temperature(spark, data_dir),
        reports.WARM_THRESHOLD_C,
        years=reports.REPORT_YEARS,
    )


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the weather views and find stations with no register entry, readings or region."""
    register_views(spark, data_dir)
    return stations.build_station_inventory(spark)


def agg_value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each temperature above 10 degrees per station and month in 1950-2014."""
    return summaries.value_frequency(_standard_warm_readings(spark, data_dir))


def agg_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each station's precipitation per day and per month."""
    return summaries.period_totals(inputs.precipitation(spark, data_dir))


def join_station_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's min and max temperature and max daily precipitation, with dates."""
    return summaries.station_records(
        inputs.temperature(spark, data_dir), inputs.precipitation(spark, data_dir)
    )


def daily_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of temperature range, mean temperature and precipitation per station-day."""
    daily_weather = summaries.daily_weather(
        inputs.temperature(spark, data_dir), inputs.precipitation(spark, data_dir)
    )
    return write_table(daily_weather, new_scratch_path(spark, "daily-weather"))


def sample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of the temperature rows."""
    return sample_rows(inputs.temperature(spark, data_dir)).drop("received_at")


def join_station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add position and calendar columns to readings, quarantining those from unknown stations."""
    return locate_readings(
        *inputs.read_network(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all readings as text, globally sorted by descending temperature, with row numbers."""
    ranked = ordering.hottest_first(inputs.temperature(spark, data_dir))
    write_report(ranked, new_scratch_path(spark, "hottest-first"))
    return ranked


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report span, gaps, missing values, duplicate hours and late rows per station and measure."""
    return quality.compute_station_coverage(
        inputs.temperature(spark, data_dir), inputs.precipitation(spark, data_dir)
    )


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely sensor spikes: readings over 15 degrees from their station's monthly median."""
    return quality.suspect_readings(inputs.temperature(spark, data_dir))


def sensor_ceilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely sensor saturation: the same all-time maximum on five or more dates."""
    return quality.detect_sensor_ceilings(inputs.temperature(spark, data_dir))


def monthly_sampling_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling bias per station and month: mean of readings minus mean of daily means."""
    return quality.compute_sampling_bias(inputs.temperature(spark, data_dir))


def unlocated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations excluded from forecasts for having no valid position, with the cause."""
    register = read_table(spark, data_dir, "stations")
    return stations.find_unlocated_stations(
        inputs.temperature(spark, data_dir), register
    )


def fill_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hourly temperatures from the same station's other readings."""
    return quality.fill_missing_temperatures(inputs.temperature(spark, data_dir))


def approx_monthly_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches of stations with warm readings, and merge them by year and overall."""
    monthly_sketches = sketches.build_monthly_station_sketches(
        _standard_warm_readings(spark, data_dir)
    )
    return sketches.estimate_station_counts(
        write_table(monthly_sketches, new_scratch_path(spark, "sketches"))
    )


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per station and calendar month."""
    return sketches.estimate_temperature_percentiles(
        inputs.temperature(spark, data_dir)
    )


def approx_wet_day_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of wet-day precipitation per region."""
    return sketches.estimate_wet_day_percentiles(
        inputs.precipitation(spark, data_dir), inputs.members(spark, data_dir)
    )


def sql_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of each region's yearly precipitation on freezing days from a SQL query."""
    return sql_job(
        spark,
        data_dir,
        FREEZING_PRECIPITATION_SQL,
        new_scratch_path(spark, "sql-report"),
    )


def clean_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a quality-controlled hourly table, and return every archived row with its status."""
    return cleaning_job(
        inputs.temperature(spark, data_dir), new_scratch_path(spark, "cleaned")
    )

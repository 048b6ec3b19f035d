"""Intermediate steps of the reports and forecasts, exposed as standalone queries.

Use them to trace an unexpected result back to its underlying rows, totals and weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.forecast import kernel
from isotherm.forecast.history import build_training_table
from isotherm.forecast.targets import Place, at_hours
from isotherm.functions.calendar import calendar_columns
from isotherm.functions.numbers import in_band
from isotherm.operators import reports, summaries
from isotherm.operators.ordering import largest_first, largest_period_first
from isotherm.operators.readings import (
    HOUR_KEY,
    filter_hourly_readings,
    filter_valid_readings,
)
from isotherm.operators.stations import join_region_members
from isotherm.plans import inputs
from isotherm.session import new_scratch_path
from isotherm.sources.delivery import parse_temperature
from isotherm.sources.reports import read_report, write_report, write_single_file
from isotherm.sources.warehouse import read_table

_READING = [*HOUR_KEY, "temp_c"]


def _network_monthly_measure(
    spark: SparkSession, data_dir: str, measure: str
) -> DataFrame:
    monthly_summary = summaries.network_monthly_summary(
        inputs.temperature(spark, data_dir)
    )
    return monthly_summary.select("year", "month", measure)


def _place_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = at_hours(inputs.places(spark, data_dir))
    return kernel.kernel_forecast(*inputs.read_network(spark, data_dir), targets)


def readings_with_source_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed temperature readings with their source file name and line number."""
    return parse_temperature(
        read_table(spark, data_dir, "temperature_lines")
    ).rows.drop("line")


def readings_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all temperature rows with the calendar columns that the reports group by."""
    return inputs.temperature(spark, data_dir).select(*_READING, *calendar_columns())


def readings_in_report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid temperature readings in 1950-2014, used for extremes and counts."""
    readings = filter_valid_readings(
        inputs.temperature(spark, data_dir), "temp_c", reports.REPORT_YEARS
    )
    return readings.select(*_READING)


def warm_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings above 10 degrees for all years."""
    return summaries.filter_warm_readings(inputs.temperature(spark, data_dir)).select(
        *_READING
    )


def readings_before_forecast_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete readings before the default forecast date, with or without coordinates."""
    return filter_hourly_readings(
        inputs.temperature(spark, data_dir), before=Place().day
    ).select(*_READING)


def yearly_extreme_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each yearly extreme in 1950-2014 with its station, date and hour."""
    extreme_readings = reports.match_yearly_extremes(
        inputs.temperature(spark, data_dir)
    )
    return extreme_readings.select("kind", "year", *_READING)


def readings_of_listed_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precipitation rows for the region's members, with how often each is listed."""
    members = inputs.read_delivered_region_members(spark, data_dir)
    return join_region_members(inputs.precipitation(spark, data_dir), members).drop(
        "received_at"
    )


def yearly_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum temperature per year across all stations."""
    return summaries.yearly_temperature_range(inputs.temperature(spark, data_dir))


def readings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count temperature readings per month, the denominator for the share of warm readings."""
    return _network_monthly_measure(spark, data_dir, "n_readings")


def stations_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting stations per month, the denominator for the share of warm stations."""
    return _network_monthly_measure(spark, data_dir, "n_stations")


def network_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of all readings per month, unadjusted for station coverage."""
    return _network_monthly_measure(spark, data_dir, "avg_temp_c")


def warm_station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations with a reading above 10 degrees, by month in 1950-2014."""
    return reports.count_warm_readings_by_station_month(
        inputs.temperature(spark, data_dir)
    ).drop("n_readings")


def stations_in_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with a maximum temperature of 25-30 degrees, regardless of precipitation."""
    max_temperatures = summaries.max_temperature(inputs.temperature(spark, data_dir))
    return max_temperatures.filter(in_band("max_temp_c", reports.TEMPERATURE_BAND_C))


def max_daily_precipitation_per_station(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the maximum daily precipitation total per station."""
    return summaries.max_daily_precipitation(inputs.precipitation(spark, data_dir))


def network_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the monthly totals of all reporting stations, as a baseline for regional figures."""
    totals = summaries.monthly_precipitation(inputs.precipitation(spark, data_dir))
    return reports.average_totals_by_month(totals)


def monthly_means_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly means for 1960-2014 to a directory of text files and read them back."""
    means = summaries.station_monthly_mean(
        inputs.temperature(spark, data_dir), reports.MEAN_YEARS
    )
    path = new_scratch_path(spark, "monthly-means")
    write_report(largest_first(means, "avg_temp_c"), path)
    return read_report(spark, path, means.schema)


def monthly_counts_as_one_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly warm counts for 1950-2014 to a single file and read them back."""
    counts = reports.compute_monthly_warm_counts(inputs.temperature(spark, data_dir))
    path = new_scratch_path(spark, "monthly-counts")
    write_single_file(largest_period_first(counts, "n_readings"), path)
    return read_report(spark, path, counts.schema)


def distance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight historical readings that have coordinates by distance from the default location."""
    return kernel.compute_reading_weights(*inputs.read_network(spark, data_dir)).select(
        *_READING, "w_distance"
    )


def season_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight historical readings by seasonal distance from the default forecast date."""
    return kernel.compute_time_weights(inputs.temperature(spark, data_dir)).drop(
        "w_hour"
    )


def hour_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight historical readings by cyclic distance in hours from midnight."""
    return kernel.compute_time_weights(inputs.temperature(spark, data_dir)).drop(
        "w_season"
    )


def eligible_readings_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings eligible for the kernel forecast of each location and hour."""
    return _place_forecasts(spark, data_dir).select(
        "place_id", "target_hour", "n_readings"
    )


def standard_kernel_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both kernel forecasts for the default location and date, using the full archive."""
    totals = kernel.compute_totals_at_place(
        *inputs.read_network(spark, data_dir), Place()
    )
    return totals.select("target_hour", *kernel.forecasts_from_totals())


def stacked_kernel_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot both kernel forecasts to one row per location, hour and method."""
    method_columns = [F.col(f"{method}_c").alias(method) for method in kernel.METHODS]
    forecasts = _place_forecasts(spark, data_dir)
    return forecasts.unpivot(
        ["place_id", "target_hour"], method_columns, "method", "predicted_temp_c"
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree and random forest training data: six features and the label."""
    return build_training_table(inputs.history(spark, data_dir, inputs.TRAINING_END))

"""Daily, monthly and yearly totals, means and ranges that feed most other analyses.

All use partial aggregation before the shuffle, so high-volume stations do not cause downstream
skew: each station yields at most one row per calendar day or month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.calendar import YearRange, year_and_month
from isotherm.functions.numbers import is_above, exact_sum
from isotherm.operators.readings import filter_valid_readings


def daily_precipitation(precipitation: DataFrame) -> DataFrame:
    """Return ``station, obs_date, precip_mm``: the total per station and date with readings."""
    by_day = filter_valid_readings(precipitation, "precip_mm").groupBy(
        "station", "obs_date"
    )
    return by_day.agg(exact_sum("precip_mm").alias("precip_mm"))


def monthly_precipitation(
    precipitation: DataFrame, years: YearRange | None = None
) -> DataFrame:
    """Return ``station, year, month, precip_mm``: the total per station and month with readings."""
    by_month = filter_valid_readings(precipitation, "precip_mm", years).groupBy(
        "station", *year_and_month()
    )
    return by_month.agg(exact_sum("precip_mm").alias("precip_mm"))


def max_daily_precipitation(precipitation: DataFrame) -> DataFrame:
    """Return ``station, max_daily_precip_mm``: the highest daily total per station."""
    daily_totals = daily_precipitation(precipitation)
    return daily_totals.groupBy("station").agg(
        F.max("precip_mm").alias("max_daily_precip_mm")
    )


def period_totals(precipitation: DataFrame) -> DataFrame:
    """Sum each station's precipitation per 'day' and per 'month' in one scan and one shuffle."""

    def build_period(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("period"), start.alias("period_start"))

    periods = F.array(
        build_period("day", F.col("obs_date")),
        build_period("month", F.trunc("obs_date", "month")),
    )
    return (
        filter_valid_readings(precipitation, "precip_mm")
        .select("station", "precip_mm", F.inline(periods))
        .groupBy("station", "period", "period_start")
        .agg(
            F.count("*").alias("n_readings"), exact_sum("precip_mm").alias("precip_mm")
        )
    )


def station_monthly_mean(
    temperature: DataFrame, years: YearRange | None = None
) -> DataFrame:
    """Return ``year, month, station, avg_temp_c``, weighting days by their number of readings."""
    by_month = filter_valid_readings(temperature, "temp_c", years).groupBy(
        *year_and_month(), "station"
    )
    return by_month.agg(F.avg("temp_c").alias("avg_temp_c"))


def daily_temperature_range(temperature: DataFrame) -> DataFrame:
    """Return ``station, obs_date, min_temp_c, max_temp_c`` for every date with a reading."""
    by_day = filter_valid_readings(temperature, "temp_c").groupBy("station", "obs_date")
    return by_day.agg(
        F.min("temp_c").alias("min_temp_c"), F.max("temp_c").alias("max_temp_c")
    )


def max_temperature(temperature: DataFrame) -> DataFrame:
    """Return ``station, max_temp_c``: the all-time maximum temperature per station."""
    by_station = filter_valid_readings(temperature, "temp_c").groupBy("station")
    return by_station.agg(F.max("temp_c").alias("max_temp_c"))


def yearly_temperature_range(
    temperature: DataFrame, years: YearRange | None = None
) -> DataFrame:
    """Return ``year, min_temp_c, max_temp_c`` across all stations."""
    by_year = filter_valid_readings(temperature, "temp_c", years).groupBy(
        F.year("obs_date").alias("year")
    )
    return by_year.agg(
        F.min("temp_c").alias("min_temp_c"), F.max("temp_c").alias("max_temp_c")
    )


def network_monthly_summary(temperature: DataFrame) -> DataFrame:
    """Return ``year, month, n_readings, n_stations, avg_temp_c`` across all stations."""
    by_month = filter_valid_readings(temperature, "temp_c").groupBy(*year_and_month())
    return by_month.agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("station").alias("n_stations"),
        F.avg("temp_c").alias("avg_temp_c"),
    )


def filter_warm_readings(
    temperature: DataFrame,
    threshold: float = 10.0,
    inclusive: bool = False,
    years: YearRange | None = None,
) -> DataFrame:
    """Return valid readings above ``threshold``, or at or above it if ``inclusive``."""
    return filter_valid_readings(temperature, "temp_c", years).filter(
        is_above("temp_c", threshold, inclusive)
    )


def value_frequency(temperature: DataFrame) -> DataFrame:
    """Count occurrences of each distinct temperature per station and month."""
    by_value = filter_valid_readings(temperature, "temp_c").groupBy(
        *year_and_month(), "station", "temp_c"
    )
    return by_value.agg(F.count("*").alias("n_readings"))


def daily_weather(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Return the temperature range, mean temperature and total precipitation per station-day.

    A quantity that was not measured that day is null, not 0. Unioning the two tables before
    aggregating is equivalent to a full outer join but needs only one shuffle.
    """
    temp_readings = filter_valid_readings(temperature, "temp_c").select(
        "station", "obs_date", "temp_c"
    )
    precip_readings = filter_valid_readings(precipitation, "precip_mm").select(
        "station", "obs_date", "precip_mm"
    )
    return (
        temp_readings.unionByName(precip_readings, allowMissingColumns=True)
        .groupBy("station", "obs_date")
        .agg(
            F.count("temp_c").alias("n_temperature"),
            F.min("temp_c").alias("min_temp_c"),
            F.max("temp_c").alias("max_temp_c"),
            F.avg("temp_c").alias("avg_temp_c"),
            F.count("precip_mm").alias("n_precipitation"),
            exact_sum("precip_mm").alias("precip_mm"),
        )
    )


def station_records(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Return all-time extremes for stations with both measures, breaking ties by earliest date."""

    def min_with_date(value: Column) -> Column:
        return F.min(F.struct(value.alias("value"), "obs_date"))

    # A min over (value, date) structs needs a sort aggregate, so first use a hash aggregate to
    # reduce to one row per station and distinct temperature (about a thousand per station).
    temp_extremes = (
        filter_valid_readings(temperature, "temp_c")
        .groupBy("station", "temp_c")
        .agg(F.min("obs_date").alias("obs_date"))
        .groupBy("station")
        .agg(
            min_with_date(F.col("temp_c")).alias("cold"),
            min_with_date(-F.col("temp_c")).alias("heat"),
        )
    )
    daily_totals = daily_precipitation(precipitation)
    precip_extremes = daily_totals.groupBy("station").agg(
        min_with_date(-F.col("precip_mm")).alias("rain")
    )
    return temp_extremes.join(precip_extremes, "station").select(
        "station",
        F.col("cold.value").alias("min_temp_c"),
        F.col("cold.obs_date").alias("min_date"),
        (-F.col("heat.value")).alias("max_temp_c"),
        F.col("heat.obs_date").alias("max_date"),
        (-F.col("rain.value")).alias("max_daily_precip_mm"),
        F.col("rain.obs_date").alias("wettest_date"),
    )

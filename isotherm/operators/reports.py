"""Climate reports: yearly extremes, warm months, warm and wet stations, regional rainfall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.calendar import YearRange, year_and_month
from isotherm.functions.numbers import Band, exact_mean, in_band
from isotherm.operators.joins import prefilter_if_broadcastable
from isotherm.operators.readings import filter_valid_readings
from isotherm.operators.summaries import (
    max_daily_precipitation,
    max_temperature,
    monthly_precipitation,
    filter_warm_readings,
    yearly_temperature_range,
)

# Default report parameters.
REPORT_YEARS = (1950, 2014)
MEAN_YEARS = (1960, 2014)
PRECIPITATION_YEARS = (1993, 2016)
WARM_THRESHOLD_C = 10.0
TEMPERATURE_BAND_C = (25.0, 30.0)
PRECIPITATION_BAND_MM = (100.0, 200.0)


def _unpivot_extremes(max_cols: list[Column], min_cols: list[Column]) -> Column:
    """Unpivot each row into two rows, with ``kind`` set to 'max' and 'min'."""
    cols_by_kind = {"max": max_cols, "min": min_cols}
    return F.inline(
        F.array(
            *(F.struct(F.lit(k).alias("kind"), *cols_by_kind[k]) for k in cols_by_kind)
        )
    )


def extremes_per_year(candidates: DataFrame) -> DataFrame:
    """Reduce ``year, station, high, low`` rows to one maximum and one minimum per year.

    Ties are broken by the lexicographically smallest station id.
    """
    hottest = F.min(F.struct((-F.col("high")).alias("value"), "station"))
    coldest = F.min(F.struct(F.col("low").alias("value"), "station"))
    unpivoted = _unpivot_extremes(
        [
            F.col("heat.station").alias("station"),
            (-F.col("heat.value")).alias("temp_c"),
        ],
        [F.col("cold.station").alias("station"), F.col("cold.value").alias("temp_c")],
    )
    extremes = candidates.groupBy("year").agg(
        hottest.alias("heat"), coldest.alias("cold")
    )
    return extremes.select("year", unpivoted).select(
        "kind", "year", "station", "temp_c"
    )


def yearly_extremes(
    temperature: DataFrame, years: YearRange | None = REPORT_YEARS
) -> DataFrame:
    """Return each year's highest and lowest temperature as ``kind, year, station, temp_c``."""
    # Aggregating (value, station) structs needs a sort, so shrink the input with a hash aggregate.
    station_years = (
        filter_valid_readings(temperature, "temp_c", years)
        .groupBy(F.year("obs_date").alias("year"), "station")
        .agg(F.max("temp_c").alias("high"), F.min("temp_c").alias("low"))
    )
    return extremes_per_year(station_years)


def match_yearly_extremes(
    temperature: DataFrame, years: YearRange | None = REPORT_YEARS
) -> DataFrame:
    """Return the rows that equal their year's maximum or minimum, adding ``year`` and ``kind``.

    The extremes, two per calendar year, are broadcast-joined to a second scan. The readings are
    never shuffled, so a large number of ties causes no skew.
    """
    high = F.col("max_temp_c").alias("temp_c")
    low = F.col("min_temp_c").alias("temp_c")
    ranges = yearly_temperature_range(temperature, years)
    extremes = ranges.select("year", _unpivot_extremes([high], [low]))
    readings = filter_valid_readings(temperature, "temp_c", years).withColumn(
        "year", F.year("obs_date")
    )
    return readings.join(F.broadcast(extremes), ["year", "temp_c"])


def readings_at_yearly_extremes(
    temperature: DataFrame, years: YearRange | None = REPORT_YEARS
) -> DataFrame:
    """Return ``kind, year, station, temp_c`` for every reading equal to an extreme of its year."""
    return match_yearly_extremes(temperature, years).select(
        "kind", "year", "station", "temp_c"
    )


def aggregate_monthly_counts(station_months: DataFrame) -> DataFrame:
    """Roll up ``year, month, station, n_readings`` rows to monthly reading and station counts."""
    return station_months.groupBy("year", "month").agg(
        F.sum("n_readings").alias("n_readings"), F.count("*").alias("n_stations")
    )


def count_warm_readings_by_station_month(
    temperature: DataFrame,
    threshold: float = WARM_THRESHOLD_C,
    inclusive: bool = False,
    years: YearRange | None = REPORT_YEARS,
) -> DataFrame:
    """Return ``year, month, station, n_readings`` for each station-month with warm readings."""
    warm_readings = filter_warm_readings(temperature, threshold, inclusive, years)
    return warm_readings.groupBy(*year_and_month(), "station").agg(
        F.count("*").alias("n_readings")
    )


def count_warm_readings_by_month(
    temperature: DataFrame,
    threshold: float = WARM_THRESHOLD_C,
    inclusive: bool = False,
    years: YearRange | None = REPORT_YEARS,
) -> DataFrame:
    """Count warm readings per month, returning ``year, month, n_readings``.

    Station is not part of the grouping key, so only partial counts per month are shuffled.
    """
    warm_readings = filter_warm_readings(temperature, threshold, inclusive, years)
    return warm_readings.groupBy(*year_and_month()).agg(
        F.count("*").alias("n_readings")
    )


def compute_monthly_warm_counts(
    temperature: DataFrame,
    threshold: float = WARM_THRESHOLD_C,
    inclusive: bool = False,
    years: YearRange | None = REPORT_YEARS,
) -> DataFrame:
    """Count warm readings and their stations, returning ``year, month, n_readings, n_stations``."""
    return aggregate_monthly_counts(
        count_warm_readings_by_station_month(temperature, threshold, inclusive, years)
    )


def in_temp_and_precip_bands(
    temp_band: Band = TEMPERATURE_BAND_C,
    precip_band: Band = PRECIPITATION_BAND_MM,
    inclusive: bool = True,
) -> Column:
    """Check whether a station's ``max_temp_c`` and ``max_daily_precip_mm`` lie in their bands."""
    in_temp_band = in_band("max_temp_c", temp_band, inclusive)
    return in_temp_band & in_band("max_daily_precip_mm", precip_band, inclusive)


def warm_wet_stations(
    temperature: DataFrame,
    precipitation: DataFrame,
    temp_band: Band = TEMPERATURE_BAND_C,
    precip_band: Band = PRECIPITATION_BAND_MM,
    inclusive: bool = True,
) -> DataFrame:
    """Return stations whose maximum temperature and maximum daily precipitation lie in the bands.

    The bands apply to the all-time maxima, so a single value above a band excludes the station.
    """
    maxima = max_temperature(temperature).join(
        max_daily_precipitation(precipitation), "station"
    )
    return maxima.filter(in_temp_and_precip_bands(temp_band, precip_band, inclusive))


def average_totals_by_month(
    station_totals: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Average ``station, year, month, precip_mm`` rows per month, with an optional ``weight``."""
    mean = exact_mean("precip_mm", weight).alias("avg_precip_mm")
    return station_totals.groupBy("year", "month").agg(mean)


def regional_monthly_precipitation(
    precipitation: DataFrame,
    members: DataFrame,
    years: YearRange | None = PRECIPITATION_YEARS,
    count_repeats: bool = False,
) -> DataFrame:
    """Return the mean monthly total of one region's stations as ``year, month, avg_precip_mm``.

    ``members`` has one ``station, n_listed`` row per member. With ``count_repeats`` each station
    is weighted by ``n_listed``. A member with no data for a month is excluded, not treated as 0.
    """
    prefiltered = prefilter_if_broadcastable(precipitation, members, ["station"])
    totals = monthly_precipitation(prefiltered, years).join(members, "station")
    return average_totals_by_month(totals, F.col("n_listed") if count_repeats else None)


def mean_per_region(station_totals: DataFrame, members: DataFrame) -> DataFrame:
    """Average ``station, year, month, precip_mm`` rows over each region's reporting members."""
    return (
        station_totals.join(members, "station")
        .groupBy("region_name", "year", "month")
        .agg(
            F.count("*").alias("n_stations"),
            exact_mean("precip_mm").alias("avg_precip_mm"),
        )
    )


def compute_all_regions_monthly_precipitation(
    precipitation: DataFrame,
    members: DataFrame,
    years: YearRange | None = PRECIPITATION_YEARS,
) -> DataFrame:
    """Compute mean monthly precipitation per region, with total and reporting station counts."""
    member_counts = members.groupBy("region_name").agg(F.count("*").alias("n_members"))
    means = mean_per_region(monthly_precipitation(precipitation, years), members)
    return means.join(member_counts, "region_name").select(
        "region_name", "year", "month", "n_members", "n_stations", "avg_precip_mm"
    )

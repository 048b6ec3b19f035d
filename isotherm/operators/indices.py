"""Yearly climate indices per station: threshold days, heating demand, dry spells and extreme rain.

Indices are computed over days rather than readings, so that stations which report at different
rates can be compared. The thresholds are the standard ones (Zhang et al., 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.climate import find_consecutive_date_runs
from isotherm.operators.readings import filter_valid_readings
from isotherm.operators.summaries import daily_precipitation

FREEZING_C = 0.0
SUMMER_DAY_C = 25.0
TROPICAL_NIGHT_C = 20.0
HEATING_BASE_C = 17.0
WET_DAY_MM = 1.0
# Yields one or two peaks a year. A lower threshold would fit ordinary rain, not extreme events.
PEAK_DAY_MM = 40.0
# Inclusive hour ranges in which a reading counts as a nighttime or daytime observation.
NIGHT_HOURS = (20, 6)
DAYTIME_HOURS = (10, 17)

_DAYS_PER_YEAR = 365.25


def compute_temperature_indices(
    temperature: DataFrame, heating_base_c: float = HEATING_BASE_C
) -> DataFrame:
    """Compute frost, ice and summer days, tropical nights and heating degree days per station-year.

    Any one reading can establish a frost or summer day, so those are counted over all ``n_days``
    reported. An ice day requires a daytime reading and a tropical night a nighttime reading, so
    they are counted over the ``n_daytimes`` and ``n_nights`` that have one. Heating degree days
    use the midpoint of the daily minimum and maximum.
    """
    hour, (night_start, night_end) = F.col("obs_hour"), NIGHT_HOURS
    low, high = F.col("low"), F.col("high")
    heating_degrees = F.greatest(heating_base_c - (low + high) / 2, F.lit(0.0))
    return (
        filter_valid_readings(temperature, "temp_c")
        .groupBy("station", "obs_date")
        .agg(
            F.min("temp_c").alias("low"),
            F.max("temp_c").alias("high"),
            F.bool_or(hour.between(*DAYTIME_HOURS)).alias("by_day"),
            F.bool_or((hour >= night_start) | (hour <= night_end)).alias("by_night"),
        )
        .groupBy("station", F.year("obs_date").alias("year"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(low < FREEZING_C).alias("frost_days"),
            F.count_if(high > SUMMER_DAY_C).alias("summer_days"),
            F.count_if("by_day").alias("n_daytimes"),
            F.count_if(F.col("by_day") & (high < FREEZING_C)).alias("ice_days"),
            F.count_if("by_night").alias("n_nights"),
            F.count_if(F.col("by_night") & (low > TROPICAL_NIGHT_C)).alias(
                "tropical_nights"
            ),
            F.sum(heating_degrees).alias("heating_degree_days"),
        )
    )


def find_dry_spells(
    precipitation: DataFrame, wet_day_mm: float = WET_DAY_MM
) -> DataFrame:
    """Find each station's runs of consecutive reported days with a total below ``wet_day_mm``.

    A missing day ends a spell, since it cannot be assumed to be dry.
    """
    return find_consecutive_date_runs(
        daily_precipitation(precipitation).filter(F.col("precip_mm") < wet_day_mm)
    )


def estimate_precipitation_return_levels(
    precipitation: DataFrame,
    members: DataFrame,
    return_periods: Sequence[int] = (10, 50, 100),
    threshold_mm: float = PEAK_DAY_MM,
) -> DataFrame:
    """Estimate, per region, the daily total that a station can expect once in each return period.

    Individual station records are too short, so a region's days above ``threshold_mm`` are pooled.
    A generalised Pareto distribution is fitted to the excesses by the method of moments (Hosking
    and Wallis, 1987). The exceedance rate is per 365.25 reported days, so partial years are
    weighted by their coverage. A level is null if the peaks have no variance, or if it would fall
    below the threshold.
    """
    excess = F.when(
        F.col("precip_mm") > threshold_mm, F.col("precip_mm") - threshold_mm
    )
    aggregations = {
        "n_days": F.count("*"),
        "n_peaks": F.count(excess),
        "total": F.sum(excess),
        "squares": F.sum(excess**2),
    }
    region_stats = (
        daily_precipitation(precipitation)
        .groupBy("station")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(members, "station")
        .groupBy("region_name")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )
    years = F.col("n_days") / _DAYS_PER_YEAR
    mean = F.try_divide("total", "n_peaks")
    variance = F.try_divide("squares", "n_peaks") - mean**2
    shape = F.when(variance > 1e-9 * mean**2, (1 - mean**2 / variance) / 2)

    def compute_return_level(period: int) -> Column:
        log_expected_peaks = F.log(period * F.col("n_peaks") / years)
        growth = F.coalesce(
            F.try_divide(F.expm1(shape * log_expected_peaks), shape), log_expected_peaks
        )
        return_level = threshold_mm + mean * (1 - shape) * growth
        return F.when(log_expected_peaks >= 0, return_level).alias(
            f"once_in_{period}_years_mm"
        )

    sample_size_cols = years.alias("reported_years"), "n_peaks"
    return region_stats.select(
        "region_name", *sample_size_cols, *map(compute_return_level, return_periods)
    )

"""Approximate distinct counts and percentiles using mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.calendar import year_and_month
from isotherm.operators.readings import filter_valid_readings
from isotherm.operators.summaries import daily_precipitation

# 2^14 HyperLogLog buckets: at most 16 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14


def build_monthly_station_sketches(readings: DataFrame) -> DataFrame:
    """Return ``year, month, n_readings, stations``, with an HLL sketch of ids in ``stations``."""
    # Ids are hashed first because the sketch would ignore an empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("station"), _SKETCH_BITS)
    by_month = readings.groupBy(*year_and_month())
    return by_month.agg(F.count("*").alias("n_readings"), sketch.alias("stations"))


def estimate_station_counts(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into a row per month ('yyyy-MM'), per year ('yyyy') and for 'all'."""
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"),
        )
    )


def _estimate_percentiles(
    df: DataFrame,
    keys: list,
    value_col: str,
    count_col: str,
    quantiles: Sequence[float],
    unit: str,
    rank_error: float,
) -> DataFrame:
    # Target a fifth of the allowed rank error, since merging sketches increases it slightly.
    estimates = F.percentile_approx(
        value_col, list(quantiles), round(5 / rank_error)
    ).alias("estimates")
    percentile_cols = {
        f"p{100 * p:02.0f}_{unit}": F.col("estimates")[i]
        for i, p in enumerate(quantiles)
    }
    aggregated = df.groupBy(*keys).agg(F.count("*").alias(count_col), estimates)
    return aggregated.withColumns(percentile_cols).drop("estimates")


def estimate_temperature_percentiles(
    temperature: DataFrame,
    quantiles: Sequence[float] = (0.05, 0.5, 0.95),
    rank_error: float = 0.01,
) -> DataFrame:
    """Estimate temperature percentiles per station and calendar month, across all years.

    Every estimate is an observed value whose rank is within ``rank_error`` of its quantile.
    """
    keys = ["station", F.month("obs_date").alias("month")]
    readings = filter_valid_readings(temperature, "temp_c")
    return _estimate_percentiles(
        readings, keys, "temp_c", "n_readings", quantiles, "c", rank_error
    )


def estimate_wet_day_percentiles(
    precipitation: DataFrame,
    members: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate percentiles of daily precipitation totals above 0 for each region."""
    wet_days = daily_precipitation(precipitation).filter(F.col("precip_mm") > 0)
    region_days = wet_days.join(members, "station")
    return _estimate_percentiles(
        region_days,
        ["region_name"],
        "precip_mm",
        "n_wet_days",
        quantiles,
        "mm",
        rank_error,
    )

"""Climate anomalies, trends, spells and records.

All window functions run over daily or monthly aggregates, so window size is bounded by the date
range regardless of a station's reporting frequency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.calendar import YearRange
from isotherm.functions.numbers import exact_sum
from isotherm.operators.reports import MEAN_YEARS, WARM_THRESHOLD_C
from isotherm.operators.summaries import (
    daily_precipitation,
    daily_temperature_range,
    station_monthly_mean,
    filter_warm_readings,
)


def compute_station_anomalies(
    temperature: DataFrame, years: YearRange | None = MEAN_YEARS
) -> DataFrame:
    """Compute each station's monthly anomalies relative to its normal for that calendar month.

    The normal is the unweighted mean of the monthly means, so every year has equal weight.
    """
    month_window = Window.partitionBy("station", "month")
    normal = F.avg("avg_temp_c").over(month_window)
    return station_monthly_mean(temperature, years).select(
        "station",
        "year",
        "month",
        "avg_temp_c",
        normal.alias("normal_c"),
        F.count("*").over(month_window).alias("n_years"),
        (F.col("avg_temp_c") - normal).alias("anomaly_c"),
    )


def compute_regional_anomalies(
    temperature: DataFrame,
    region_stations: DataFrame,
    years: YearRange | None = MEAN_YEARS,
) -> DataFrame:
    """Compute each region's monthly mean and anomaly relative to its normal for that month.

    Readings are averaged per station first, so reporting frequency does not affect its weight.
    """
    regional_means = (
        station_monthly_mean(temperature, years)
        .join(region_stations, "station")
        .groupBy("region_name", "year", "month")
        .agg(F.count("*").alias("n_stations"), F.avg("avg_temp_c").alias("avg_temp_c"))
    )
    normal = F.avg("avg_temp_c").over(Window.partitionBy("region_name", "month"))
    return regional_means.withColumn("anomaly_c", F.col("avg_temp_c") - normal)


def compute_warming_trends(temperature: DataFrame) -> DataFrame:
    """Compute each station's least-squares trend per decade, controlling for calendar month.

    The trend is null unless the station has data for the same month in at least two years.
    """
    month_window = Window.partitionBy("station", "month")

    def subtract_mean(column: str) -> Column:
        return F.col(column) - F.avg(column).over(month_window)

    # Partition by station so that the window and the final aggregation share one shuffle.
    monthly_means = station_monthly_mean(temperature).repartition("station")
    deviations = monthly_means.withColumns(
        {"x": subtract_mean("year"), "y": subtract_mean("avg_temp_c")}
    )
    x, y = F.col("x"), F.col("y")
    return deviations.groupBy("station").agg(
        F.count("*").alias("n_months"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.try_divide(10 * F.sum(x * y), F.sum(x * x)).alias("trend_c_per_decade"),
    )


def find_consecutive_date_runs(
    station_days: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return ``station, start_date, end_date, n_days`` and ``agg_exprs`` per consecutive-date run.

    ``station_days`` must have at most one row per ``station`` and ``obs_date``.
    """
    # Gaps and islands: date minus row number is constant within a run, so it serves as the run id.
    row_number = F.row_number().over(Window.partitionBy("station").orderBy("obs_date"))
    return (
        station_days.withColumn("run", F.unix_date("obs_date") - row_number)
        .groupBy("station", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            *agg_exprs,
        )
        .drop("run")
    )


def find_warm_spells(
    temperature: DataFrame, threshold: float = WARM_THRESHOLD_C
) -> DataFrame:
    """Find each station's maximal runs of consecutive days with a reading above ``threshold``."""
    warm_days = daily_temperature_range(filter_warm_readings(temperature, threshold))
    return find_consecutive_date_runs(
        warm_days, F.max("max_temp_c").alias("peak_temp_c")
    )


def find_wettest_periods(precipitation: DataFrame, window_days: int = 5) -> DataFrame:
    """Find the wettest period of ``window_days`` calendar days per station and year.

    Periods end on a reported date and may start in the previous year. Ties go to the earliest.
    """
    date_window = Window.partitionBy("station").orderBy(F.unix_date("obs_date"))
    rolling_window = date_window.rangeBetween(1 - window_days, 0)
    rolling_totals = daily_precipitation(precipitation).select(
        "station",
        F.year("obs_date").alias("year"),
        F.col("obs_date").alias("end_date"),
        exact_sum("precip_mm", lambda col: F.sum(col).over(rolling_window)).alias(
            "precip_mm"
        ),
        F.count("*").over(rolling_window).cast("int").alias("n_days"),
    )
    sort_key = F.struct(-F.col("precip_mm"), "end_date", "precip_mm", "n_days")
    wettest = rolling_totals.groupBy("station", "year").agg(
        F.min(sort_key).alias("best")
    )
    return wettest.select(
        "station", "year", "best.end_date", "best.precip_mm", "best.n_days"
    )


def find_record_breaking_days(temperature: DataFrame) -> DataFrame:
    """Find dates on which a station broke its record high or low for the calendar month."""
    preceding_window = (
        Window.partitionBy("station", F.month("obs_date"))
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_extremes = daily_temperature_range(temperature).withColumns(
        {
            "previous_max": F.max("max_temp_c").over(preceding_window),
            "previous_min": F.min("min_temp_c").over(preceding_window),
        }
    )

    def build_candidate(kind: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_temp_c").alias("temp_c"),
            F.col(f"previous_{kind}").alias("previous_c"),
        )

    candidates = daily_extremes.select(
        "station",
        "obs_date",
        F.inline(F.array(build_candidate("max"), build_candidate("min"))),
    )
    current = F.col("temp_c")
    previous = F.col("previous_c")
    is_new_record = F.when(F.col("kind") == "max", current > previous).otherwise(
        current < previous
    )
    return candidates.filter(is_new_record)

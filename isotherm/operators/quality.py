"""Data quality checks and imputation to run before relying on a station's means and extremes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.calendar import (
    HOURS_PER_DAY,
    is_late,
    season_phase,
    year_and_month,
)
from isotherm.functions.kernels import (
    Bandwidths,
    hour_weight,
    season_weight,
    weighted_mean,
)
from isotherm.functions.numbers import is_finite
from isotherm.operators.joins import skew_safe_join, spread
from isotherm.operators.readings import (
    HOUR_KEY,
    filter_hourly_readings,
    filter_valid_readings,
)
from isotherm.operators.summaries import daily_temperature_range, value_frequency
from isotherm.session import checkpoint, materialize

CLEAN = "clean"

_STATION_MONTH_KEY = ["station", "year", "month"]
# Number of dates that fit in a 64-bit bitmap.
_SPAN_DAYS = 64


def _compute_coverage(readings: DataFrame, value_col: str) -> DataFrame:
    """Compute coverage statistics per station.

    Rows are pre-aggregated per hour, then per 64-day span, so the window only processes spans.
    """
    hourly_counts = (
        readings.dropna(subset=["station", "obs_date"])
        .groupBy(*HOUR_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_finite(value_col).eqNullSafe(True)).alias("n_missing"),
            F.count_if(is_late()).alias("n_late"),
        )
    )
    epoch_day = F.unix_date("obs_date")
    counts = [F.sum(name).alias(name) for name in ("n_rows", "n_missing", "n_late")]
    spans = hourly_counts.groupBy("station", F.floor(epoch_day / _SPAN_DAYS)).agg(
        *counts,
        F.count_if(F.col("obs_hour").isNotNull() & (F.col("n_rows") > 1)).alias(
            "n_shared_hours"
        ),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.expr(f"bit_or(shiftleft(1L, pmod(unix_date(obs_date), {_SPAN_DAYS})))").alias(
            "reported"
        ),
    )
    # ``reported`` is a bitmap of dates, so the outages within a span are its inner runs of zeros.
    outages = F.split(F.btrim(F.bin("reported"), F.lit("0")), "1")
    previous_end = F.lag("last_date").over(
        Window.partitionBy("station").orderBy("first_date")
    )
    gap = F.greatest(
        F.length(F.array_max(outages)), F.datediff("first_date", previous_end) - 1
    )
    return (
        spans.withColumn("gap", gap)
        .groupBy("station")
        .agg(
            *counts,
            F.sum("n_shared_hours").alias("n_shared_hours"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum(F.bit_count("reported")).alias("n_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def compute_station_coverage(
    temperature: DataFrame, precipitation: DataFrame
) -> DataFrame:
    """Report date range, gaps, duplicate hours, missing and late rows per station and measure."""

    def compute_measure_coverage(
        measure: str, readings: DataFrame, value_col: str
    ) -> DataFrame:
        return _compute_coverage(readings, value_col).select(
            F.lit(measure).alias("measure"), "*"
        )

    return compute_measure_coverage("temperature", temperature, "temp_c").unionByName(
        compute_measure_coverage("precipitation", precipitation, "precip_mm")
    )


def compute_monthly_medians(temperature: DataFrame) -> DataFrame:
    """Compute the exact ``median_c``, ``min_temp_c`` and ``max_temp_c`` of each station-month.

    The median is derived from the month's frequency table, which the thermometer's resolution
    keeps small regardless of the number of readings.
    """
    month_window = Window.partitionBy(*_STATION_MONTH_KEY).orderBy("temp_c")
    cumulative_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_offset = 2 * F.sum("n_readings").over(cumulative_window) - F.sum(
        "n_readings"
    ).over(full_window)
    lower_median = F.min(F.when(F.col("past_middle") >= 0, F.col("temp_c")))
    upper_median = F.min(F.when(F.col("past_middle") > 0, F.col("temp_c")))
    return (
        value_frequency(temperature)
        .withColumn("past_middle", midpoint_offset)
        .groupBy(*_STATION_MONTH_KEY)
        .agg(
            ((lower_median + upper_median) / 2).alias("median_c"),
            F.min("temp_c").alias("min_temp_c"),
            F.max("temp_c").alias("max_temp_c"),
        )
    )


def _is_outlier(value_col: str, tolerance_c: float) -> Column:
    deviation = F.abs(F.col(value_col) - F.col("median_c"))
    # Rounding is slow, so the first condition short-circuits it for rows well within tolerance.
    return (deviation > tolerance_c - 1) & (F.round(deviation, 6) > tolerance_c)


def _get_suspect_month_medians(temperature: DataFrame, tolerance_c: float) -> DataFrame:
    has_outlier = _is_outlier("min_temp_c", tolerance_c) | _is_outlier(
        "max_temp_c", tolerance_c
    )
    months = compute_monthly_medians(temperature).filter(has_outlier)
    return checkpoint(months.select(*_STATION_MONTH_KEY, "median_c"))


def suspect_readings(temperature: DataFrame, tolerance_c: float = 15.0) -> DataFrame:
    """Return readings more than ``tolerance_c`` from the exact median of their station-month."""
    medians = _get_suspect_month_medians(temperature, tolerance_c)
    readings = filter_valid_readings(temperature, "temp_c").select(
        *HOUR_KEY, "temp_c", *year_and_month()
    )
    joined = skew_safe_join(readings, medians, _STATION_MONTH_KEY)
    return joined.filter(_is_outlier("temp_c", tolerance_c)).select(
        *HOUR_KEY, "temp_c", "median_c"
    )


def detect_sensor_ceilings(temperature: DataFrame, min_days: int = 5) -> DataFrame:
    """Find stations that reached exactly their all-time maximum on at least ``min_days`` dates.

    A true record high rarely repeats, so such a sensor probably saturates at ``ceiling_c``. Its
    station then appears cooler than it is, and may wrongly fall within a temperature band.
    """
    ceiling = F.max("max_temp_c").over(Window.partitionBy("station"))
    return (
        daily_temperature_range(temperature)
        .withColumn("ceiling_c", ceiling)
        .filter(F.col("max_temp_c") == F.col("ceiling_c"))
        .groupBy("station", "ceiling_c")
        .agg(
            F.count("*").alias("n_days"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def with_quality_status(
    temperature: DataFrame, tolerance_c: float = 15.0, min_days: int = 5
) -> DataFrame:
    """Label every archived row with a quality ``status``.

    Checks run in order, each on the rows that passed the previous ones: 'incomplete' if the row
    lacks a station, date, hour or finite value; 'superseded' if it is not the latest row of its
    station-hour; 'spike' as in :func:`suspect_readings`; 'ceiling' as in
    :func:`detect_sensor_ceilings`; and otherwise 'clean'.
    """
    columns = [*HOUR_KEY, "temp_c", "received_at"]
    is_incomplete = F.greatest(*map(F.isnull, HOUR_KEY)) | ~is_finite(
        "temp_c"
    ).eqNullSafe(True)
    dedup_window = Window.partitionBy(*HOUR_KEY).orderBy(
        F.desc("received_at"), F.desc("temp_c")
    )
    is_current = (F.row_number().over(dedup_window) == 1).alias("current")
    ranked = materialize(
        filter_hourly_readings(temperature).select(*columns, is_current),
        "ranked-readings",
    )

    medians = _get_suspect_month_medians(ranked.filter("current"), tolerance_c)
    quality_flag = F.when(~F.col("current"), "superseded").when(
        _is_outlier("temp_c", tolerance_c), "spike"
    )
    with_month = ranked.select("*", *year_and_month())
    flagged = skew_safe_join(with_month, medians, _STATION_MONTH_KEY, "left")
    flagged = flagged.select(*columns, quality_flag.alias("fault"))

    ceilings = detect_sensor_ceilings(flagged.filter(F.col("fault").isNull()), min_days)
    ceilings = checkpoint(ceilings.select("station", "ceiling_c"))
    fallback_status = F.when(
        F.col("temp_c") == F.col("ceiling_c"), "ceiling"
    ).otherwise(CLEAN)
    complete_rows = skew_safe_join(flagged, ceilings, ["station"], "left").select(
        *columns, F.coalesce("fault", fallback_status).alias("status")
    )
    return complete_rows.union(
        temperature.filter(is_incomplete).select(*columns, F.lit("incomplete"))
    )


def compute_sampling_bias(temperature: DataFrame) -> DataFrame:
    """Compute the bias in each monthly mean caused by uneven numbers of readings per day.

    ``avg_temp_c`` is the mean over readings, as in the reports, and ``daily_avg_temp_c`` the mean
    of the daily means. ``bias_c`` is the first minus the second.
    """
    daily_totals = (
        filter_valid_readings(temperature, "temp_c")
        .groupBy("station", "obs_date")
        .agg(F.count("*").alias("n"), F.sum("temp_c").alias("total"))
    )
    mean_over_readings = F.sum("total") / F.sum("n")
    mean_over_days = F.avg(F.col("total") / F.col("n"))
    return daily_totals.groupBy("station", *year_and_month()).agg(
        F.count("*").alias("n_days"),
        mean_over_readings.alias("avg_temp_c"),
        mean_over_days.alias("daily_avg_temp_c"),
        (mean_over_readings - mean_over_days).alias("bias_c"),
    )


def fill_missing_temperatures(
    temperature: DataFrame, bandwidths: Bandwidths = Bandwidths()
) -> DataFrame:
    """Impute each station-hour that has rows but no finite value from the station's other readings.

    Both earlier and later readings contribute, kernel-weighted by their distance in season and
    hour. To avoid joining raw readings to gaps, they are pre-aggregated by day of year and hour of
    day, then smoothed across hours for the hours that have gaps, so each gap joins at most 365 rows.
    """
    hour_of_day = F.pmod("obs_hour", F.lit(HOURS_PER_DAY))
    gaps = checkpoint(
        temperature.dropna(subset=HOUR_KEY)
        .groupBy(*HOUR_KEY)
        .agg(F.count_if(is_finite("temp_c")).alias("n_values"))
        .filter(F.col("n_values") == 0)
        .select(*HOUR_KEY, hour_of_day.alias("gap_hour"))
    )
    binned_totals = (
        filter_hourly_readings(temperature)
        .groupBy(
            "station",
            season_phase("obs_date").alias("phase"),
            hour_of_day.alias("hour"),
        )
        .agg(F.count("*").alias("n"), F.sum("temp_c").alias("total"))
        .transform(spread, "station")
    )
    hour_kernel = hour_weight(F.col("gap_hour") - F.col("hour"), bandwidths.hours)
    smoothed = (
        binned_totals.join(gaps.select("station", "gap_hour").distinct(), "station")
        .groupBy("station", "gap_hour", "phase")
        .agg(
            F.sum(hour_kernel * F.col("n")).alias("n"),
            F.sum(hour_kernel * F.col("total")).alias("total"),
        )
    )
    season_kernel = season_weight(
        F.unix_date("obs_date") - F.col("phase"), bandwidths.days
    )
    return (
        gaps.join(smoothed, ["station", "gap_hour"], "left")
        .groupBy(*HOUR_KEY)
        .agg(
            F.sum(season_kernel * F.col("n")).alias("weight"),
            F.sum(season_kernel * F.col("total")).alias("weighted"),
        )
        .select(*HOUR_KEY, weighted_mean("weighted", "weight").alias("filled_temp_c"))
    )

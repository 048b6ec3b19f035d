"""Streaming climate reports, updated incrementally as readings arrive in any order.

Each function takes streams of readings and a job folder, and starts or resumes the job. Results are
read with :mod:`isotherm.streaming.results` and do not depend on batching or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.calendar import is_late, year_and_month
from isotherm.functions.numbers import Band, exact_sum
from isotherm.operators import reports
from isotherm.operators.joins import prefilter_if_broadcastable
from isotherm.operators.readings import (
    HOUR_KEY,
    get_latest_readings,
    filter_hourly_readings,
    filter_valid_readings,
)
from isotherm.operators.summaries import filter_warm_readings
from isotherm.session import checkpoint
from isotherm.streaming.live_table import (
    IncrementalAggregation,
    start_incremental_aggregation,
)

HEAVY_DAY_MM = 100.0
MIN_OUTAGE_DAYS = 3

_STATION_MONTH = ["year", "month", "station"]
_RECENCY_COLUMNS = ["obs_date", "obs_hour", "received_at", "temp_c"]


def _aggregate_yearly_extremes(rows: DataFrame) -> DataFrame:
    extremes = F.max("high").alias("high"), F.min("low").alias("low")
    return rows.groupBy("year", "station").agg(*extremes)


_EXTREMES = IncrementalAggregation(
    "yearly extremes", _aggregate_yearly_extremes, reports.extremes_per_year
)


def yearly_extremes(
    temperature: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track the highest and lowest temperature per year."""
    temp_col = F.col("temp_c")
    candidates = filter_valid_readings(temperature, "temp_c").select(
        F.year("obs_date").alias("year"),
        "station",
        temp_col.alias("high"),
        temp_col.alias("low"),
    )
    return start_incremental_aggregation(candidates, folder, _EXTREMES, interval)


def _sum_monthly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_STATION_MONTH).agg(F.sum("n_readings").alias("n_readings"))


_WARM_COUNTS = IncrementalAggregation(
    "warm counts",
    _sum_monthly_counts,
    lambda rows, **_: reports.aggregate_monthly_counts(rows),
)


def monthly_warm_counts(
    temperature: DataFrame,
    folder: str,
    threshold: float = reports.WARM_THRESHOLD_C,
    interval: str | None = None,
) -> StreamingQuery:
    """Track the number of warm readings and their exact distinct station count per month."""
    warm_readings = filter_warm_readings(temperature, threshold).select(
        *year_and_month(), "station", F.lit(1).alias("n_readings")
    )
    return start_incremental_aggregation(
        warm_readings, folder, _WARM_COUNTS, interval, threshold=threshold
    )


def _get_latest_hourly_values(readings: DataFrame) -> DataFrame:
    # Duplicate hours are rare, so map-side aggregation would only spill and widen the rows.
    # Partitioning by station and month also avoids a second shuffle for the monthly means.
    by_month = readings.repartition(F.year("obs_date"), F.month("obs_date"), "station")
    return get_latest_readings(by_month, *year_and_month()).drop("year", "month")


def _compute_monthly_means(hours: DataFrame) -> DataFrame:
    return hours.groupBy(*year_and_month(), "station").agg(
        F.count("*").alias("n_hours"), F.avg("temp_c").alias("avg_temp_c")
    )


_MONTHLY_MEANS = IncrementalAggregation(
    "monthly means", _get_latest_hourly_values, _compute_monthly_means
)


def station_monthly_mean(
    temperature: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track monthly means per station, using each hour's last received value (highest on ties)."""
    readings = filter_hourly_readings(temperature).select(
        *HOUR_KEY, "received_at", "temp_c"
    )
    return start_incremental_aggregation(readings, folder, _MONTHLY_MEANS, interval)


def _aggregate_station_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("station", "obs_date").agg(
        F.max("max_temp_c").alias("max_temp_c"),
        exact_sum("precip_mm").alias("precip_mm"),
    )


def _filter_stations_in_bands(
    days: DataFrame, temp_band: Band, precip_band: Band
) -> DataFrame:
    stations = days.groupBy("station").agg(
        F.max("max_temp_c").alias("max_temp_c"),
        F.max("precip_mm").alias("max_daily_precip_mm"),
    )
    return stations.filter(reports.in_temp_and_precip_bands(temp_band, precip_band))


_WARM_WET = IncrementalAggregation(
    "warm and wet stations", _aggregate_station_days, _filter_stations_in_bands
)


def warm_wet_stations(
    temperature: DataFrame,
    precipitation: DataFrame,
    folder: str,
    temp_band: Band = reports.TEMPERATURE_BAND_C,
    precip_band: Band = reports.PRECIPITATION_BAND_MM,
    interval: str | None = None,
) -> StreamingQuery:
    """Track stations whose current temperature and daily precipitation maxima are in the bands.

    A negative amount can lower a day's total, so all daily totals are kept in state.
    """
    # The maximum temperature never decreases, so its state is one row per station, with no date.
    max_temps = filter_valid_readings(temperature, "temp_c").select(
        "station", F.col("temp_c").alias("max_temp_c")
    )
    amounts = filter_valid_readings(precipitation, "precip_mm").select(
        "station", "obs_date", "precip_mm"
    )
    combined = max_temps.unionByName(amounts, allowMissingColumns=True)
    bands = {"temp_band": temp_band, "precip_band": precip_band}
    return start_incremental_aggregation(combined, folder, _WARM_WET, interval, **bands)


def _sum_daily_precipitation(rows: DataFrame) -> DataFrame:
    return rows.groupBy("station", "obs_date").agg(
        exact_sum("precip_mm").alias("precip_mm"),
        exact_sum("late_mm").alias("late_mm"),
        F.sum("n_late").alias("n_late"),
    )


def _flag_heavy_days(days: DataFrame, heavy_mm: float) -> DataFrame:
    return days.withColumn("heavy", F.col("precip_mm") >= heavy_mm)


_DAILY_TOTALS = IncrementalAggregation(
    "daily precipitation", _sum_daily_precipitation, _flag_heavy_days
)


def daily_precipitation(
    precipitation: DataFrame,
    folder: str,
    heavy_mm: float = HEAVY_DAY_MM,
    interval: str | None = None,
) -> StreamingQuery:
    """Track total and late-arriving precipitation per station and day, and flag ``heavy`` days."""
    amounts = filter_valid_readings(precipitation, "precip_mm").select(
        "station",
        "obs_date",
        "precip_mm",
        F.when(is_late(), F.col("precip_mm")).otherwise(0.0).alias("late_mm"),
        F.when(is_late(), 1).otherwise(0).alias("n_late"),
    )
    return start_incremental_aggregation(
        amounts, folder, _DAILY_TOTALS, interval, heavy_mm=heavy_mm
    )


def _sum_monthly_precipitation(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_STATION_MONTH).agg(exact_sum("precip_mm").alias("precip_mm"))


_REGIONAL_MEANS = IncrementalAggregation(
    "regional precipitation", _sum_monthly_precipitation, reports.mean_per_region
)


def regional_precipitation(
    precipitation: DataFrame,
    members: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track the mean monthly total per region, using a static ``station, region_name`` mapping."""
    amounts = filter_valid_readings(precipitation, "precip_mm").select(
        *year_and_month(), "station", "precip_mm"
    )
    return start_incremental_aggregation(
        amounts, folder, _REGIONAL_MEANS, interval, members=members
    )


def _get_latest_readings(rows: DataFrame) -> DataFrame:
    stations = rows.groupBy("station").agg(
        F.max(F.struct(*_RECENCY_COLUMNS)).alias("newest")
    )
    return stations.select("station", "newest.*")


def _get_latest_in_batch(batch: DataFrame, **_) -> DataFrame:
    # Taking the max of a struct requires a sort, so prefilter to each station's latest date.
    latest_dates = checkpoint(
        batch.groupBy("station").agg(F.max("obs_date").alias("obs_date"))
    )
    return _get_latest_readings(
        prefilter_if_broadcastable(batch, latest_dates, ["station", "obs_date"])
    )


def _join_positions(stations: DataFrame, positions: DataFrame) -> DataFrame:
    return stations.join(positions, "station", "left")


_LATEST_READINGS = IncrementalAggregation(
    "latest readings", _get_latest_readings, _join_positions, _get_latest_in_batch
)


def latest_readings(
    temperature: DataFrame,
    positions: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track the latest reading per station. Older readings that arrive late never replace it."""
    readings = filter_hourly_readings(temperature).select("station", *_RECENCY_COLUMNS)
    return start_incremental_aggregation(
        readings, folder, _LATEST_READINGS, interval, positions=positions
    )


def _find_outages(days: DataFrame, min_days: int) -> DataFrame:
    # Safe to broadcast: there is one row for each of the two measures.
    latest_dates = F.broadcast(
        days.groupBy("measure").agg(F.max("obs_date").alias("today"))
    )
    next_obs_date = F.lead("obs_date").over(
        Window.partitionBy("measure", "station").orderBy("obs_date")
    )
    gaps = days.join(latest_dates, "measure").select(
        "measure",
        "station",
        F.date_add("obs_date", 1).alias("start_date"),
        F.datediff(F.coalesce(F.date_sub(next_obs_date, 1), "today"), "obs_date").alias(
            "n_days"
        ),
        next_obs_date.alias("resumed_date"),
    )
    return gaps.filter(F.col("n_days") >= min_days)


_OUTAGES = IncrementalAggregation(
    "station outages", lambda days: days.distinct(), _find_outages
)


def station_outages(
    temperature: DataFrame,
    precipitation: DataFrame,
    folder: str,
    min_days: int = MIN_OUTAGE_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Track reporting gaps of at least ``min_days`` days after a station's first reading.

    Each measure is evaluated up to its own latest date; an outage still open on that date has a
    null ``resumed_date``. A late reading shortens, splits or removes the outage that it falls in.
    """

    def select_reporting_days(
        measure: str, readings: DataFrame, value_column: str
    ) -> DataFrame:
        label = F.lit(measure).alias("measure")
        return filter_valid_readings(readings, value_column).select(
            label, "station", "obs_date"
        )

    reporting_days = select_reporting_days("temperature", temperature, "temp_c").union(
        select_reporting_days("precipitation", precipitation, "precip_mm")
    )
    return start_incremental_aggregation(
        reporting_days, folder, _OUTAGES, interval, min_days=min_days
    )


FOLDS = (
    _EXTREMES,
    _WARM_COUNTS,
    _MONTHLY_MEANS,
    _WARM_WET,
    _DAILY_TOTALS,
    _REGIONAL_MEANS,
    _LATEST_READINGS,
    _OUTAGES,
)

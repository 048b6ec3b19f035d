"""DuckDB SQL reference queries for cross-checking the final results of the streaming jobs."""

from isotherm.plans.inputs_sql import (
    VALIDATED_TEMPERATURE_LINES,
    LATEST_READINGS,
    EXACT_TOTAL,
    IS_LATE,
    MONTH,
    POSITIONS,
    PRECIPITATION,
    TEMPERATURE,
    YEAR,
)
from isotherm.plans.kernels_sql import (
    BOTH_KERNELS,
    STANDARD_TARGETS,
    weighted_readings_sql,
)
from isotherm.plans.reports_sql import (
    ALL_YEARS,
    all_regions_means_sql,
    warm_counts_sql,
    warm_wet_stations_sql,
    yearly_extremes,
)

STREAM_LOAD_TEMPERATURE = f"""
    SELECT file_name, count(*) FILTER (reason IS NULL) AS n_loaded, count(reason) AS n_quarantined,
           min(obs_date) FILTER (reason IS NULL) AS first_date,
           max(obs_date) FILTER (reason IS NULL) AS last_date,
           max(temp_c) FILTER (reason IS NULL) AS max_temp_c
    FROM {VALIDATED_TEMPERATURE_LINES} GROUP BY file_name"""

STREAM_YEARLY_EXTREMES = yearly_extremes(TEMPERATURE, ALL_YEARS, keep_ties=False)
STREAM_MONTHLY_COUNTS_ABOVE = warm_counts_sql(TEMPERATURE, ALL_YEARS, ">")
STREAM_WARM_WET_STATIONS = warm_wet_stations_sql(TEMPERATURE, PRECIPITATION, "<=")
STREAM_REGIONAL_PRECIPITATION = all_regions_means_sql(ALL_YEARS)

STREAM_STATION_MONTHLY_MEAN = f"""
    SELECT {YEAR} AS year, {MONTH} AS month, station, count(*) AS n_hours, avg(temp_c) AS avg_temp_c
    FROM {LATEST_READINGS} GROUP BY ALL"""

STREAM_DAILY_PRECIPITATION = f"""
    SELECT station, obs_date, CAST({EXACT_TOTAL} AS DOUBLE) AS precip_mm,
           CAST(coalesce({EXACT_TOTAL} FILTER ({IS_LATE}), 0) AS DOUBLE) AS late_mm,
           count(*) FILTER ({IS_LATE}) AS n_late, {EXACT_TOTAL} >= 100 AS heavy
    FROM {PRECIPITATION} GROUP BY station, obs_date"""

STREAM_LATEST_READINGS = f"""
    SELECT station, obs_date, obs_hour, temp_c, lat, lon
    FROM {LATEST_READINGS} LEFT JOIN {POSITIONS} USING (station)
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY obs_date DESC, obs_hour DESC) = 1"""

STREAM_KERNEL_FORECAST = f"""
    SELECT target_hour, count(*) AS n_readings, {BOTH_KERNELS}
    FROM {weighted_readings_sql(STANDARD_TARGETS)} GROUP BY target_hour"""

STREAM_STATION_OUTAGES = f"""
    WITH days AS (
        SELECT 'temperature' AS measure, station, obs_date FROM {TEMPERATURE}
        UNION SELECT 'precipitation', station, obs_date FROM {PRECIPITATION}
    ), gaps AS (
        SELECT *, max(obs_date) OVER (PARTITION BY measure) AS today,
               lead(obs_date) OVER (PARTITION BY measure, station ORDER BY obs_date) AS resumed_date
        FROM days)
    SELECT measure, station, obs_date + 1 AS start_date,
           CAST(coalesce(resumed_date, today + 1) - start_date AS INT) AS n_days, resumed_date
    FROM gaps WHERE n_days >= 3"""

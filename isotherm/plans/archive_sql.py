"""DuckDB SQL reference queries for cross-checking the archive summaries and quality checks."""

from isotherm.plans.inputs_sql import (
    EXACT_TOTAL,
    IS_LATE,
    MEMBERS,
    MONTH,
    POSITIONS,
    PRECIPITATION,
    TEMPERATURE,
    YEAR,
    cyclic_distance_sql,
    weight,
    weighted_temperature_sql,
)
from isotherm.plans.reports_sql import REPORT_YEARS

SQL_OVER_VIEWS = """
    SELECT station,
           (SELECT count(*) FROM temperature WHERE station = ids.station) AS n_temperature,
           (SELECT count(*) FROM precipitation WHERE station = ids.station) AS n_precipitation,
           (SELECT count(*) FROM stations WHERE station = ids.station) AS n_register,
           (SELECT count(DISTINCT region_name) FROM region_stations
            WHERE station = ids.station) AS n_regions
    FROM (SELECT station FROM temperature UNION SELECT station FROM precipitation
          UNION SELECT station FROM stations UNION SELECT station FROM region_stations) ids
    WHERE station IS NOT NULL"""

AGG_VALUE_FREQUENCY = f"""
    SELECT {YEAR} AS year, {MONTH} AS month, station, temp_c, count(*) AS n_readings
    FROM {TEMPERATURE} WHERE {REPORT_YEARS} AND temp_c > 10 GROUP BY ALL"""

AGG_PERIOD_TOTALS = " UNION ALL ".join(f"""SELECT station, '{period}' AS period,
               CAST(date_trunc('{period}', obs_date) AS DATE) AS period_start,
               count(*) AS n_readings, CAST({EXACT_TOTAL} AS DOUBLE) AS precip_mm
        FROM {PRECIPITATION} GROUP BY ALL""" for period in ("day", "month"))

JOIN_STATION_SUMMARIES = f"""
    SELECT * FROM (
        SELECT station,
               min(temp_c) AS min_temp_c, first(obs_date ORDER BY temp_c, obs_date) AS min_date,
               max(temp_c) AS max_temp_c, first(obs_date ORDER BY temp_c DESC, obs_date) AS max_date
        FROM {TEMPERATURE} GROUP BY station)
    JOIN (
        SELECT station, CAST(max(total) AS DOUBLE) AS max_daily_precip_mm,
               first(obs_date ORDER BY total DESC, obs_date) AS wettest_date
        FROM (SELECT station, obs_date, {EXACT_TOTAL} AS total FROM {PRECIPITATION} GROUP BY ALL)
        GROUP BY station) USING (station)"""

DAILY_STATION_WEATHER = f"""
    SELECT station, obs_date, coalesce(t.n, 0) AS n_temperature, min_temp_c, max_temp_c,
           avg_temp_c, coalesce(p.n, 0) AS n_precipitation, precip_mm
    FROM (SELECT station, obs_date, count(*) AS n, min(temp_c) AS min_temp_c,
                 max(temp_c) AS max_temp_c, avg(temp_c) AS avg_temp_c
          FROM {TEMPERATURE} GROUP BY ALL) t
    FULL JOIN (SELECT station, obs_date, count(*) AS n, CAST({EXACT_TOTAL} AS DOUBLE) AS precip_mm
               FROM {PRECIPITATION} GROUP BY ALL) p USING (station, obs_date)"""

JOIN_STATION_COORDINATES = f"""
    SELECT station, obs_date, obs_hour, temp_c, lat, lon, {YEAR} AS year, {MONTH} AS month,
           CAST(day(obs_date) AS INT) AS day, strftime(obs_date, '%Y-%m') AS year_month
    FROM temperature JOIN {POSITIONS} USING (station)"""

SORT_DESCENDING = f"""
    SELECT row_number() OVER (
               ORDER BY temp_c DESC, station, obs_date, obs_hour NULLS LAST) AS position,
           station, obs_date, obs_hour, temp_c
    FROM {TEMPERATURE}"""

STATION_COVERAGE = f"""
    WITH audited AS (
        SELECT *, count(*) OVER (PARTITION BY measure, station, obs_date, obs_hour) AS n_in_hour,
               obs_date - lag(obs_date) OVER (
                   PARTITION BY measure, station ORDER BY obs_date) - 1 AS gap
        FROM (SELECT 'temperature' AS measure, station, obs_date, obs_hour, received_at,
                     temp_c AS value FROM temperature
              UNION ALL
              SELECT 'precipitation', station, obs_date, obs_hour, received_at, precip_mm
              FROM precipitation)
        WHERE station IS NOT NULL AND obs_date IS NOT NULL)
    SELECT measure, station, count(*) AS n_rows,
           count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS n_missing,
           count(*) FILTER ({IS_LATE}) AS n_late,
           count(DISTINCT (obs_date, obs_hour))
               FILTER (obs_hour IS NOT NULL AND n_in_hour > 1) AS n_shared_hours,
           min(obs_date) AS first_date, max(obs_date) AS last_date,
           count(DISTINCT obs_date) AS n_days,
           CAST(greatest(coalesce(max(gap), 0), 0) AS INT) AS longest_gap_days
    FROM audited GROUP BY measure, station"""

SUSPECT_READINGS = f"""
    SELECT station, obs_date, obs_hour, temp_c,
           median(temp_c) OVER (PARTITION BY station, year(obs_date), month(obs_date)) AS median_c
    FROM {TEMPERATURE} QUALIFY round(abs(temp_c - median_c), 6) > 15"""

SENSOR_CEILINGS = f"""
    SELECT station, temp_c AS ceiling_c, count(DISTINCT obs_date) AS n_days,
           min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM (FROM {TEMPERATURE} QUALIFY temp_c = max(temp_c) OVER (PARTITION BY station))
    GROUP BY station, temp_c HAVING n_days >= 5"""

MONTHLY_SAMPLING_BIAS = f"""
    SELECT *, avg_temp_c - daily_avg_temp_c AS bias_c FROM (
        SELECT station, {YEAR} AS year, {MONTH} AS month, count(DISTINCT obs_date) AS n_days,
               avg(temp_c) AS avg_temp_c, sum(temp_c / n) / sum(1 / n) AS daily_avg_temp_c
        FROM (SELECT *, count(*) OVER (PARTITION BY station, obs_date) AS n FROM {TEMPERATURE})
        GROUP BY ALL)"""

UNLOCATED_STATIONS = f"""
    SELECT station, count(*) AS n_rows,
           CASE WHEN station IN (SELECT station FROM stations) THEN 'bad_position'
                WHEN trim(station, ' ') IN (SELECT station FROM stations) THEN 'padded_id'
                ELSE 'unregistered' END AS cause
    FROM temperature ANTI JOIN {POSITIONS} USING (station)
    WHERE station IS NOT NULL GROUP BY station"""

_GAP_WEIGHT = " * ".join(
    (
        weight(cyclic_distance_sql("g.obs_date - r.obs_date", 365), 10),
        weight(cyclic_distance_sql("g.obs_hour - r.obs_hour", 24), 2),
    )
)

FILL_MISSING_TEMPERATURES = f"""
    SELECT g.station, g.obs_date, g.obs_hour, {weighted_temperature_sql(_GAP_WEIGHT)} AS filled_temp_c
    FROM (SELECT station, obs_date, obs_hour FROM temperature
          WHERE station IS NOT NULL AND obs_date IS NOT NULL AND obs_hour IS NOT NULL
          GROUP BY ALL HAVING count(*) FILTER (isfinite(temp_c)) = 0) g
    LEFT JOIN (SELECT * FROM {TEMPERATURE} WHERE obs_hour IS NOT NULL) r ON r.station = g.station
    GROUP BY g.station, g.obs_date, g.obs_hour"""

SQL_REPORT_JOB = f"""
    SELECT region_name, {YEAR} AS year, count(DISTINCT station) AS n_stations,
           count(DISTINCT (station, obs_date)) AS n_days,
           CAST({EXACT_TOTAL} AS DOUBLE) AS precip_mm,
           CAST(coalesce({EXACT_TOTAL} FILTER (freezing), 0) AS DOUBLE) AS freezing_mm,
           CAST(coalesce({EXACT_TOTAL} FILTER (freezing IS NULL), 0) AS DOUBLE) AS unjudged_mm
    FROM {PRECIPITATION} JOIN {MEMBERS} USING (station)
    LEFT JOIN (SELECT station, obs_date, bool_and(temp_c < 0) AS freezing
               FROM {TEMPERATURE} GROUP BY ALL) USING (station, obs_date)
    GROUP BY ALL"""

CLEAN_TEMPERATURE_JOB = """
    WITH complete AS (
        SELECT *, CASE WHEN station IS NULL OR obs_date IS NULL OR obs_hour IS NULL
                            OR NOT coalesce(isfinite(temp_c), false) THEN 'incomplete' END AS first
        FROM temperature
    ), current AS (
        SELECT *, coalesce(first, CASE WHEN row_number() OVER hours > 1 THEN 'superseded' END)
            AS second
        FROM complete WINDOW hours AS (
            PARTITION BY first, station, obs_date, obs_hour ORDER BY received_at DESC, temp_c DESC)
    ), calm AS (
        SELECT *, coalesce(second, CASE WHEN round(abs(temp_c - median(temp_c) OVER months), 6) > 15
                                        THEN 'spike' END) AS third
        FROM current WINDOW months AS (PARTITION BY second, station, date_trunc('month', obs_date))
    ), tops AS (
        SELECT *, temp_c = max(temp_c) OVER (PARTITION BY third, station) AS at_top FROM calm)
    SELECT station, obs_date, obs_hour, temp_c, received_at,
           coalesce(third, if(at_top AND count(DISTINCT obs_date) OVER equal >= 5,
                              'ceiling', 'clean')) AS status
    FROM tops WINDOW equal AS (PARTITION BY third, station, at_top)"""

"""DuckDB reference queries for cross-checking the tables after a delivery is applied."""

from isotherm.plans.inputs_sql import (
    LATEST_READINGS,
    DELIVERED_POSITIONS,
    DELIVERED_PRECIPITATION,
    DELIVERED_TEMPERATURE,
    MONTH,
    POSITIONS,
    TEMPERATURE,
    YEAR,
    distance_km,
)
from isotherm.plans.reports_sql import MEAN_YEARS

UPSERT_TEMPERATURE = f"""
    SELECT station, obs_date, obs_hour, coalesce(d.temp_c, s.temp_c) AS temp_c,
           CASE WHEN d.temp_c IS NULL THEN 'kept' WHEN s.temp_c IS NULL THEN 'inserted'
                WHEN d.temp_c = s.temp_c THEN 'unchanged' ELSE 'updated' END AS action
    FROM {LATEST_READINGS} s
    FULL JOIN (SELECT station, obs_date, obs_hour, arg_max(temp_c, line_no) AS temp_c
               FROM {DELIVERED_TEMPERATURE} WHERE obs_hour IS NOT NULL GROUP BY ALL) d
    USING (station, obs_date, obs_hour)"""

REPLACE_PRECIPITATION_DAYS = f"""
    WITH delivered AS {DELIVERED_PRECIPITATION}
    SELECT station, obs_date, obs_hour, precip_mm, 'archive' AS origin
    FROM precipitation ANTI JOIN delivered USING (station, obs_date)
    UNION ALL
    SELECT station, obs_date, obs_hour, precip_mm, 'delivery' FROM delivered"""

UPSERT_STATIONS = f"""
    SELECT station, coalesce(d.lat, s.lat) AS lat, coalesce(d.lon, s.lon) AS lon,
           CASE WHEN d.lat IS NULL THEN 'kept' WHEN s.lat IS NULL THEN 'inserted'
                WHEN d.lat = s.lat AND d.lon = s.lon THEN 'unchanged' ELSE 'updated' END AS action,
           CASE WHEN d.lat <> s.lat OR d.lon <> s.lon
                THEN {distance_km("s.lat", "s.lon", "d.lat", "d.lon")} END AS moved_km
    FROM {POSITIONS} s FULL JOIN {DELIVERED_POSITIONS} d USING (station)"""

REFRESH_STATION_MONTHLY_MEAN = f"""
    SELECT {YEAR} AS year, {MONTH} AS month, station, count(*) AS n_readings,
           count(*) FILTER (added) AS n_added, avg(temp_c) AS avg_temp_c
    FROM (SELECT station, obs_date, temp_c, false AS added FROM {TEMPERATURE}
          UNION ALL SELECT station, obs_date, temp_c, true FROM {DELIVERED_TEMPERATURE})
    WHERE {MEAN_YEARS} GROUP BY ALL"""

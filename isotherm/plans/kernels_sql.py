"""DuckDB reference queries for the kernel forecasts, weighting every reading for every target."""

from isotherm.plans.inputs_sql import (
    HISTORY,
    POSITIONS,
    cyclic_distance_sql,
    distance_km,
    weight,
    weighted_temperature_sql,
)

_HOURS = "CAST(unnest(range(4, 25, 2)) AS INT) AS target_hour"
_PLACES = f"(SELECT *, {_HOURS} FROM forecast_places)"
_VALID_POSITION = "abs(target_lat) <= 90 AND abs(target_lon) <= 180"
_KM = distance_km("lat", "lon", "target_lat", "target_lon")
_DATE_AND_HOUR = "obs_date < target_date AND obs_hour < target_hour"
_INSTANT = (
    "obs_date <= target_date AND (obs_date < target_date OR obs_hour < target_hour)"
)
_SUM = "w_distance + w_season + w_hour"
_PRODUCT = "w_distance * w_season * w_hour"

STANDARD_TARGETS = f"""(
    SELECT 59.4113::DOUBLE AS target_lat, 18.0578::DOUBLE AS target_lon,
           DATE '2013-07-04' AS target_date, {_HOURS})"""
BOTH_KERNELS = f"""
    {weighted_temperature_sql(_SUM)} AS kernel_sum_c,
    {weighted_temperature_sql(_PRODUCT)} AS kernel_product_c"""


def weighted_readings_sql(
    targets: str,
    join_condition: str = _DATE_AND_HOUR,
    widths: tuple = (100, 10, 2),
    history: str = HISTORY,
) -> str:
    """Return SQL that joins targets to eligible readings and computes the three kernel weights."""
    bandwidth_km, bandwidth_days, bandwidth_hours = widths
    return f"""(
        SELECT *, {weight(_KM, bandwidth_km)} AS w_distance,
               {weight(cyclic_distance_sql("target_date - obs_date", 365), bandwidth_days)} AS w_season,
               {weight(cyclic_distance_sql("target_hour - obs_hour", 24), bandwidth_hours)} AS w_hour
        FROM {history} JOIN {targets} ON {join_condition})"""


def _flush_to_zero_sql(name: str) -> str:
    return f"CASE WHEN {name} < 1e-300 THEN 0 ELSE {name} END AS {name}"


def _forecast_places_sql(
    forecast_exprs: str, join_condition: str = _DATE_AND_HOUR
) -> str:
    return f"""
        SELECT place_id, target_hour, count(*) AS n_readings, {forecast_exprs}
        FROM {weighted_readings_sql(_PLACES, join_condition)} GROUP BY place_id, target_hour"""


FORECAST_TARGETS = f"""
    SELECT target_lat, target_lon, target_date, target_hour,
           printf('%02d:00:00', target_hour) AS target_time, count(target_id) AS n_requests
    FROM (SELECT *, {_HOURS}
          FROM (SELECT DISTINCT target_lat, target_lon, target_date FROM forecast_requests
                WHERE target_date IS NOT NULL AND {_VALID_POSITION}))
    LEFT JOIN forecast_requests USING (target_lat, target_lon, target_date, target_hour)
    GROUP BY target_lat, target_lon, target_date, target_hour"""

STATION_DISTANCES = f"""
    SELECT place_id, station, distance_km, {_flush_to_zero_sql("w_distance")}
    FROM (SELECT *, {_KM} AS distance_km, {weight(_KM, 100)} AS w_distance
          FROM forecast_places, {POSITIONS})"""

NEAREST_STATIONS = f"""
    SELECT target_id,
           CAST(row_number() OVER (PARTITION BY target_id ORDER BY distance_km, station) AS INT)
               AS nearness,
           station, distance_km
    FROM (SELECT target_id, station, {_KM} AS distance_km
          FROM forecast_requests, {POSITIONS} WHERE {_VALID_POSITION})
    QUALIFY nearness <= 3"""

READING_WEIGHTS = f"""
    SELECT station, obs_date, obs_hour, temp_c,
           {_flush_to_zero_sql("w_distance")}, {_flush_to_zero_sql("w_season")}, {_flush_to_zero_sql("w_hour")}
    FROM {weighted_readings_sql(f"(SELECT * FROM {STANDARD_TARGETS} WHERE target_hour = 24)")}"""

FORECAST_KERNEL_SUM = _forecast_places_sql(
    f"{weighted_temperature_sql(_SUM)} AS predicted_temp_c"
)
FORECAST_KERNEL_PRODUCT = _forecast_places_sql(
    f"{weighted_temperature_sql(_PRODUCT)} AS predicted_temp_c"
)
FORECAST_KERNEL_INSTANT = _forecast_places_sql(BOTH_KERNELS, _INSTANT)
FORECAST_FROST_CHANCE = _forecast_places_sql(
    f"""
    CASE WHEN sum({_PRODUCT}) >= 1e-300
         THEN coalesce(sum({_PRODUCT}) FILTER (temp_c < 0), 0) / sum({_PRODUCT}) END AS chance"""
)

FORECAST_KERNEL_SUPPORT = f"""
    SELECT place_id, target_hour, sum(w) AS total_weight,
           pow(sum(w), 2) / sum(w * w) AS effective_n,
           sqrt(sum(w * pow(temp_c - mean, 2)) / sum(w)) AS spread_c
    FROM (SELECT place_id, target_hour, temp_c, {_PRODUCT} AS w FROM {weighted_readings_sql(_PLACES)})
    JOIN (SELECT place_id, target_hour, predicted_temp_c AS mean
          FROM ({FORECAST_KERNEL_PRODUCT})) USING (place_id, target_hour)
    GROUP BY place_id, target_hour HAVING sum(w) >= 1e-100"""

# The map has 8,613 targets, so pre-aggregate readings by station before cross joining the grid.
FORECAST_KERNEL_MAP = f"""
    WITH by_station AS (
        SELECT lat, lon, target_hour, sum(w_season * w_hour) AS w,
               sum(w_season * w_hour * temp_c) / sum(w_season * w_hour) AS temp_c
        FROM {weighted_readings_sql(STANDARD_TARGETS)} GROUP BY ALL)
    SELECT target_lat, target_lon, target_hour,
           {weighted_temperature_sql(f"w * {weight(_KM, 100)}")} AS predicted_temp_c
    FROM by_station,
         (SELECT unnest(range(110, 139)) / 2 AS target_lat),
         (SELECT unnest(range(22, 49)) / 2 AS target_lon)
    GROUP BY target_lat, target_lon, target_hour"""

_CASES = f"""
    SELECT station AS held_out, lat AS target_lat, lon AS target_lon, obs_date AS target_date,
           obs_hour AS target_hour, avg(temp_c) AS observed_c
    FROM {HISTORY}
    SEMI JOIN (SELECT station, obs_date FROM {HISTORY}
               JOIN forecast_places ON obs_date = target_date
               QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY {_KM}, station) = 1)
    USING (station, obs_date)
    GROUP BY ALL"""
_FROM_OTHER_STATIONS = f"{_DATE_AND_HOUR} AND station <> held_out"

KERNEL_BACKTEST = f"""
    WITH cases AS MATERIALIZED ({_CASES})
    SELECT held_out AS station, target_date AS obs_date, target_hour AS obs_hour, observed_c,
           kernel_sum_c, kernel_product_c
    FROM cases
    LEFT JOIN (SELECT held_out, target_date, target_hour, {BOTH_KERNELS}
               FROM {weighted_readings_sql("cases", _FROM_OTHER_STATIONS)}
               GROUP BY held_out, target_date, target_hour)
    USING (held_out, target_date, target_hour)"""

KERNEL_BANDWIDTH_SEARCH = f"""
    WITH settings AS (
        FROM (VALUES (50), (100), (200)) a(h_km), (VALUES (5), (10), (20)) b(h_days),
             (VALUES (1), (2), (4)) c(h_hours)
    ), trials AS MATERIALIZED (FROM ({_CASES}), settings
    ), errors AS (
        SELECT h_km, h_days, h_hours, {weighted_temperature_sql(_PRODUCT)} - observed_c AS error
        FROM {weighted_readings_sql("trials", _FROM_OTHER_STATIONS, ("h_km", "h_days", "h_hours"))}
        GROUP BY h_km, h_days, h_hours, held_out, target_date, target_hour, observed_c)
    SELECT h_km, h_days, h_hours, count(error) AS n_cases, sqrt(avg(error * error)) AS rmse_c
    FROM settings LEFT JOIN errors USING (h_km, h_days, h_hours) GROUP BY h_km, h_days, h_hours"""

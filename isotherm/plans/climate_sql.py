"""DuckDB reference queries for cross-checking the climate analyses."""

from isotherm.plans.inputs_sql import (
    EXACT_TOTAL,
    MEMBERS,
    POSITIONS,
    PRECIPITATION,
    TEMPERATURE,
    YEAR,
    distance_km,
)
from isotherm.plans.reports_sql import (
    STATION_MONTHLY_MEAN,
    STATION_MONTHLY_MEAN_ALL_YEARS,
)

STATION_MONTHLY_ANOMALIES = f"""
    WITH means AS ({STATION_MONTHLY_MEAN})
    SELECT station, year, month, avg_temp_c, normal_c, n_years, avg_temp_c - normal_c AS anomaly_c
    FROM means
    JOIN (SELECT station, month, avg(avg_temp_c) AS normal_c, count(*) AS n_years
          FROM means GROUP BY ALL) USING (station, month)"""

REGIONAL_TEMPERATURE_ANOMALIES = f"""
    SELECT *, avg_temp_c - avg(avg_temp_c) OVER (PARTITION BY region_name, month) AS anomaly_c
    FROM (SELECT region_name, year, month, count(*) AS n_stations, avg(avg_temp_c) AS avg_temp_c
          FROM ({STATION_MONTHLY_MEAN}) JOIN {MEMBERS} USING (station) GROUP BY ALL)"""

STATION_WARMING_TRENDS = f"""
    SELECT station, count(*) AS n_months, min(year) AS first_year, max(year) AS last_year,
           10 * sum(x * y) / nullif(sum(x * x), 0) AS trend_c_per_decade
    FROM (SELECT *, year - avg(year) OVER same_month AS x,
                 avg_temp_c - avg(avg_temp_c) OVER same_month AS y
          FROM ({STATION_MONTHLY_MEAN_ALL_YEARS})
          WINDOW same_month AS (PARTITION BY station, month))
    GROUP BY station"""

WARM_SPELLS = f"""
    WITH days AS (
        SELECT station, obs_date, max(temp_c) AS peak FROM {TEMPERATURE}
        GROUP BY ALL HAVING peak > 10
    ), starts AS (
        SELECT station, obs_date AS start_date FROM days d
        WHERE NOT EXISTS (FROM days WHERE station = d.station AND obs_date = d.obs_date - 1))
    SELECT d.station, start_date, max(obs_date) AS end_date, CAST(count(*) AS INT) AS n_days,
           max(peak) AS peak_temp_c
    FROM days d ASOF JOIN starts s ON d.station = s.station AND obs_date >= start_date
    GROUP BY d.station, start_date"""

WETTEST_FIVE_DAYS = f"""
    WITH days AS (
        SELECT station, obs_date, {EXACT_TOTAL} AS total FROM {PRECIPITATION} GROUP BY ALL
    ), periods AS (
        SELECT e.station, e.obs_date AS end_date, sum(d.total) AS total, count(*) AS n_days
        FROM (SELECT station, obs_date, obs_date - unnest([0, 1, 2, 3, 4]) AS day FROM days) e
        JOIN days d ON d.station = e.station AND d.obs_date = e.day GROUP BY ALL)
    SELECT station, CAST(year(end_date) AS INT) AS year, end_date,
           CAST(total AS DOUBLE) AS precip_mm, CAST(n_days AS INT) AS n_days
    FROM periods
    QUALIFY row_number() OVER (
        PARTITION BY station, year(end_date) ORDER BY total DESC, end_date) = 1"""

RECORD_BREAKING_DAYS = " UNION ALL ".join(
    f"""SELECT station, obs_date, '{kind}' AS kind, temp_c,
               {kind}(temp_c) OVER (
                   PARTITION BY station, month(obs_date) ORDER BY obs_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_c
        FROM (SELECT station, obs_date, {kind}(temp_c) AS temp_c FROM {TEMPERATURE} GROUP BY ALL)
        QUALIFY temp_c {comparison_op} previous_c"""
    for kind, comparison_op in (("max", ">"), ("min", "<"))
)

STATION_SITES = f"""
    WITH RECURSIVE links AS (
        SELECT a.station AS here, b.station AS there
        FROM {POSITIONS} a JOIN {POSITIONS} b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
        WHERE {distance_km("a.lat", "a.lon", "b.lat", "b.lon")} <= 0.5
    ), reached AS (
        SELECT here AS station, there FROM links
        UNION
        SELECT station, links.there FROM reached JOIN links ON reached.there = links.here)
    SELECT station, min(there) AS site_id, count(*) AS n_stations FROM reached GROUP BY station"""

DRY_SPELLS = f"""
    WITH dry AS (
        SELECT station, obs_date FROM {PRECIPITATION}
        GROUP BY station, obs_date HAVING {EXACT_TOTAL} < 1
    ), starts AS (FROM dry EXCEPT SELECT station, obs_date + 1 FROM dry
    ), ends AS (FROM dry EXCEPT SELECT station, obs_date - 1 FROM dry)
    SELECT starts.station, starts.obs_date AS start_date, ends.obs_date AS end_date,
           CAST(ends.obs_date - starts.obs_date + 1 AS INT) AS n_days
    FROM starts ASOF JOIN ends
    ON starts.station = ends.station AND starts.obs_date <= ends.obs_date"""

STATION_TEMPERATURE_INDICES = f"""
    SELECT station, {YEAR} AS year, count(*) AS n_days,
           count(*) FILTER (low < 0) AS frost_days, count(*) FILTER (high > 25) AS summer_days,
           count(*) FILTER (by_day) AS n_daytimes,
           count(*) FILTER (by_day AND high < 0) AS ice_days,
           count(*) FILTER (by_night) AS n_nights,
           count(*) FILTER (by_night AND low > 20) AS tropical_nights,
           sum(greatest(17 - (low + high) / 2, 0)) AS heating_degree_days
    FROM (SELECT station, obs_date, min(temp_c) AS low, max(temp_c) AS high,
                 bool_or(obs_hour BETWEEN 10 AND 17) AS by_day,
                 bool_or(obs_hour NOT BETWEEN 7 AND 19) AS by_night
          FROM {TEMPERATURE} GROUP BY ALL)
    GROUP BY ALL"""


def _return_level_sql(return_period: int) -> str:
    expected_peaks = f"({return_period} * n_peaks / reported_years)"
    growth_factor = f"if(abs(shape) < 1e-9, ln({expected_peaks}), (pow({expected_peaks}, shape) - 1) / shape)"
    return f"CASE WHEN {expected_peaks} >= 1 THEN 40 + scale * {growth_factor} END AS once_in_{return_period}_years_mm"


PRECIPITATION_RETURN_LEVELS = f"""
    WITH days AS (
        SELECT station, obs_date, nullif(greatest({EXACT_TOTAL} - 40, 0), 0)::DOUBLE AS excess
        FROM {PRECIPITATION} GROUP BY ALL
    ), fits AS (
        SELECT region_name, count(*) / 365.25::DOUBLE AS reported_years, count(excess) AS n_peaks,
               (1 - pow(avg(excess), 2) / nullif(var_pop(excess), 0)) / 2 AS shape,
               avg(excess) * (1 - shape) AS scale
        FROM days JOIN {MEMBERS} USING (station) GROUP BY region_name)
    SELECT region_name, reported_years, n_peaks, {_return_level_sql(10)}, {_return_level_sql(50)}, {_return_level_sql(100)}
    FROM fits"""

_MEANS_IN_CELLS = f"""(
    SELECT *, least(floor(lat / 2) * 2, 88) AS south, floor(lon / 4) * 4 AS west
    FROM ({STATION_MONTHLY_MEAN_ALL_YEARS}) JOIN {POSITIONS} USING (station))"""

AREA_WEIGHTED_MONTHLY_MEAN = f"""
    SELECT year, month, count(*) AS n_cells, CAST(sum(n) AS BIGINT) AS n_stations,
           sum(mean * cos(radians(south + 1))) / sum(cos(radians(south + 1))) AS avg_temp_c
    FROM (SELECT year, month, south, west, count(*) AS n, avg(avg_temp_c) AS mean
          FROM {_MEANS_IN_CELLS} GROUP BY ALL)
    GROUP BY year, month"""

STATION_NEIGHBOUR_DEPARTURES = f"""
    SELECT station, count(*) AS n_months, avg(departure) AS departure_c,
           stddev_pop(departure) AS spread_c
    FROM (SELECT own.station, avg(own.avg_temp_c - other.avg_temp_c) AS departure
          FROM {_MEANS_IN_CELLS} own JOIN {_MEANS_IN_CELLS} other USING (south, west, year, month)
          WHERE own.station <> other.station GROUP BY own.station, year, month)
    GROUP BY station"""

RAINSTORM_EVENTS = f"""
    WITH RECURSIVE days AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY total DESC, obs_date, station) AS id
        FROM (SELECT station, obs_date, {EXACT_TOTAL} AS total FROM {PRECIPITATION} GROUP BY ALL)
        JOIN {POSITIONS} USING (station) WHERE total >= 20
    ), links AS MATERIALIZED (
        SELECT a.id, b.id AS other
        FROM days a JOIN days b ON b.obs_date BETWEEN a.obs_date - 1 AND a.obs_date + 1
        WHERE {distance_km("a.lat", "a.lon", "b.lat", "b.lon")} <= 100
    ), reached(id, origin) AS (
        SELECT id, id FROM days UNION SELECT other, origin FROM reached JOIN links USING (id))
    SELECT arg_min(station, id) AS peak_station, arg_min(obs_date, id) AS peak_date,
           CAST(max(total) AS DOUBLE) AS peak_mm, min(obs_date) AS start_date,
           max(obs_date) AS end_date, count(DISTINCT station) AS n_stations,
           count(*) AS n_station_days
    FROM days JOIN (SELECT id, min(origin) AS event FROM reached GROUP BY id) USING (id)
    GROUP BY event"""

"""DuckDB SQL reference queries for cross-checking the climate reports."""

from isotherm.plans.inputs_sql import (
    DELIVERED_MEMBERS,
    EXACT_TOTAL,
    MEMBERS,
    MONTH,
    PRECIPITATION,
    TEMPERATURE,
    YEAR,
)

ALL_YEARS = "true"
REPORT_YEARS = "year(obs_date) BETWEEN 1950 AND 2014"
MEAN_YEARS = "year(obs_date) BETWEEN 1960 AND 2014"
PRECIPITATION_YEARS = "year(obs_date) BETWEEN 1993 AND 2016"


def yearly_extremes(temperature: str, year_filter: str, keep_ties: bool) -> str:
    rank_function, tiebreaker = (
        ("rank", "") if keep_ties else ("row_number", ", station")
    )
    return " UNION ALL ".join(
        f"""SELECT '{kind}' AS kind, {YEAR} AS year, station, temp_c
            FROM {temperature} WHERE {year_filter}
            QUALIFY {rank_function}() OVER (
                PARTITION BY year(obs_date) ORDER BY temp_c {direction}{tiebreaker}) = 1"""
        for kind, direction in (("max", "DESC"), ("min", "ASC"))
    )


def warm_counts_sql(temperature: str, year_filter: str, comparison: str) -> str:
    return f"""
        SELECT {YEAR} AS year, {MONTH} AS month,
               count(*) AS n_readings, count(DISTINCT station) AS n_stations
        FROM {temperature} WHERE {year_filter} AND temp_c {comparison} 10 GROUP BY ALL"""


def monthly_means(temperature: str, year_filter: str) -> str:
    return f"""
        SELECT {YEAR} AS year, {MONTH} AS month, station, avg(temp_c) AS avg_temp_c
        FROM {temperature} WHERE {year_filter} GROUP BY ALL"""


def warm_wet_stations_sql(temperature: str, precipitation: str, comparison: str) -> str:
    return f"""
        SELECT station, max_temp_c, CAST(wettest AS DOUBLE) AS max_daily_precip_mm
        FROM (SELECT station, max(temp_c) AS max_temp_c FROM {temperature} GROUP BY station)
        JOIN (SELECT station, max(total) AS wettest
              FROM (SELECT station, obs_date, {EXACT_TOTAL} AS total
                    FROM {precipitation} GROUP BY ALL)
              GROUP BY station) USING (station)
        WHERE 25 {comparison} max_temp_c AND max_temp_c {comparison} 30
          AND 100 {comparison} wettest AND wettest {comparison} 200"""


def monthly_totals_sql(precipitation: str, year_filter: str) -> str:
    return f"""(
        SELECT station, {YEAR} AS year, {MONTH} AS month, {EXACT_TOTAL} AS total
        FROM {precipitation} WHERE {year_filter} GROUP BY ALL)"""


def regional_means_sql(precipitation: str, join_type: str) -> str:
    return f"""
        SELECT year, month, CAST(sum(total) AS DOUBLE) / count(*) AS avg_precip_mm
        FROM {monthly_totals_sql(precipitation, PRECIPITATION_YEARS)}
        {join_type} {DELIVERED_MEMBERS} USING (station) GROUP BY ALL"""


def all_regions_means_sql(year_filter: str) -> str:
    return f"""
        SELECT region_name, year, month, count(*) AS n_stations,
               CAST(sum(total) AS DOUBLE) / count(*) AS avg_precip_mm
        FROM {monthly_totals_sql(PRECIPITATION, year_filter)} JOIN {MEMBERS} USING (station) GROUP BY ALL"""


def _extremes_by_kind_sql(kind: str, keep_ties: bool) -> str:
    extremes_sql = yearly_extremes(TEMPERATURE, REPORT_YEARS, keep_ties)
    return f"SELECT year, station, temp_c FROM ({extremes_sql}) WHERE kind = '{kind}'"


def _monthly_count_sql(column: str, comparison: str) -> str:
    counts_sql = warm_counts_sql(TEMPERATURE, REPORT_YEARS, comparison)
    return f"SELECT year, month, {column} FROM ({counts_sql})"


YEARLY_MAX_TEMPERATURE = _extremes_by_kind_sql("max", keep_ties=False)
YEARLY_MIN_TEMPERATURE = _extremes_by_kind_sql("min", keep_ties=False)
YEARLY_MAX_WITH_TIES = _extremes_by_kind_sql("max", keep_ties=True)
YEARLY_MIN_WITH_TIES = _extremes_by_kind_sql("min", keep_ties=True)
MONTHLY_READINGS_ABOVE = _monthly_count_sql("n_readings", ">")
MONTHLY_READINGS_AT_LEAST = _monthly_count_sql("n_readings", ">=")
MONTHLY_STATIONS_ABOVE = _monthly_count_sql("n_stations", ">")
MONTHLY_STATIONS_AT_LEAST = _monthly_count_sql("n_stations", ">=")
STATION_MONTHLY_MEAN_ALL_YEARS = monthly_means(TEMPERATURE, ALL_YEARS)
STATION_MONTHLY_MEAN = monthly_means(TEMPERATURE, MEAN_YEARS)
WARM_WET_STATIONS_INCLUSIVE = warm_wet_stations_sql(TEMPERATURE, PRECIPITATION, "<=")
WARM_WET_STATIONS_EXCLUSIVE = warm_wet_stations_sql(TEMPERATURE, PRECIPITATION, "<")
REGIONAL_MONTHLY_PRECIPITATION = regional_means_sql(PRECIPITATION, "SEMI JOIN")
REGIONAL_MONTHLY_PRECIPITATION_JOINED = regional_means_sql(PRECIPITATION, "JOIN")

ALL_REGIONS_MONTHLY_PRECIPITATION = f"""
    SELECT region_name, year, month, n_members, n_stations, avg_precip_mm
    FROM ({all_regions_means_sql(PRECIPITATION_YEARS)})
    JOIN (SELECT region_name, count(*) AS n_members FROM {MEMBERS} GROUP BY ALL)
    USING (region_name)"""

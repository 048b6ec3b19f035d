"""DuckDB SQL reference queries for cross-checking the intermediate report and forecast steps."""

from isotherm.plans.inputs_sql import (
    DELIVERED_MEMBERS,
    DELIVERED_TEMPERATURE,
    EXACT_TOTAL,
    HISTORY,
    MONTH,
    PRECIPITATION,
    TEMPERATURE,
    YEAR,
    cyclic_distance_sql,
    weight,
)
from isotherm.plans.kernels_sql import (
    BOTH_KERNELS,
    FORECAST_KERNEL_PRODUCT,
    FORECAST_KERNEL_SUM,
    READING_WEIGHTS,
    STANDARD_TARGETS,
    weighted_readings_sql,
)
from isotherm.plans.reports_sql import (
    ALL_YEARS,
    REPORT_YEARS,
    STATION_MONTHLY_MEAN,
    monthly_totals_sql,
    warm_counts_sql,
)

_READING_COLUMNS = "station, obs_date, obs_hour, temp_c"
_YEAR_MONTH_COLUMNS = f"{YEAR} AS year, {MONTH} AS month"
_YEAR_MONTH_DAY_COLUMNS = f"{_YEAR_MONTH_COLUMNS}, CAST(day(obs_date) AS INT) AS day"

READINGS_WITH_SOURCE_LINE = (
    f"SELECT line_no, file_name, {_READING_COLUMNS} FROM {DELIVERED_TEMPERATURE}"
)

READINGS_WITH_CALENDAR = f"""
    SELECT {_READING_COLUMNS}, {_YEAR_MONTH_DAY_COLUMNS}, strftime(obs_date, '%Y-%m') AS year_month FROM temperature"""

READINGS_IN_REPORT_YEARS = (
    f"SELECT {_READING_COLUMNS} FROM {TEMPERATURE} WHERE {REPORT_YEARS}"
)

WARM_READINGS = f"SELECT {_READING_COLUMNS} FROM {TEMPERATURE} WHERE temp_c > 10"

READINGS_BEFORE_FORECAST_DAY = f"""
    SELECT {_READING_COLUMNS} FROM {TEMPERATURE}
    WHERE obs_hour IS NOT NULL AND obs_date < DATE '2013-07-04'"""

YEARLY_EXTREME_READINGS = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, {YEAR} AS year, {_READING_COLUMNS} FROM {TEMPERATURE} WHERE {REPORT_YEARS}
        QUALIFY temp_c = {kind}(temp_c) OVER (PARTITION BY year(obs_date))"""
    for kind in ("max", "min")
)

READINGS_OF_LISTED_REGION = f"""
    SELECT station, obs_date, obs_hour, precip_mm, n_listed FROM precipitation
    JOIN (SELECT station, count(*) AS n_listed FROM {DELIVERED_MEMBERS} GROUP BY ALL)
    USING (station)"""

YEARLY_TEMPERATURE_RANGE = f"""
    SELECT {YEAR} AS year, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c
    FROM {TEMPERATURE} GROUP BY ALL"""

READINGS_PER_MONTH = f"SELECT {_YEAR_MONTH_COLUMNS}, count(*) AS n_readings FROM {TEMPERATURE} GROUP BY ALL"

STATIONS_PER_MONTH = f"""
    SELECT {_YEAR_MONTH_COLUMNS}, count(DISTINCT station) AS n_stations FROM {TEMPERATURE} GROUP BY ALL"""

NETWORK_MONTHLY_MEAN = f"""
    SELECT {_YEAR_MONTH_COLUMNS}, avg(temp_c) AS avg_temp_c FROM {TEMPERATURE} GROUP BY ALL"""

WARM_STATION_MONTHS = f"""
    SELECT DISTINCT {_YEAR_MONTH_COLUMNS}, station FROM {TEMPERATURE} WHERE {REPORT_YEARS} AND temp_c > 10"""

STATIONS_IN_TEMPERATURE_BAND = f"""
    SELECT station, max(temp_c) AS max_temp_c FROM {TEMPERATURE}
    GROUP BY station HAVING max_temp_c BETWEEN 25 AND 30"""

MAX_DAILY_PRECIPITATION_PER_STATION = f"""
    SELECT station, CAST(max(total) AS DOUBLE) AS max_daily_precip_mm
    FROM (SELECT station, obs_date, {EXACT_TOTAL} AS total FROM {PRECIPITATION} GROUP BY ALL)
    GROUP BY station"""

NETWORK_MONTHLY_PRECIPITATION = f"""
    SELECT year, month, CAST(sum(total) AS DOUBLE) / count(*) AS avg_precip_mm
    FROM {monthly_totals_sql(PRECIPITATION, ALL_YEARS)} GROUP BY ALL"""

MONTHLY_MEANS_AS_TEXT = STATION_MONTHLY_MEAN
MONTHLY_COUNTS_AS_ONE_FILE = warm_counts_sql(TEMPERATURE, REPORT_YEARS, ">")

DISTANCE_WEIGHTS = f"SELECT {_READING_COLUMNS}, w_distance FROM ({READING_WEIGHTS})"
SEASON_WEIGHTS = f"""
    SELECT *, {weight(cyclic_distance_sql("DATE '2013-07-04' - obs_date", 365), 10)} AS w_season
    FROM ({READINGS_BEFORE_FORECAST_DAY})"""
HOUR_WEIGHTS = f"""
    SELECT *, {weight(cyclic_distance_sql("24 - obs_hour", 24), 2)} AS w_hour
    FROM ({READINGS_BEFORE_FORECAST_DAY})"""

ELIGIBLE_READINGS_PER_TARGET = f"""
    SELECT place_id, target_hour, n_readings FROM ({FORECAST_KERNEL_SUM})"""

STANDARD_KERNEL_FORECAST = f"""
    SELECT target_hour, {BOTH_KERNELS} FROM {weighted_readings_sql(STANDARD_TARGETS)} GROUP BY target_hour"""

STACKED_KERNEL_FORECASTS = f"""
    SELECT place_id, target_hour, 'kernel_sum' AS method, predicted_temp_c
    FROM ({FORECAST_KERNEL_SUM})
    UNION ALL
    SELECT place_id, target_hour, 'kernel_product', predicted_temp_c
    FROM ({FORECAST_KERNEL_PRODUCT})"""

TRAINING_ROWS = f"""
    SELECT station, {_YEAR_MONTH_DAY_COLUMNS}, obs_hour AS hour, lat, lon, temp_c
    FROM {HISTORY} WHERE obs_date < DATE '2013-07-04'"""

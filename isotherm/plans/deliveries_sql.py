"""DuckDB reference queries for cross-checking the raw-text jobs."""

from isotherm.plans.inputs_sql import (
    VALIDATED_PRECIPITATION_LINES,
    VALIDATED_REGION_LINES,
    VALIDATED_STATION_LINES,
    VALIDATED_TEMPERATURE_LINES,
    DELIVERED_MEMBERS,
    DELIVERED_POSITIONS,
    DELIVERED_PRECIPITATION,
    DELIVERED_TEMPERATURE,
)
from isotherm.plans.reports_sql import (
    ALL_YEARS,
    MEAN_YEARS,
    REPORT_YEARS,
    monthly_means,
    regional_means_sql,
    warm_counts_sql,
    warm_wet_stations_sql,
    yearly_extremes,
)

READ_TEMPERATURE = (
    f"SELECT station, obs_date, obs_hour, temp_c FROM {DELIVERED_TEMPERATURE}"
)
READ_PRECIPITATION = (
    f"SELECT station, obs_date, obs_hour, precip_mm FROM {DELIVERED_PRECIPITATION}"
)
READ_STATIONS = f"SELECT * FROM {DELIVERED_POSITIONS}"
READ_REGION_STATIONS = (
    f"SELECT station, count(*) AS n_listed FROM {DELIVERED_MEMBERS} GROUP BY ALL"
)

VALIDATE_INPUT_LINES = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, line_no, file_name, line, reason
        FROM {lines_sql} WHERE reason IS NOT NULL"""
    for source, lines_sql in (
        ("temperature_lines", VALIDATED_TEMPERATURE_LINES),
        ("precipitation_lines", VALIDATED_PRECIPITATION_LINES),
        ("station_lines", VALIDATED_STATION_LINES),
        ("region_lines", VALIDATED_REGION_LINES),
    )
)

YEARLY_EXTREMES_JOB = yearly_extremes(
    DELIVERED_TEMPERATURE, REPORT_YEARS, keep_ties=False
)
YEARLY_EXTREMES_WITH_TIES_JOB = yearly_extremes(
    DELIVERED_TEMPERATURE, REPORT_YEARS, keep_ties=True
)
MONTHLY_COUNTS_ABOVE_JOB = warm_counts_sql(DELIVERED_TEMPERATURE, REPORT_YEARS, ">")
MONTHLY_COUNTS_AT_LEAST_JOB = warm_counts_sql(DELIVERED_TEMPERATURE, REPORT_YEARS, ">=")
STATION_MONTHLY_MEAN_ALL_YEARS_JOB = monthly_means(DELIVERED_TEMPERATURE, ALL_YEARS)
STATION_MONTHLY_MEAN_JOB = monthly_means(DELIVERED_TEMPERATURE, MEAN_YEARS)
WARM_WET_STATIONS_INCLUSIVE_JOB = warm_wet_stations_sql(
    DELIVERED_TEMPERATURE, DELIVERED_PRECIPITATION, "<="
)
WARM_WET_STATIONS_EXCLUSIVE_JOB = warm_wet_stations_sql(
    DELIVERED_TEMPERATURE, DELIVERED_PRECIPITATION, "<"
)
REGIONAL_MONTHLY_PRECIPITATION_JOB = regional_means_sql(
    DELIVERED_PRECIPITATION, "SEMI JOIN"
)
REGIONAL_MONTHLY_PRECIPITATION_JOINED_JOB = regional_means_sql(
    DELIVERED_PRECIPITATION, "JOIN"
)

RUN_ALL_REPORTS = " UNION ALL ".join(
    f"SELECT '{report_name}' AS report, count(*) AS n_rows FROM ({report_sql})"
    for report_name, report_sql in (
        ("yearly_extremes_job", YEARLY_EXTREMES_JOB),
        ("yearly_extremes_with_ties_job", YEARLY_EXTREMES_WITH_TIES_JOB),
        ("monthly_counts_above_job", MONTHLY_COUNTS_ABOVE_JOB),
        ("monthly_counts_at_least_job", MONTHLY_COUNTS_AT_LEAST_JOB),
        ("station_monthly_mean_all_years_job", STATION_MONTHLY_MEAN_ALL_YEARS_JOB),
        ("station_monthly_mean_job", STATION_MONTHLY_MEAN_JOB),
        ("warm_wet_stations_inclusive_job", WARM_WET_STATIONS_INCLUSIVE_JOB),
        ("warm_wet_stations_exclusive_job", WARM_WET_STATIONS_EXCLUSIVE_JOB),
        ("regional_monthly_precipitation_job", REGIONAL_MONTHLY_PRECIPITATION_JOB),
        (
            "regional_monthly_precipitation_joined_job",
            REGIONAL_MONTHLY_PRECIPITATION_JOINED_JOB,
        ),
    )
)

"""Shared DuckDB fragments for the reference queries: validation, valid readings and weights."""

_NUMBER_PATTERN = "' *[+-]?[0-9]+([.][0-9]+)? *'"


def _validate_lines_sql(
    table: str, min_fields: int, error_cases: str, typed_columns: str
) -> str:
    return f"""(
    SELECT line_no, file_name, line, f[1] AS station, {typed_columns}
           CASE WHEN len(f) < {min_fields} THEN 'short_line' WHEN f[1] = '' THEN 'no_station'
                {error_cases} END AS reason
    FROM (SELECT *, string_split(line, ';') AS f FROM {table}))"""


def _validate_readings_sql(table: str, value_col: str) -> str:
    error_cases = f"""
        WHEN NOT regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR f[2] LIKE '0000%'
             OR try_cast(f[2] AS DATE) IS NULL THEN 'bad_date'
        WHEN NOT regexp_full_match(f[4], {_NUMBER_PATTERN}) THEN 'bad_number'"""
    typed_columns = f"""
        try_cast(f[2] AS DATE) AS obs_date,
        CASE WHEN regexp_matches(f[3], '^[0-9]{{2}}') THEN try_cast(f[3][1:2] AS INT) END
            AS obs_hour,
        try_cast(trim(f[4]) AS DOUBLE) AS {value_col},"""
    return _validate_lines_sql(table, 4, error_cases, typed_columns)


VALIDATED_TEMPERATURE_LINES = _validate_readings_sql("temperature_lines", "temp_c")
VALIDATED_PRECIPITATION_LINES = _validate_readings_sql(
    "precipitation_lines", "precip_mm"
)
VALIDATED_STATION_LINES = _validate_lines_sql(
    "station_lines",
    5,
    f"""WHEN NOT (regexp_full_match(f[4], {_NUMBER_PATTERN}) AND regexp_full_match(f[5], {_NUMBER_PATTERN}))
             THEN 'bad_number'
        WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'""",
    "try_cast(trim(f[4]) AS DOUBLE) AS lat, try_cast(trim(f[5]) AS DOUBLE) AS lon,",
)
VALIDATED_REGION_LINES = _validate_lines_sql("region_lines", 1, "", "")

DELIVERED_TEMPERATURE = (
    f"(SELECT * FROM {VALIDATED_TEMPERATURE_LINES} WHERE reason IS NULL)"
)
DELIVERED_PRECIPITATION = (
    f"(SELECT * FROM {VALIDATED_PRECIPITATION_LINES} WHERE reason IS NULL)"
)
DELIVERED_MEMBERS = (
    f"(SELECT station FROM {VALIDATED_REGION_LINES} WHERE reason IS NULL)"
)
DELIVERED_POSITIONS = f"""(
    SELECT station, lat, lon FROM {VALIDATED_STATION_LINES} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY line_no DESC) = 1)"""

TEMPERATURE = """(
    SELECT * FROM temperature
    WHERE station IS NOT NULL AND obs_date IS NOT NULL AND isfinite(temp_c))"""
PRECIPITATION = """(
    SELECT * FROM precipitation
    WHERE station IS NOT NULL AND obs_date IS NOT NULL AND isfinite(precip_mm))"""
POSITIONS = """(
    SELECT station, lat, lon FROM stations
    WHERE station IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY lat DESC, lon DESC) = 1)"""
MEMBERS = """(
    SELECT DISTINCT station, region_name FROM region_stations
    WHERE station IS NOT NULL AND region_name IS NOT NULL)"""
HISTORY = f"""(
    SELECT * FROM {TEMPERATURE} JOIN {POSITIONS} USING (station) WHERE obs_hour IS NOT NULL)"""
LATEST_READINGS = f"""(
    SELECT * FROM {TEMPERATURE} WHERE obs_hour IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station, obs_date, obs_hour ORDER BY received_at DESC, temp_c DESC) = 1)"""

YEAR = "CAST(year(obs_date) AS INT)"
MONTH = "CAST(month(obs_date) AS INT)"
EXACT_TOTAL = "sum(CAST(precip_mm AS DECIMAL(18, 6)))"
IS_LATE = "CAST(received_at AS DATE) - obs_date > 1"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """The great-circle distance between two positions."""
    return f"""(2 * 6367 * asin(sqrt(least(1,
        pow(sin((radians({lat_b}) - radians({lat_a})) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
          * pow(sin((radians({lon_b}) - radians({lon_a})) / 2), 2)))))"""


def cyclic_distance_sql(difference: str, period: int) -> str:
    """Return SQL for the distance from ``difference`` to the nearest multiple of ``period``."""
    return (
        f"least(abs({difference}) % {period}, {period} - abs({difference}) % {period})"
    )


def weight(distance: str, bandwidth: int | str) -> str:
    """Return SQL for the Gaussian kernel weight of a distance."""
    return f"exp(-pow({distance} / {bandwidth}, 2))"


def weighted_temperature_sql(weight_expr: str) -> str:
    """Return SQL for the weighted mean of ``temp_c``, null if the total weight is near zero."""
    return f"CASE WHEN sum({weight_expr}) >= 1e-300 THEN sum(({weight_expr}) * temp_c) / sum({weight_expr}) END"

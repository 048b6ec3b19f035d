"""Station register and region membership lookups, and their joins to readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.geo import is_valid_position
from isotherm.operators.joins import skew_safe_join

# Fits over a million positions, yet one task can build the hash table even under worst-case skew.
_MAX_HASHED_BYTES = 64 << 20

STATION_INVENTORY = """
SELECT station,
       count_if(source = 'temperature') AS n_temperature,
       count_if(source = 'precipitation') AS n_precipitation,
       count_if(source = 'register') AS n_register,
       count_if(source = 'region') AS n_regions
FROM (
    SELECT station, 'temperature' AS source FROM temperature
    UNION ALL SELECT station, 'precipitation' FROM precipitation
    UNION ALL SELECT station, 'register' FROM stations
    UNION ALL SELECT station, if(region_name IS NULL, 'no region', 'region')
              FROM (SELECT DISTINCT station, region_name FROM region_stations)
)
WHERE station IS NOT NULL
GROUP BY station
"""


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Deduplicate to one ``station, lat, lon`` row per station to prevent join fan-out.

    Rows are unordered, so a station with several valid positions gets the greatest ``(lat, lon)``.
    """
    valid_stations = stations.filter(F.col("station").isNotNull() & is_valid_position())
    max_position = F.max(F.struct("lat", "lon")).alias("position")
    return (
        valid_stations.groupBy("station")
        .agg(max_position)
        .select("station", "position.*")
    )


def get_region_members(region_stations: DataFrame) -> DataFrame:
    """Return distinct ``station, region_name`` pairs, so a station counts once per region."""
    return region_stations.select("station", "region_name").dropna().distinct()


def with_position(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the station's ``lat`` and ``lon`` to each reading, dropping unmatched readings."""
    return skew_safe_join(
        readings, positions, ["station"], hash_below=_MAX_HASHED_BYTES
    )


def get_unmatched_readings(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the readings with no station position, which :func:`with_position` drops."""
    return skew_safe_join(
        readings, positions.select("station"), ["station"], "left_anti"
    )


def join_region_members(readings: DataFrame, members: DataFrame) -> DataFrame:
    """Inner join readings to region ``members`` on station, adding the membership columns."""
    return skew_safe_join(readings, members, ["station"])


def find_unlocated_stations(temperature: DataFrame, stations: DataFrame) -> DataFrame:
    """Return ``station, n_rows, cause`` for stations with readings but no valid position.

    Forecasts exclude these stations. ``cause`` is 'bad_position' if the id is registered without
    a valid position, 'padded_id' if only the trimmed id is registered, otherwise 'unregistered'.
    """
    has_valid_position = F.count_if(is_valid_position()) > 0
    register = stations.groupBy("station").agg(has_valid_position.alias("located"))
    registered_ids = register.select(F.col("station").alias("trimmed"))
    cause = (
        F.when(F.col("located").isNotNull(), "bad_position")
        .when(F.col("trimmed").isNotNull(), "padded_id")
        .otherwise("unregistered")
    )
    return (
        temperature.filter(F.col("station").isNotNull())
        .groupBy("station")
        .agg(F.count("*").alias("n_rows"))
        .join(register, "station", "left")
        .filter(~F.col("located").eqNullSafe(True))
        .join(registered_ids, F.trim("station") == F.col("trimmed"), "left")
        .select("station", "n_rows", cause.alias("cause"))
    )


def build_station_inventory(spark: SparkSession) -> DataFrame:
    """Count each station's rows in the four registered weather views.

    Zero counts identify stations that are unregistered, have no readings, or are in no region.
    """
    return spark.sql(STATION_INVENTORY)

"""Schemas and I/O for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.sources.files import HadoopFileSystem

_LINES_SCHEMA = "line_no bigint, file_name string, line string"

SCHEMAS = {
    "temperature": (
        "station string, obs_date date, obs_hour int, temp_c double, received_at timestamp_ntz"
    ),
    "precipitation": (
        "station string, obs_date date, obs_hour int, precip_mm double, received_at timestamp_ntz"
    ),
    "stations": "station string, lat double, lon double, station_name string",
    "region_stations": "station string, region_name string",
    "forecast_places": (
        "place_id bigint, place_name string, target_lat double, target_lon double, target_date date"
    ),
    "forecast_requests": (
        "target_id bigint, target_lat double, target_lon double, target_date date, "
        "target_hour int, requested_at timestamp_ntz"
    ),
    "temperature_lines": _LINES_SCHEMA,
    "precipitation_lines": _LINES_SCHEMA,
    "station_lines": _LINES_SCHEMA,
    "region_lines": _LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register a temp view for each table in ``data_dir`` and drop the views of missing tables."""
    fs = HadoopFileSystem(spark)
    for name in SCHEMAS:
        if fs.exists(table_path(data_dir, name)):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
        else:
            spark.catalog.dropTempView(name)

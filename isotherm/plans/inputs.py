"""Read and prepare query inputs from the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from isotherm.forecast.history import build_located_history
from isotherm.forecast.targets import Place
from isotherm.operators.stations import get_region_members, get_station_positions
from isotherm.sources.delivery import listed_members, parse_region
from isotherm.sources.warehouse import read_table

# Models are trained on readings before the default forecast date.
TRAINING_END = Place().day


def temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived temperature rows, including nulls and duplicates."""
    return read_table(spark, data_dir, "temperature")


def precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived precipitation rows, including nulls and duplicates."""
    return read_table(spark, data_dir, "precipitation")


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ``station, lat, lon`` row per station in the station registry."""
    return get_station_positions(read_table(spark, data_dir, "stations"))


def read_network(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return temperatures and positions separately so the kernels can aggregate before joining."""
    return temperature(spark, data_dir), positions(spark, data_dir)


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ``station, region_name`` pairs for all regions."""
    return get_region_members(read_table(spark, data_dir, "region_stations"))


def read_delivered_region_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``station, n_listed`` for the single region included in the delivery."""
    return listed_members(
        parse_region(read_table(spark, data_dir, "region_lines")).rows
    )


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the places and dates for full-day forecasts."""
    return read_table(spark, data_dir, "forecast_places").drop("place_name")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the single-hour forecast requests."""
    return read_table(spark, data_dir, "forecast_requests")


def history(
    spark: SparkSession, data_dir: str, before: date | None = None
) -> DataFrame:
    """Return complete temperature readings with positions, optionally only those before a date."""
    return build_located_history(
        temperature(spark, data_dir), positions(spark, data_dir), before
    )

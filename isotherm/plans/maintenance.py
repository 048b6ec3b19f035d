"""Store a data directory's archive as tables and apply its delivery as incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.jobs import maintain
from isotherm.plans import inputs
from isotherm.session import new_scratch_path
from isotherm.sources.layout import PartitionLayout
from isotherm.sources.warehouse import read_table


def upsert_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected temperatures into a table keyed by station, date and hour."""
    archive = inputs.temperature(spark, data_dir)
    path = new_scratch_path(spark, "temperature")
    table = maintain.store_temperature(archive, path, PartitionLayout.of_session(spark))
    return maintain.merge_temperature(
        table, read_table(spark, data_dir, "temperature_lines")
    )


def replace_precipitation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the precipitation delivery by replacing whole station-days of the archive."""
    archive = inputs.precipitation(spark, data_dir)
    path = new_scratch_path(spark, "precipitation")
    table = maintain.store_precipitation(
        archive, path, PartitionLayout.of_session(spark)
    )
    lines = read_table(spark, data_dir, "precipitation_lines")
    return maintain.replace_precipitation_days(table, lines).drop("received_at")


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered station file into the registry, flagging new and relocated stations."""
    stations = read_table(spark, data_dir, "stations")
    path = new_scratch_path(spark, "stations")
    table = maintain.store_stations(stations, path, PartitionLayout.of_session(spark))
    return maintain.merge_stations(table, read_table(spark, data_dir, "station_lines"))


def refresh_station_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's monthly means, then refresh them from the delivery in two batches."""
    archive = inputs.temperature(spark, data_dir)
    path = new_scratch_path(spark, "monthly-means")
    table = maintain.store_monthly_means(
        archive, path, PartitionLayout.of_session(spark)
    )
    lines = read_table(spark, data_dir, "temperature_lines")
    in_first_batch = F.xxhash64("file_name") < 0
    maintain.refresh_monthly_means(table, lines.filter(in_first_batch))
    return maintain.refresh_monthly_means(table, lines.filter(~in_first_batch))

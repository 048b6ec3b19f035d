"""Streaming ingestion of temperature text files with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.jobs.load import tag_for_quarantine
from isotherm.sources.delivery import TEMPERATURE_LINE
from isotherm.sources.lines import read_lines_stream
from isotherm.streaming.sinks import start

_SCHEMA = (
    "station string, obs_date date, obs_hour int, temp_c double, file_name string, "
    "rejected struct<file_name string, line string, reason string>, side string"
)


def load_temperature(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest new files into the typed table in ``folder``, quarantining invalid lines.

    The table and the quarantine are two partitions of one Spark file sink, so the input is
    scanned once and each batch is committed to both atomically.
    """
    lines = tag_for_quarantine(
        read_lines_stream(spark, input_dir, files_per_batch), TEMPERATURE_LINE
    )
    writer = lines.writeStream.format("parquet").partitionBy("side")
    return start(writer.option("path", f"{folder}/lines"), folder, interval)


def _read_partition(spark: SparkSession, folder: str, partition: str) -> DataFrame:
    return (
        spark.read.schema(_SCHEMA)
        .parquet(f"{folder}/lines")
        .filter(F.col("side") == partition)
    )


def read_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed readings loaded by the job in ``folder``, each with its ``file_name``."""
    return _read_partition(spark, folder, "table").drop("rejected", "side")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name, line, reason`` for the lines quarantined by the job in ``folder``."""
    return _read_partition(spark, folder, "quarantine").select("rejected.*")


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return loaded and quarantined line counts, date range and maximum temperature per file."""
    lines = read_loaded(spark, folder).unionByName(
        read_quarantine(spark, folder), allowMissingColumns=True
    )
    return lines.groupBy("file_name").agg(
        F.count("obs_date").alias("n_loaded"),
        F.count("reason").alias("n_quarantined"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.max("temp_c").alias("max_temp_c"),
    )

"""Streaming query lifecycle helpers and exactly-once batch sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from isotherm.session import create_small_df
from isotherm.sources.files import HadoopFileSystem, make_staging_path


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a job. Without an ``interval``, process all available data and then stop."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def write_if_absent(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame]
) -> None:
    """Atomically write a Parquet folder, unless it already exists."""
    fs = HadoopFileSystem(spark)
    if not fs.exists(path):
        staging_path = make_staging_path(path)
        build_df().write.parquet(staging_path)
        fs.publish(staging_path, path)


def append_batch_if_absent(
    spark: SparkSession,
    table_path: str,
    batch_id: int,
    build_df: Callable[[], DataFrame],
) -> None:
    """Write a batch to its own folder in an append-only table, unless it already exists."""
    write_if_absent(spark, f"{table_path}/{batch_id:012d}", build_df)


def read_committed_batches(
    spark: SparkSession, table_path: str, schema: str
) -> DataFrame:
    """Read all committed batches of a table written by :func:`append_batch_if_absent`."""
    if not HadoopFileSystem(spark).exists(table_path):
        return create_small_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(table_path)
    )

"""Streaming sources for Parquet directories, including replay of archived tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.session import new_scratch_path
from isotherm.sources.files import HadoopFileSystem

_ROWS_PER_FILE = 200_000
# Spark ignores names starting with '.' or '_' when listing data files.
_VISIBLE_FILES_GLOB = "[^._]*"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``path`` or its subdirectories, reading each once."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def split_by_time(
    df: DataFrame, time_col: Column, cutoffs: Sequence[int], path: str
) -> dict[int, str]:
    """Write ``df`` partitioned by period and return the directory of each non-empty period.

    Period 0 precedes the first of the ascending ``cutoffs``, and each cutoff starts a new period.
    Rows with a null ``time_col`` go to the last period. No shuffle is required.
    """
    period = sum(
        (F.when(time_col < cutoff, 0).otherwise(1) for cutoff in cutoffs), F.lit(0)
    )
    df.withColumn("period", period).write.partitionBy("period").parquet(path)
    names = HadoopFileSystem(df.sparkSession).names(path)
    return {int(name.removeprefix("period=")): f"{path}/{name}" for name in names}


def compute_batch_size(n_files: int, n_batches: int) -> int:
    """Return the most even batch size that yields at least ``n_batches``, given enough files."""
    return max(
        1, min(math.ceil(n_files / n_batches), (n_files - 1) // max(n_batches - 1, 1))
    )


def replay(
    spark: SparkSession, path: str, schema: str, n_batches: int = 3
) -> DataFrame:
    """Replay an archived Parquet table in about ``n_batches`` micro-batches for a backfill.

    A flat directory with enough files is read in place. Any other table is first split into files
    in a scratch directory. Batch order is not guaranteed, and no streaming job here relies on it.
    """
    fs = HadoopFileSystem(spark)
    n_files = fs.count(f"{path}/{_VISIBLE_FILES_GLOB}.parquet")
    if n_files < n_batches or n_files < fs.count(f"{path}/{_VISIBLE_FILES_GLOB}"):
        df = spark.read.schema(schema).parquet(path)
        path = new_scratch_path(spark, "replay")
        rows_per_file = max(1, min(math.ceil(df.count() / n_batches), _ROWS_PER_FILE))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        n_files = fs.count(f"{path}/{_VISIBLE_FILES_GLOB}")
    return read_parquet_stream(
        spark, path, schema, compute_batch_size(n_files, n_batches)
    )

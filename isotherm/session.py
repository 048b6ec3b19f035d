"""Spark session setup and utilities shared by all jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Readings compress well, so 1 MB on disk is enough data to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Avoid a sort when a task writes to only a few partitions, such as a table and its quarantine.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # No job adds classes to its session, so all jobs and batches can share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_ARROW_BATCH_LOCK = threading.Lock()


def build_session(
    app_name: str = "isotherm", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, memory and shuffle partitions come from spark-submit or ``settings``."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    The path is configured by ``spark.checkpoint.dir``. Only local mode may leave it unset, in
    which case a temporary directory is used.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        shared_dir = tempfile.mkdtemp(prefix="isotherm-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory without creating it."""
    return f"{get_shared_dir(spark)}/isotherm/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving partitioning and order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory with the given options and read it back.

    Prefer this to :func:`checkpoint` for large results and inside loops: later scans can prune
    columns, and the optimizer sees the actual size instead of an ever-growing estimate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, for a chain of materialized steps.

    Otherwise the files stay on executor disks until garbage collection triggers their cleanup.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def batching_by_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only, for steps whose rows are all narrow.

    Otherwise Spark checks the batch's byte size after each row, which costs several times as much as
    the transfer. A lock serializes callers so that each restores the session's original setting.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with _ARROW_BATCH_LOCK:
        previous_value = spark.conf.get(conf_key, None)
        if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > 0:
            spark.conf.set(conf_key, 2**31 - 1)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(conf_key)
            else:
                spark.conf.set(conf_key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to improve executor utilization."""
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [pool.submit(inherit_job_properties(step)) for step in steps]
        return [future.result() for future in futures]

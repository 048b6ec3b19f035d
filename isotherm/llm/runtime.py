"""Helpers for running Python over Arrow batches and joining narrow results back to wide rows."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isotherm.operators.joins import fits_broadcast, measure_table_bytes
from isotherm.session import materialize, new_scratch_path
from isotherm.sources.files import HadoopFileSystem

Batches = Iterator[pa.RecordBatch]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: weakref.WeakSet = weakref.WeakSet()


def _iter_source_files(directory, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it need not be installed there.

    Also lower the Arrow batch size limit to 6 MB unless the session already sets it, because both
    the executor and its Python worker hold memory for several batches.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "6m")
    if spark.sparkContext in _prepared_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("isotherm"), "isotherm"):
            archive.writestr(name, source)
    path = f"{new_scratch_path(spark, 'package')}.zip"
    HadoopFileSystem(spark).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def _split_oversized_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Batches:
    for batch in batches:
        if batch.nbytes > max_bytes and len(batch) > 1:
            yield from _split_oversized_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
    max_bytes: int = 2 << 20,
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in ``schema`` order.

    Input batches are never empty and exceed ``max_bytes`` only if they contain a single row.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(_split_oversized_batches(batches, max_bytes)):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def get_utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Return the ``text`` column as bytes, whose methods handle only ASCII case and whitespace."""
    return batch["text"].cast(pa.binary()).to_pylist()


def join_materialized_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which is costly to compute or sort, to a much smaller materialized ``lookup``.

    The lookup is broadcast if its measured size is within the session's broadcast threshold, so
    ``df`` is not shuffled. Otherwise a shuffle hash join shuffles it once without sorting, and
    adaptive query execution splits skewed partitions.
    """
    can_broadcast = fits_broadcast(df.sparkSession, measure_table_bytes(lookup))
    return df.join(
        lookup.hint("broadcast" if can_broadcast else "shuffle_hash"), join_keys, how
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup``, then join it with :func:`join_materialized_lookup`."""
    return join_materialized_lookup(df, materialize(lookup, "lookup"), join_keys, how)

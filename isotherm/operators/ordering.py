"""Global sorting and row numbering without the single-task bottleneck of a global window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from isotherm.operators.joins import skew_safe_join
from isotherm.operators.readings import filter_valid_readings
from isotherm.session import checkpoint, get_shuffle_partitions, create_small_df

# Spark pads part file numbers to five digits; beyond that, names would not sort in partition order.
_MAX_PARTITIONS = 100_000


def _renumber(
    rows: DataFrame, chunk_stats: DataFrame, chunk_cols: list[str], id_col: str
) -> DataFrame:
    """Offset ``id_col`` to run consecutively from 1, given each chunk's first id and row count."""
    offsets, next_number = [], 1
    for *key, first_id, n_rows in sorted(chunk_stats.collect()):
        offsets.append((*key, next_number - first_id))
        next_number += n_rows
    schema = StructType(
        [*rows.select(*chunk_cols).schema, StructField("shift", LongType())]
    )
    lookup = create_small_df(rows.sparkSession, offsets, schema)
    joined = skew_safe_join(
        rows, lookup, chunk_cols, lookup_bytes=sum(len(str(row)) for row in offsets)
    )
    return joined.withColumn(id_col, F.col(id_col) + F.col("shift")).drop("shift")


def number_rows(rows: DataFrame, chunk_cols: list[str], id_col: str) -> DataFrame:
    """Number ``rows`` from 1 in ``id_col``, in ascending chunk order.

    ``chunk_cols`` must identify a contiguous range of rows in one partition, such as a file split.
    Only one count per chunk is collected, which is no more than Spark already tracks per task.
    """
    checkpointed = checkpoint(rows.withColumn(id_col, F.monotonically_increasing_id()))
    return _renumber(
        checkpointed,
        checkpointed.groupBy(*chunk_cols).agg(F.min(id_col), F.count("*")),
        chunk_cols,
        id_col,
    )


def number_selected_rows(
    rows: DataFrame, wanted: Column, chunk_cols: list[str], id_col: str
) -> DataFrame:
    """Number rows as in :func:`number_rows`, but return only those matching ``wanted``.

    The input is scanned once, and non-matching rows are only counted.
    """
    with_ids = rows.withColumn(id_col, F.monotonically_increasing_id())
    groups = with_ids.groupBy(
        *chunk_cols, F.when(wanted, F.struct(*with_ids.columns)).alias("row")
    )
    checkpointed = checkpoint(
        groups.agg(F.min(id_col).alias("first_id"), F.count("*").alias("n_rows"))
    )
    chunk_stats = checkpointed.groupBy(*chunk_cols).agg(
        F.min("first_id"), F.sum("n_rows")
    )
    return _renumber(
        checkpointed.filter(F.col("row").isNotNull()).select("row.*"),
        chunk_stats,
        chunk_cols,
        id_col,
    )


def _with_partition_id(rows: DataFrame) -> DataFrame:
    # As the last sort key, the input partition id lets range partitioning split large sets of ties.
    return rows.withColumn("origin", F.spark_partition_id())


def _report_order(rows: DataFrame, measure: str) -> list[Column]:
    return [F.desc(measure), *(F.asc(name) for name in rows.columns if name != measure)]


def largest_first(rows: DataFrame, measure: str) -> DataFrame:
    """Sort globally by ``measure`` descending, then by the other columns from left to right."""
    return (
        _with_partition_id(rows)
        .orderBy(*_report_order(rows, measure), "origin")
        .drop("origin")
    )


def largest_period_first(periods: DataFrame, measure: str) -> DataFrame:
    """Sort a result with one row per year or month in the same order as :func:`largest_first`.

    Such a result is small, so it is sorted in one partition, avoiding range sampling and a shuffle.
    """
    return periods.coalesce(1).sortWithinPartitions(*_report_order(periods, measure))


def with_rank_position(rows: DataFrame, sort_cols: list[Column]) -> DataFrame:
    """Sort ``rows`` globally and prepend a ``position`` column numbered 1 to n without gaps."""
    n_partitions = min(get_shuffle_partitions(rows.sparkSession), _MAX_PARTITIONS)
    partitioned = (
        _with_partition_id(rows)
        .repartitionByRange(n_partitions, *sort_cols, "origin")
        .drop("origin")
    )
    ordered = partitioned.sortWithinPartitions(*sort_cols).withColumn(
        "part", F.spark_partition_id()
    )
    return number_rows(ordered, ["part"], "position").select("position", *rows.columns)


def hottest_first(temperature: DataFrame) -> DataFrame:
    """Rank all valid readings by temperature descending, then by station, date and hour."""
    readings = filter_valid_readings(temperature, "temp_c").select(
        "station", "obs_date", "obs_hour", "temp_c"
    )
    sort_cols = [
        F.desc("temp_c"),
        F.asc("station"),
        F.asc("obs_date"),
        F.asc_nulls_last("obs_hour"),
    ]
    return with_rank_position(readings, sort_cols)

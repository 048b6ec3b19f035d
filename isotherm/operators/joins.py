"""Joins that handle data skew, where one key has a large share of the rows.

Use a plain join where both sides are already aggregated to a few rows per key. Use these where
one side is raw readings or requests, or where each row fans out to many matches.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from isotherm.session import get_shuffle_partitions

_FIELD_BYTES = 8
_MAX_SALT_BUCKETS = 1024
_SALT_COLUMN = "_shard"


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Whether ``spark.sql.autoBroadcastJoinThreshold`` allows a table of this size."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", threshold).groups()
    return n_bytes <= int(amount) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def fixed_row_bytes(rows: DataFrame) -> int:
    """Return a flat table's row size for broadcast checks, excluding variable-length data."""
    return _FIELD_BYTES * (len(rows.columns) + 1)


def _variable_length_bytes(value: Column, data_type: DataType) -> Column:
    """Return the number of bytes a value takes in addition to its fixed-width field."""
    if isinstance(data_type, StringType | BinaryType):
        size = F.octet_length(value).cast("long")
    elif isinstance(data_type, StructType):
        field_sizes = (
            _variable_length_bytes(value[field.name], field.dataType)
            for field in data_type
        )
        size = sum(field_sizes, F.lit(_FIELD_BYTES * len(data_type)))
    elif isinstance(data_type, ArrayType):
        item_sizes = F.transform(
            value, lambda item: _variable_length_bytes(item, data_type.elementType)
        )
        size = F.aggregate(
            item_sizes, F.lit(0).cast("long"), lambda acc, x: acc + x + _FIELD_BYTES
        )
    else:
        return F.lit(0)
    return F.coalesce(size, F.lit(0))


def total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate that measures table size from the data, including strings and arrays."""
    variable_sizes = (
        _variable_length_bytes(F.col(field.name), field.dataType)
        for field in rows.schema
    )
    return F.coalesce(
        F.sum(sum(variable_sizes, F.lit(fixed_row_bytes(rows)))), F.lit(0)
    )


def measure_table_bytes(rows: DataFrame) -> int:
    """Return the size of a table in bytes. This triggers a Spark job to evaluate it."""
    return rows.agg(total_bytes(rows)).collect()[0][0]


def prefilter_if_broadcastable(
    rows: DataFrame, wanted: DataFrame, keys: list[str]
) -> DataFrame:
    """Prefilter ``rows`` with a semi join on the keys of ``wanted``, if those can be broadcast."""
    wanted = wanted.select(*keys)
    if fits_broadcast(rows.sparkSession, measure_table_bytes(wanted)):
        return rows.join(F.broadcast(wanted), keys, "left_semi")
    return rows


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
    hash_below: int = 0,
) -> DataFrame:
    """Join large ``rows`` to ``lookup`` without sending all rows of a key to one task.

    The lookup is broadcast if its size is within the session's broadcast threshold. Otherwise
    hot keys are salted, and only those keys' lookup rows are replicated for each salt bucket.
    Measuring the size evaluates the lookup an extra time, so checkpoint an expensive one first,
    or pass ``lookup_bytes`` if an upper bound is known. When salting, a lookup smaller than
    ``hash_below`` bytes uses a shuffle hash join, which avoids sorting the rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup's unmatched rows")
    if lookup_bytes is None:
        lookup_bytes = measure_table_bytes(lookup)
    if fits_broadcast(rows.sparkSession, lookup_bytes):
        return rows.join(F.broadcast(lookup), keys, how)
    strategy = "shuffle_hash" if lookup_bytes < hash_below else "merge"
    return _salted_join(rows, lookup, keys, how, strategy)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, strategy: str
) -> DataFrame:
    n_buckets = max(
        2, min(get_shuffle_partitions(rows.sparkSession), _MAX_SALT_BUCKETS)
    )
    # Hashes depend on the data type, so cast the keys to make both sides agree on which are hot.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(lookup.schema[key].dataType) for key in keys)
    )
    # One pass without a shuffle finds every key with over half a bucket's share of the rows. The
    # sketch holds at most 2 * n_buckets keys.
    sketch = rows.select(key_hash.alias("key")).freqItems(["key"], 1 / (2 * n_buckets))
    is_hot_key = key_hash.isin(sketch.collect()[0][0])
    # Salting by input partition also splits exact duplicates, and is stable across task retries.
    salt = F.when(is_hot_key, F.spark_partition_id() % n_buckets).otherwise(0)
    salt_values = F.sequence(F.lit(0), F.when(is_hot_key, n_buckets - 1).otherwise(0))
    salted_lookup = lookup.withColumn(_SALT_COLUMN, F.explode(salt_values)).hint(
        strategy
    )
    return (
        rows.withColumn(_SALT_COLUMN, salt)
        .join(salted_lookup, [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the session's shuffle partition count before a compute-heavy step.

    Adaptive query execution sizes partitions by input bytes, and would give such a step too few.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)

"""Filtering, deduplication and sampling of readings."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.calendar import YearRange, in_years
from isotherm.functions.numbers import is_finite

HOUR_KEY = ["station", "obs_date", "obs_hour"]

_HASH_RANGE = 2**32


def filter_valid_readings(
    readings: DataFrame, value_col: str, years: YearRange | None = None
) -> DataFrame:
    """Keep readings with a station, a date within ``years`` and a finite ``value_col``.

    Duplicates are not removed.
    """
    has_station_and_date = F.col("station").isNotNull() & F.col("obs_date").isNotNull()
    return readings.filter(
        has_station_and_date & is_finite(value_col) & in_years(years)
    )


def filter_hourly_readings(
    temperature: DataFrame, before: date | None = None
) -> DataFrame:
    """Keep valid temperature readings that have an hour, optionally only those before a date."""
    readings = filter_valid_readings(temperature, "temp_c").filter(
        F.col("obs_hour").isNotNull()
    )
    return readings if before is None else readings.filter(F.col("obs_date") < before)


def _dedup_priority() -> Column:
    """Pack arrival time in microseconds (high digits) and temperature (low digits) into one key.

    A single number allows hash aggregation, whereas a struct would force a sort of all readings.
    ``asinh`` preserves the order of any finite values that differ in their first 12 digits.
    """
    seconds = F.expr("CAST(received_at - TIMESTAMP_NTZ '0001-01-01' AS DECIMAL(18, 6))")
    micros = F.coalesce((seconds * 1_000_000).cast("decimal(18,0)"), F.lit(-1))
    encoded_temp = F.asinh(F.abs("temp_c")) * F.signum("temp_c") * 1e15
    return micros * F.lit(Decimal(10**19)) + encoded_temp.try_cast("long")


def get_latest_readings(readings: DataFrame, *period_cols: Column) -> DataFrame:
    """Keep the last received reading per station-hour, breaking ties by highest temperature.

    ``period_cols`` are date-derived columns added to the grouping key. Readings already
    partitioned by them need no shuffle.
    """
    grouped = readings.withColumn("precedence", _dedup_priority()).groupBy(
        *HOUR_KEY, *period_cols
    )
    return grouped.agg(
        F.max("received_at").alias("received_at"),
        F.max_by("temp_c", "precedence").alias("temp_c"),
    )


def _hash_threshold(fraction: float) -> int:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a sample's fraction lies between 0 and 1, not at {fraction}")
    return math.ceil(fraction * _HASH_RANGE)


def sample_rows(rows: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Return a deterministic sample without replacement, based only on row contents and the seed.

    Unlike ``DataFrame.sample`` it does not change with file layout or row order. Each row is
    selected by a hash of all its columns, so exact duplicates are kept or dropped together.
    """
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(_HASH_RANGE))
    return rows.filter(row_hash < _hash_threshold(fraction))


def in_hour_sample(fraction: float = 0.05, seed: int = 42) -> Column:
    """Return a predicate that samples station-hours in a way other tools can reproduce.

    A reading is included if the MD5 of 'seed|station|yyyy-MM-dd|hour' is in the lowest ``fraction``
    of the hash range, so correcting a value does not move a reading in or out of the sample.
    """
    threshold = _hash_threshold(fraction)
    if threshold == _HASH_RANGE:
        return F.lit(True)
    key = F.concat_ws(
        "|", F.lit(str(seed)), *(F.col(name).cast("string") for name in HOUR_KEY)
    )
    return F.md5(key) < f"{threshold:08x}"

"""Incremental updates to stored tables.

Each ``store_*`` function creates a table, and the corresponding update function applies a delivery
of raw lines. An update rewrites only the affected partitions and commits atomically, so an
interrupted job is safe to rerun. The commit notes record the quarantine path for malformed lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.calendar import YearRange, year_and_month
from isotherm.functions.geo import great_circle_km
from isotherm.operators.joins import skew_safe_join
from isotherm.operators.readings import (
    HOUR_KEY,
    get_latest_readings,
    filter_hourly_readings,
    filter_valid_readings,
)
from isotherm.operators.reports import MEAN_YEARS
from isotherm.operators.stations import get_station_positions
from isotherm.session import checkpoint, create_small_df
from isotherm.sources.delivery import (
    last_positions,
    parse_precipitation,
    parse_stations,
    parse_temperature,
    run_with_quarantine,
)
from isotherm.sources.layout import PartitionLayout
from isotherm.sources.table import Commit, VersionedTable

_LEDGER_SCHEMA = "file_name string, n_lines bigint, content_hash decimal(38,0)"
_FILE_KEY = ["file_name", "n_lines", "content_hash"]


def _create_table(
    df: DataFrame, path: str, partition_by: str, **notes: Any
) -> VersionedTable:
    table = VersionedTable(df.sparkSession, path, partition_by)
    if table.latest() is not None:
        raise FileExistsError(f"there is a table at {path} already")
    table.commit(df, notes=notes)
    return table


def _merge_partitions(
    table: VersionedTable,
    updates_df: DataFrame,
    rejected_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    strict: bool,
    **notes: Any,
) -> None:
    """Rewrite the partitions affected by ``updates_df`` by applying ``merge_fn`` to their rows."""
    quarantine_path = f"{table.path}/quarantine/{uuid.uuid4().hex}"
    notes["quarantine"] = None if strict else quarantine_path

    def stage_commit() -> Commit:
        affected_partitions = table.partitions_of(updates_df)
        return table.stage(
            merge_fn(table.read(affected_partitions)), affected_partitions, notes
        )

    table.publish(
        run_with_quarantine({quarantine_path: rejected_df}, strict, stage_commit)
    )


def _merge_action(old: Column, new: Column) -> Column:
    """Classify the merge action for a key by comparing its existing and incoming values."""
    return (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )


def store_temperature(
    temperature: DataFrame, path: str, layout: PartitionLayout = PartitionLayout()
) -> VersionedTable:
    """Store the last received reading per station, date and hour; ties go to the highest value."""
    latest_df = get_latest_readings(filter_hourly_readings(temperature)).drop(
        "received_at"
    )
    initial_df = latest_df.withColumns({"action": F.lit("kept"), "version": F.lit(1)})
    return _create_table(initial_df, path, layout.by_date())


def merge_temperature(
    table: VersionedTable, lines: DataFrame, strict: bool = False
) -> DataFrame:
    """Upsert readings from numbered lines, keeping the last line for each key.

    Lines without an hour have an incomplete key and are quarantined. Returns the full table with
    the ``action`` this delivery applied to each key.
    """
    valid_df, rejected_df = parse_temperature(lines, need_hour=True)
    updates_df = valid_df.select(*HOUR_KEY, F.col("temp_c").alias("new"), "line_no")
    version = table.require_latest().version + 1

    def merge(existing_df: DataFrame) -> DataFrame:
        old = F.max("temp_c")
        new = F.max_by("new", "line_no")
        grouped = existing_df.unionByName(updates_df, allowMissingColumns=True).groupBy(
            *HOUR_KEY
        )
        return grouped.agg(
            F.coalesce(new, old).alias("temp_c"),
            _merge_action(old, new).alias("action"),
            F.lit(version).alias("version"),
        )

    _merge_partitions(table, updates_df, rejected_df, merge, strict)
    # Partitions that were not rewritten still hold the actions of earlier deliveries.
    action = F.when(F.col("version") == version, F.col("action")).otherwise("kept")
    return table.read().select(*HOUR_KEY, "temp_c", action.alias("action"))


def store_precipitation(
    precipitation: DataFrame, path: str, layout: PartitionLayout = PartitionLayout()
) -> VersionedTable:
    """Store all precipitation rows unchanged, with ``origin`` set to 'archive'."""
    return _create_table(
        precipitation.withColumn("origin", F.lit("archive")), path, layout.by_date()
    )


def replace_precipitation_days(
    table: VersionedTable, lines: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite all existing rows for the station-days in ``lines`` and return the table.

    Amounts are summed per day, so a redelivered day must be replaced in full.
    """
    valid_df, rejected_df = parse_precipitation(lines)
    updates_df = valid_df.select(
        *HOUR_KEY, "precip_mm", F.lit("delivery").alias("origin")
    )
    station_days = checkpoint(updates_df.select("station", "obs_date").distinct())

    def merge(existing_df: DataFrame) -> DataFrame:
        unaffected_df = skew_safe_join(
            existing_df, station_days, ["station", "obs_date"], "left_anti"
        )
        return unaffected_df.unionByName(updates_df, allowMissingColumns=True)

    _merge_partitions(table, station_days, rejected_df, merge, strict)
    return table.read()


def store_stations(
    stations: DataFrame, path: str, layout: PartitionLayout = PartitionLayout()
) -> VersionedTable:
    """Create the station table with one position per station."""
    audit_cols = {"action": F.lit("kept"), "moved_km": F.lit(None).cast("double")}
    return _create_table(
        get_station_positions(stations).withColumns(audit_cols),
        path,
        layout.by_station(),
    )


def merge_stations(
    table: VersionedTable, lines: DataFrame, strict: bool = False
) -> DataFrame:
    """Upsert stations from the numbered lines of a new station file and return the table.

    ``action`` marks inserted and updated stations, and ``moved_km`` is how far updated ones moved.
    """
    valid_df, rejected_df = parse_stations(lines)
    position = F.struct("lat", "lon")
    updates_df = last_positions(valid_df).select("station", position.alias("new"))

    def merge(existing_df: DataFrame) -> DataFrame:
        joined = existing_df.select("station", position.alias("old")).join(
            updates_df, "station", "full"
        )
        action = _merge_action(F.col("old"), F.col("new"))
        distance_km = great_circle_km("old.lat", "old.lon", "new.lat", "new.lon")
        return joined.select(
            "station",
            *(
                F.coalesce("new", "old").getField(name).alias(name)
                for name in ("lat", "lon")
            ),
            action.alias("action"),
            F.when(action == "updated", distance_km).alias("moved_km"),
        )

    _merge_partitions(table, updates_df, rejected_df, merge, strict)
    return table.read()


def _to_monthly_partials(
    temperature: DataFrame, years: YearRange | None, added: bool
) -> DataFrame:
    return filter_valid_readings(temperature, "temp_c", years).select(
        *year_and_month(),
        "station",
        F.lit(1).alias("n_readings"),
        F.lit(int(added)).alias("n_added"),
        F.col("temp_c").alias("total_c"),
    )


def _aggregate_monthly_partials(partials: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_readings", "n_added", "total_c")
    ]
    monthly_totals = partials.groupBy("year", "month", "station").agg(*sum_exprs)
    return monthly_totals.withColumn(
        "avg_temp_c", F.col("total_c") / F.col("n_readings")
    )


def store_monthly_means(
    temperature: DataFrame,
    path: str,
    layout: PartitionLayout = PartitionLayout(),
    years: YearRange | None = MEAN_YEARS,
) -> VersionedTable:
    """Store the monthly-mean report with the counts and totals needed for incremental updates."""
    means = _aggregate_monthly_partials(
        _to_monthly_partials(temperature, years, added=False)
    )
    return _create_table(means, path, layout.by_month(), years=years, ledger=None)


def read_applied_files(table: VersionedTable) -> DataFrame:
    """Return ``file_name, n_lines, content_hash`` for every file applied to the stored means."""
    ledger_path = table.require_latest().notes["ledger"]
    if ledger_path is None:
        return create_small_df(table.spark, [], _LEDGER_SCHEMA)
    return table.spark.read.schema(_LEDGER_SCHEMA).parquet(
        f"{table.path}/{ledger_path}"
    )


def _deduplicate_files(lines: DataFrame) -> DataFrame:
    """Return one row per distinct file in a delivery, with one ``folder`` that contains it."""
    # Summing the hashes is independent of line order, and duplicate lines do not cancel out.
    content_hash = F.sum(F.xxhash64("line").cast("decimal(28,0)")).alias("content_hash")
    files = lines.groupBy("folder", "file_name").agg(
        F.count("*").alias("n_lines"), content_hash
    )
    return files.groupBy(*_FILE_KEY).agg(F.min("folder").alias("folder"))


def refresh_monthly_means(
    table: VersionedTable, lines: DataFrame, strict: bool = False
) -> DataFrame:
    """Incrementally update and return the stored means without rescanning the archive.

    The ledger of applied files is committed atomically with the sums, so redelivered files are
    skipped, even after an interrupted run. Files are identified by name and content, so new
    content under an existing name is still applied. Within a delivery, an optional ``folder``
    column distinguishes files with the same name.
    """
    applied_files = read_applied_files(table)
    years = table.notes()["years"]
    lines = (
        lines if "folder" in lines.columns else lines.withColumn("folder", F.lit(""))
    )
    new_files = checkpoint(
        _deduplicate_files(lines).join(applied_files, _FILE_KEY, "left_anti")
    )
    ledger_path = f"ledger/{uuid.uuid4().hex}"
    applied_files.unionByName(new_files.drop("folder")).write.parquet(
        f"{table.path}/{ledger_path}"
    )
    join_keys = ["folder", "file_name"]
    new_lines = skew_safe_join(
        lines, new_files.select(*join_keys), join_keys, "left_semi"
    )
    valid_df, rejected_df = parse_temperature(new_lines)
    updates_df = _to_monthly_partials(valid_df, years, added=True)

    def merge(existing_df: DataFrame) -> DataFrame:
        return _aggregate_monthly_partials(
            existing_df.drop("avg_temp_c").unionByName(updates_df)
        )

    _merge_partitions(
        table, updates_df, rejected_df, merge, strict, years=years, ledger=ledger_path
    )
    return table.read().drop("total_c")

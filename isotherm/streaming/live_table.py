"""Incremental streaming aggregations with exactly-once semantics that never drop late data.

Readings can arrive years late, so no watermark could bound the streaming state. These queries are
stateless instead: each micro-batch appends its own partial aggregates, so its cost depends only on
its size. Partials are merged on read, and a separate compaction job keeps reads cheap. A job's
directory contains::

    job.json             the aggregation name and the settings from the first run
    lookups/<name>       the static lookup tables from the first run
    partials/<batch>     the partial aggregates of one batch
    snapshots/<batch>    the merged aggregates of all batches up to and including that one
    checkpoint           the Spark checkpoint, which tracks each batch's input
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from isotherm.session import create_small_df
from isotherm.sources.files import HadoopFileSystem
from isotherm.streaming.sinks import append_batch_if_absent, start, write_if_absent


class IncrementalAggregation(NamedTuple):
    """An aggregation computed from partial aggregates. Job settings are passed as keywords."""

    name: str
    combine: Callable[[DataFrame], DataFrame]
    """Merges rows into aggregates with the same columns, regardless of how they were batched."""
    finish: Callable[..., DataFrame]
    """Computes the final result from the merged aggregates and the settings."""
    reduce: Callable[..., DataFrame] | None = None
    """Computes partial aggregates from a batch and the settings, if ``combine`` alone cannot."""


class StateTable:
    """The persisted aggregation state of the streaming job in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._files = HadoopFileSystem(spark)

    def description(self) -> dict[str, Any]:
        """Read the job metadata from ``job.json``."""
        return self._files.read_json(f"{self.folder}/job.json")

    def settings(self) -> dict[str, Any]:
        """Return the config values and lookup tables saved on the job's first run."""
        lookups_dir = f"{self.folder}/lookups"
        names = self._files.names(lookups_dir)
        tables = {
            name: self.spark.read.parquet(f"{lookups_dir}/{name}") for name in names
        }
        return self.description()["settings"] | tables

    def claim(self, metadata: dict[str, Any]) -> None:
        """Register a new job, or validate that the existing job can resume with ``metadata``."""
        if not self._files.exists(f"{self.folder}/job.json"):
            self._files.write_json(f"{self.folder}/job.json", metadata)
        elif (stored_metadata := self.description()) != json.loads(
            json.dumps(metadata)
        ):
            aggregation_name = stored_metadata["fold"]
            settings = stored_metadata["settings"]
            raise ValueError(
                f"{self.folder} holds {aggregation_name} with other settings: {settings}"
            )
        if self._batches("partials") and not self._files.exists(
            f"{self.folder}/checkpoint"
        ):
            # Batch IDs would restart at 0, so new batches would be skipped as duplicates.
            raise ValueError(f"{self.folder} has lost its checkpoint")

    def partials(self) -> DataFrame:
        """Read partial aggregates covering every committed batch exactly once."""
        return self._read(self._current())

    def compact(self, fold: IncrementalAggregation) -> None:
        """Merge all committed batches into a snapshot. Safe to run while the stream is active."""
        if current_paths := self._current():
            path = f"{self.folder}/snapshots/{current_paths[-1].rpartition('/')[2]}"
            write_if_absent(
                self.spark, path, lambda: fold.combine(self._read(current_paths))
            )

    def unused_folders(self) -> list[str]:
        """List directories superseded by the latest snapshot, for a retention policy to remove."""
        latest_snapshot = max(self._batches("snapshots"), default="")
        return [
            f"{self.folder}/{subdir}/{batch}"
            for subdir in ("snapshots", "partials")
            for batch in self._batches(subdir)
            if batch < latest_snapshot
        ]

    def _batches(self, subdir: str) -> list[str]:
        return self._files.names(f"{self.folder}/{subdir}")

    def _current(self) -> list[str]:
        latest_snapshot = max(self._batches("snapshots"), default="")
        uncompacted = [
            f"partials/{batch}"
            for batch in self._batches("partials")
            if batch > latest_snapshot
        ]
        return (
            [f"snapshots/{latest_snapshot}", *uncompacted]
            if latest_snapshot
            else uncompacted
        )

    def _read(self, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.description()["schema"])
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{path}" for path in paths)
        )


def start_incremental_aggregation(
    rows: DataFrame,
    folder: str,
    fold: IncrementalAggregation,
    interval: str | None = None,
    **settings: Any,
) -> StreamingQuery:
    """Start or resume aggregating a stream into the state table in ``folder``.

    ``settings`` holds the config values and lookup tables that the result depends on. The job fails
    to start if the config values differ from the first run. Lookup tables are persisted on the
    first run, and later runs use that copy.
    """
    spark = rows.sparkSession
    state_table = StateTable(rows.sparkSession, folder)

    def aggregate_batch(batch: DataFrame, job_settings: dict[str, Any]) -> DataFrame:
        return (
            fold.reduce(batch, **job_settings) if fold.reduce else fold.combine(batch)
        )

    lookup_names = {
        name for name, value in settings.items() if isinstance(value, DataFrame)
    }
    config_values = {
        name: value for name, value in settings.items() if name not in lookup_names
    }
    schema = aggregate_batch(
        create_small_df(spark, [], rows.schema), settings
    ).schema.toNullable()
    state_table.claim(
        {"fold": fold.name, "settings": config_values, "schema": schema.jsonValue()}
    )
    for name in lookup_names:
        write_if_absent(spark, f"{folder}/lookups/{name}", lambda: settings[name])
    stored_settings = state_table.settings()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch_if_absent(
            spark,
            f"{folder}/partials",
            batch_id,
            lambda: aggregate_batch(batch, stored_settings),
        )

    return start(rows.writeStream.foreachBatch(process_batch), folder, interval)

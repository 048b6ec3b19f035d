"""A versioned Parquet table with atomic partition overwrites.

Overwriting a directory in place leaves a mix of old and new files if the job fails. Instead, rows
are written to a new directory, and a small commit file maps each partition to its location::

    data/<random>/part=<n>/*.parquet
    commits/<version>.json

Readers use the latest commit, so they always see a consistent snapshot. Write cost scales with
the affected partitions. A single writer is assumed.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.session import create_small_df
from isotherm.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version."""

    version: int
    schema: dict
    partition_by: str
    folders: dict[str, str]
    """The data directory of each partition, relative to the table root."""
    changed: list[str]
    """The partitions that this version added, replaced or emptied."""
    notes: dict[str, Any]
    """Custom metadata committed with the data, such as the batch that was applied."""


class VersionedTable:
    """A table at ``path``, partitioned by an integer SQL expression over its columns.

    ``partition_by`` may be left out for a table that exists, and cannot be changed.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark)
        versions = self._files.names(f"{path}/commits")
        self._latest = (
            self._read_commit(int(versions[-1].split(".")[0])) if versions else None
        )
        commit = self._latest
        if commit and partition_by not in (None, commit.partition_by):
            raise ValueError(
                f"{path} is partitioned by {commit.partition_by}, not {partition_by}"
            )
        self.partition_by = partition_by or self.require_latest().partition_by

    def latest(self) -> Commit | None:
        """Return the latest commit, or ``None`` if there are no commits."""
        next_version = self._latest.version + 1 if self._latest else 1
        while self._files.exists(self._commit_path(next_version)):
            self._latest, next_version = (
                self._read_commit(next_version),
                next_version + 1,
            )
        return self._latest

    def require_latest(self) -> Commit:
        """Return the latest commit, raising ``FileNotFoundError`` if the table does not exist."""
        commit = self.latest()
        if commit is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return commit

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata of the latest commit."""
        commit = self.latest()
        return commit.notes if commit else {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally pruned to the given partitions."""
        commit = self.require_latest()
        schema = StructType.fromJson(commit.schema)
        selected = (
            commit.folders.keys()
            if partitions is None
            else commit.folders.keys() & partitions
        )
        paths = [
            f"{self.path}/{commit.folders[partition]}" for partition in sorted(selected)
        ]
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition IDs of ``rows``. The layout bounds the result size."""
        partitions_df = rows.select(F.expr(self.partition_by)).distinct()
        return [str(partition) for (partition,) in partitions_df.collect()]

    def commit(
        self,
        rows: DataFrame,
        replacing: Collection[str] | None = None,
        notes: dict[str, Any] | None = None,
    ) -> Commit:
        """Overwrite the partitions in ``replacing`` (default: the whole table) with ``rows``."""
        return self.publish(self.stage(rows, replacing, notes))

    def stage(
        self,
        rows: DataFrame,
        replacing: Collection[str] | None = None,
        notes: dict[str, Any] | None = None,
    ) -> Commit:
        """Write the data files without publishing them, as the first phase of :meth:`commit`."""
        previous = self.latest()
        new_dirs = self._write(rows)
        previous_dirs = previous.folders if previous else {}
        changed = (
            set(previous_dirs) | set(new_dirs) if replacing is None else set(replacing)
        )
        if unexpected := set(new_dirs) - changed:
            raise ValueError(
                f"rows fall in partitions that are not being replaced: {unexpected}"
            )
        unchanged_dirs = {
            partition: previous_dirs[partition]
            for partition in previous_dirs.keys() - changed
        }
        return Commit(
            version=previous.version + 1 if previous else 1,
            schema=rows.schema.toNullable().jsonValue(),
            partition_by=self.partition_by,
            folders=unchanged_dirs | new_dirs,
            changed=sorted(changed),
            notes=notes or {},
        )

    def publish(self, commit: Commit) -> Commit:
        """Publish a staged commit. Fails if another commit was published after it was staged."""
        self._files.write_json(self._commit_path(commit.version), asdict(commit))
        n_changed = len(commit.changed)
        log.info(
            "%s: version %d changes %d partitions", self.path, commit.version, n_changed
        )
        return commit

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from old versions and uncommitted writes, for cleanup.

        A running job may still be reading or writing one, so delete a directory only after it
        has been listed for a retention period.
        """
        commit = self.latest()
        referenced_dirs = set(commit.folders.values()) if commit else set()
        return [
            f"{self.path}/{directory}"
            for write_id in self._files.names(f"{self.path}/data")
            for directory in self._partition_folders(f"data/{write_id}").values()
            or [f"data/{write_id}"]
            if directory not in referenced_dirs
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _read_commit(self, version: int) -> Commit:
        return Commit(**self._files.read_json(self._commit_path(version)))

    def _write(self, rows: DataFrame) -> dict[str, str]:
        write_dir = f"data/{uuid.uuid4().hex}"
        # Rebalance to coalesce each small partition into one file and split large ones across tasks.
        rebalanced_df = rows.withColumn(
            _PARTITION_COLUMN, F.expr(self.partition_by)
        ).hint("rebalance", _PARTITION_COLUMN)
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.path}/{write_dir}"
        )
        return self._partition_folders(write_dir)

    def _partition_folders(self, write_dir: str) -> dict[str, str]:
        names = self._files.names(f"{self.path}/{write_dir}")
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{write_dir}/{name}"
            for name in names
        }

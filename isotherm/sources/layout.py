"""Partitioning scheme for stored tables. A partition is the smallest unit that is rewritten."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

LAYOUT_CONFIG_KEY = "spark.isotherm.layout"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by time ranges of ``months``, each split into ``buckets`` by station hash.

    Current readings affect only the latest time range, and a station that resends old readings
    affects only its own bucket. Target 1-2 GB per partition, e.g. ``PartitionLayout(1, 64)`` for
    100 TB covering 75 years. The ``by_*`` methods return a SQL expression for a row's integer
    partition ID.
    """

    months: int = 12
    buckets: int = 1

    def __post_init__(self) -> None:
        if min(self.months, self.buckets) < 1:
            raise ValueError(f"spans and buckets are counted from 1: {self}")

    @classmethod
    def of_session(cls, spark: SparkSession) -> PartitionLayout:
        """Parse ``spark.isotherm.layout`` as 'months,buckets', or use the default if unset."""
        config_value = spark.conf.get(LAYOUT_CONFIG_KEY, None)
        return cls(*map(int, config_value.split(","))) if config_value else cls()

    def by_date(self) -> str:
        """Return the partition expression over ``station`` and ``obs_date``.

        Null dates are assigned to a separate time range.
        """
        return self._by_time("year(obs_date)", "month(obs_date)")

    def by_month(self) -> str:
        """Return the equivalent of :meth:`by_date` over ``station``, ``year`` and ``month``."""
        return self._by_time("year", "month")

    def by_station(self) -> str:
        """Return the partition expression for a table with one row per station."""
        return f"pmod(xxhash64(station), {self.buckets})"

    def _by_time(self, year_expr: str, month_expr: str) -> str:
        range_expr = (
            f"coalesce(({year_expr} * 12 + {month_expr} - 1) div {self.months}, -1)"
        )
        return f"{range_expr} * {self.buckets} + {self.by_station()}"

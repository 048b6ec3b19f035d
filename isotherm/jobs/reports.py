"""Climate report jobs that read raw text and write semicolon-delimited output.

A :class:`Report` holds a report's parameters and defines its required inputs, its computation
and its output directories. :func:`report_job` runs a single report.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.calendar import YearRange
from isotherm.functions.numbers import Band
from isotherm.jobs.load import load_input, read_input
from isotherm.operators import reports
from isotherm.operators.ordering import largest_first, largest_period_first
from isotherm.operators.summaries import station_monthly_mean
from isotherm.session import checkpoint, run_concurrently, new_scratch_path
from isotherm.sources.delivery import run_with_quarantine
from isotherm.sources.files import HadoopFileSystem
from isotherm.sources.reports import write_report


class Report(ABC):
    """Base class for a parameterized report."""

    inputs: ClassVar[tuple[str, ...]] = ("temperature",)

    @property
    def reads_twice(self) -> bool:
        """Whether :meth:`rows` scans its inputs twice, making them worth materializing."""
        return False

    @abstractmethod
    def rows(self, *tables: DataFrame) -> DataFrame:
        """Compute the report from the typed tables listed in :attr:`inputs`."""

    @abstractmethod
    def folders(self, rows: DataFrame) -> dict[str, DataFrame]:
        """Map each output directory name to its rows, in output order."""

    def write(self, tables: Mapping[str, DataFrame], output: str) -> DataFrame:
        """Compute the report once, write its directories under ``output`` and return it."""
        report_df = checkpoint(self.rows(*(tables[kind] for kind in self.inputs)))
        outputs = self.folders(report_df)
        writers = [
            partial(write_report, outputs[name], f"{output}/{name}") for name in outputs
        ]
        run_concurrently(report_df.sparkSession, *writers)
        return report_df


@dataclass(frozen=True)
class YearlyExtremes(Report):
    """Yearly temperature extremes.

    Writes ``year;station;temp_c`` to ``max`` and ``min``, warmest first. Reports one station per
    year, or every reading tied for the extreme if ``keep_ties`` is set.
    """

    years: YearRange | None = reports.REPORT_YEARS
    keep_ties: bool = False

    @property
    def reads_twice(self) -> bool:
        return self.keep_ties

    def rows(self, temperature: DataFrame) -> DataFrame:
        extremes_fn = (
            reports.readings_at_yearly_extremes
            if self.keep_ties
            else reports.yearly_extremes
        )
        return extremes_fn(temperature, self.years)

    def folders(self, rows: DataFrame) -> dict[str, DataFrame]:
        sort_fn = largest_first if self.keep_ties else largest_period_first
        return {
            kind: sort_fn(rows.filter(F.col("kind") == kind).drop("kind"), "temp_c")
            for kind in ("max", "min")
        }


@dataclass(frozen=True)
class MonthlyCounts(Report):
    """Monthly counts of readings and stations above a temperature threshold.

    Writes ``year;month;count`` to ``readings`` and ``stations``, highest count first.
    """

    years: YearRange | None = reports.REPORT_YEARS
    threshold: float = reports.WARM_THRESHOLD_C
    inclusive: bool = False

    def rows(self, temperature: DataFrame) -> DataFrame:
        return reports.compute_monthly_warm_counts(
            temperature, self.threshold, self.inclusive, self.years
        )

    def folders(self, rows: DataFrame) -> dict[str, DataFrame]:
        return {
            folder: largest_period_first(
                rows.select("year", "month", count_col), count_col
            )
            for folder, count_col in (
                ("readings", "n_readings"),
                ("stations", "n_stations"),
            )
        }


@dataclass(frozen=True)
class StationMonthlyMean(Report):
    """Monthly mean temperature per station.

    Writes ``year;month;station;avg_temp_c`` to ``means``. Sorting is optional because this is the
    only report whose size scales with the station network.
    """

    years: YearRange | None = reports.MEAN_YEARS
    warmest_first: bool = True

    def rows(self, temperature: DataFrame) -> DataFrame:
        return station_monthly_mean(temperature, self.years)

    def folders(self, rows: DataFrame) -> dict[str, DataFrame]:
        return {
            "means": largest_first(rows, "avg_temp_c") if self.warmest_first else rows
        }


@dataclass(frozen=True)
class WarmWetStations(Report):
    """Stations whose maximum temperature and daily precipitation fall within the given ranges.

    Writes ``station;max_temp_c;max_daily_precip_mm`` to ``stations``, wettest first.
    """

    inputs = ("temperature", "precipitation")

    temp_band: Band = reports.TEMPERATURE_BAND_C
    precip_band: Band = reports.PRECIPITATION_BAND_MM
    inclusive: bool = True

    def rows(self, temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
        return reports.warm_wet_stations(
            temperature, precipitation, self.temp_band, self.precip_band, self.inclusive
        )

    def folders(self, rows: DataFrame) -> dict[str, DataFrame]:
        return {"stations": largest_first(rows, "max_daily_precip_mm")}


@dataclass(frozen=True)
class RegionalPrecipitation(Report):
    """Average monthly precipitation for one region.

    Writes ``year;month;avg_precip_mm`` to ``months``, wettest first.
    """

    inputs = ("precipitation", "region")

    years: YearRange | None = reports.PRECIPITATION_YEARS
    count_repeats: bool = False

    def rows(self, precipitation: DataFrame, members: DataFrame) -> DataFrame:
        return reports.regional_monthly_precipitation(
            precipitation, members, self.years, self.count_repeats
        )

    def folders(self, rows: DataFrame) -> dict[str, DataFrame]:
        return {"months": largest_period_first(rows, "avg_precip_mm")}


STANDARD_REPORTS: dict[str, Report] = {
    "yearly_extremes_job": YearlyExtremes(),
    "yearly_extremes_with_ties_job": YearlyExtremes(keep_ties=True),
    "monthly_counts_above_job": MonthlyCounts(),
    "monthly_counts_at_least_job": MonthlyCounts(inclusive=True),
    "station_monthly_mean_all_years_job": StationMonthlyMean(
        years=None, warmest_first=False
    ),
    "station_monthly_mean_job": StationMonthlyMean(),
    "warm_wet_stations_inclusive_job": WarmWetStations(),
    "warm_wet_stations_exclusive_job": WarmWetStations(inclusive=False),
    "regional_monthly_precipitation_job": RegionalPrecipitation(),
    "regional_monthly_precipitation_joined_job": RegionalPrecipitation(
        count_repeats=True
    ),
}


def report_job(
    spark: SparkSession,
    report: Report,
    paths: Mapping[str, str],
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Run a report on the text files in ``paths`` (keyed by input kind), writing a new directory.

    Malformed lines go to ``<output>/quarantine/<kind>``. If ``strict``, any malformed line fails
    the job before anything is written.
    """
    HadoopFileSystem(spark).require_absent(output)
    quarantine_paths = {kind: f"{output}/quarantine/{kind}" for kind in report.inputs}
    if report.reads_twice:
        materialized = {
            kind: load_input(
                spark,
                kind,
                paths[kind],
                new_scratch_path(spark, kind),
                quarantine_path,
                strict,
            )
            for kind, quarantine_path in quarantine_paths.items()
        }
        return report.write(materialized, output)
    parsed = {kind: read_input(spark, kind, paths[kind]) for kind in report.inputs}
    tables = {kind: parsed[kind].rows for kind in parsed}
    rejected = {quarantine_paths[kind]: parsed[kind].rejected for kind in parsed}
    return run_with_quarantine(rejected, strict, lambda: report.write(tables, output))

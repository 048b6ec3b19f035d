"""Run the raw-text jobs on a delivery stored as line tables in a data directory.

The jobs read files, so the line tables are first exported back to text files.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from isotherm.jobs import forecast, load, models, run_all
from isotherm.jobs.reports import STANDARD_REPORTS, report_job
from isotherm.plans.inputs import TRAINING_END
from isotherm.session import run_concurrently, new_scratch_path
from isotherm.sources.delivery import INPUT_KINDS
from isotherm.sources.lines import export_lines
from isotherm.sources.warehouse import read_table

LINE_TABLES = {
    "temperature": "temperature_lines",
    "precipitation": "precipitation_lines",
    "stations": "station_lines",
    "region": "region_lines",
}


def unpack(spark: SparkSession, data_dir: str, kinds: Iterable[str]) -> str:
    """Export line tables as text, one subdirectory per kind, and return the new directory."""
    delivery_dir = new_scratch_path(spark, "delivery")

    def export_table(kind: str) -> None:
        lines = read_table(spark, data_dir, LINE_TABLES[kind])
        export_lines(
            lines, f"{delivery_dir}/{kind}", keep_order=INPUT_KINDS[kind].order_matters
        )

    run_concurrently(spark, *(partial(export_table, kind) for kind in kinds))
    return delivery_dir


def _run_load_job(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    delivery_dir = unpack(spark, data_dir, [kind])
    return load.load_job(
        spark, kind, f"{delivery_dir}/{kind}", new_scratch_path(spark, kind)
    )


def _run_report_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    report = STANDARD_REPORTS[name]
    delivery_dir = unpack(spark, data_dir, report.inputs)
    input_paths = {kind: f"{delivery_dir}/{kind}" for kind in report.inputs}
    return report_job(spark, report, input_paths, new_scratch_path(spark, name))


def read_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the temperature files into a typed table, quarantining malformed lines."""
    return _run_load_job(spark, data_dir, "temperature")


def read_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the precipitation files into a typed table, quarantining malformed lines."""
    return _run_load_job(spark, data_dir, "precipitation")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station file into a position lookup, keeping the last valid line per station."""
    return _run_load_job(spark, data_dir, "stations")


def read_region_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one region's member list with an occurrence count per station."""
    return _run_load_job(spark, data_dir, "region")


def validate_input_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered line that would fail a strict job, with its location and reason."""
    sources = {
        table: (kind, read_table(spark, data_dir, table))
        for kind, table in LINE_TABLES.items()
    }
    return load.validation_job(sources, new_scratch_path(spark, "quarantine"))


def yearly_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly maximum and minimum temperatures for 1950-2014, with one station for each."""
    return _run_report_job(spark, data_dir, "yearly_extremes_job")


def yearly_extremes_with_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly maximum and minimum temperatures for 1950-2014, including all tied readings."""
    return _run_report_job(spark, data_dir, "yearly_extremes_with_ties_job")


def monthly_counts_above_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and distinct stations above 10 degrees in each month of 1950-2014."""
    return _run_report_job(spark, data_dir, "monthly_counts_above_job")


def monthly_counts_at_least_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and distinct stations at 10 degrees or more in each month of 1950-2014."""
    return _run_report_job(spark, data_dir, "monthly_counts_at_least_job")


def station_monthly_mean_all_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's monthly mean temperature for all available years."""
    return _run_report_job(spark, data_dir, "station_monthly_mean_all_years_job")


def station_monthly_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's monthly mean temperature for 1960-2014, written in descending order."""
    return _run_report_job(spark, data_dir, "station_monthly_mean_job")


def warm_wet_stations_inclusive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations with maxima of 25-30 degrees and 100-200 mm per day (inclusive bounds)."""
    return _run_report_job(spark, data_dir, "warm_wet_stations_inclusive_job")


def warm_wet_stations_exclusive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations with maxima of 25-30 degrees and 100-200 mm per day (exclusive bounds)."""
    return _run_report_job(spark, data_dir, "warm_wet_stations_exclusive_job")


def regional_monthly_precipitation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one region's mean monthly precipitation for 1993-2016, deduplicating members."""
    return _run_report_job(spark, data_dir, "regional_monthly_precipitation_job")


def regional_monthly_precipitation_joined_job(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Report one region's mean monthly precipitation for 1993-2016, keeping duplicate members."""
    return _run_report_job(spark, data_dir, "regional_monthly_precipitation_joined_job")


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ten reports on the delivery and return their row counts."""
    delivery_dir = unpack(spark, data_dir, ["temperature", "precipitation", "region"])
    return run_all.run_reports(spark, delivery_dir, new_scratch_path(spark, "reports"))


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the default date and place from a 5% sample with both kernel and tree methods."""
    delivery_dir = unpack(spark, data_dir, ["temperature", "stations"])
    output_path = new_scratch_path(spark, "forecast")
    return forecast.forecast_job(
        spark, f"{delivery_dir}/temperature", f"{delivery_dir}/stations", output_path
    )


def train_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both tree models on the delivery and record fit metrics and feature importances."""
    delivery_dir = unpack(spark, data_dir, ["temperature", "stations"])
    paths = (
        f"{delivery_dir}/temperature",
        f"{delivery_dir}/stations",
        new_scratch_path(spark, "models"),
    )
    return models.train_from_text(spark, *paths, TRAINING_END)

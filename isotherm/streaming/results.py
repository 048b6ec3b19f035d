"""Read the results and compact the state of incremental aggregation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.streaming import forecast, reports
from isotherm.streaming.live_table import IncrementalAggregation, StateTable

_AGGREGATIONS_BY_NAME = {
    agg.name: agg for agg in (*reports.FOLDS, *forecast.AGGREGATIONS)
}


def _open_state_table(
    spark: SparkSession, folder: str
) -> tuple[StateTable, IncrementalAggregation]:
    table = StateTable(spark, folder)
    return table, _AGGREGATIONS_BY_NAME[table.description()["fold"]]


def read_result(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of the job in ``folder`` as of its last committed batch."""
    table, aggregation = _open_state_table(spark, folder)
    return aggregation.finish(aggregation.combine(table.partials()), **table.settings())


def compact(spark: SparkSession, folder: str) -> list[str]:
    """Merge the job's existing batches into one snapshot and return the superseded folders."""
    table, aggregation = _open_state_table(spark, folder)
    table.compact(aggregation)
    return table.unused_folders()

"""Tests that catalog queries match their reference SQL, where one is defined."""

import importlib

import pytest

from isotherm import cli
from isotherm.plans import catalog
from isotherm.sources.layout import LAYOUT_CONFIG_KEY, PartitionLayout
from tests.support import assert_same_rows, configured, run_sql, write_tables

QUERIES = catalog.queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Queries that choose between a broadcast join and a salted join based on input size.
SIZE_CHECKED = [
    "forecast_history",
    "forecast_kernel_instant",
    "join_station_coordinates",
    "kernel_backtest",
    "nearest_stations",
    "readings_of_listed_region",
    "refresh_station_monthly_mean",
    "regional_monthly_precipitation_joined",
    "replace_precipitation_days",
    "station_distances",
    "station_sites",
    "stream_latest_readings",
    "suspect_readings",
]

WRITE_QUERIES = [
    "refresh_station_monthly_mean",
    "replace_precipitation_days",
    "upsert_stations",
    "upsert_temperature",
]


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, SQL[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_small_dataset(spark, small_dir, name):
    assert_same_rows(QUERIES[name](spark, small_dir), run_sql(small_dir, SQL[name]))


@pytest.mark.parametrize("name", SIZE_CHECKED)
def test_matches_sql_with_broadcast_disabled(spark, awkward_dir, no_broadcast, name):
    assert_same_rows(QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, SQL[name]))


@pytest.mark.parametrize("name", WRITE_QUERIES)
def test_matches_sql_with_custom_partition_layout(spark, awkward_dir, name):
    with configured(spark, LAYOUT_CONFIG_KEY, "120,2"):
        assert PartitionLayout.of_session(spark) == PartitionLayout(
            months=120, buckets=2
        )
        assert_same_rows(
            QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, SQL[name])
        )


@pytest.mark.parametrize(
    "name",
    [
        *(name for name in QUERIES if name not in SQL and name != "forecast_job"),
        "clean_temperature_job",
        "forecast_kernel_product",
        "nearest_stations",
        "rainstorm_events",
        "read_stations",
        "read_temperature",
        "refresh_station_monthly_mean",
        "sort_descending",
        "sql_report_job",
        "station_sites",
        "stream_load_temperature",
        "stream_warm_wet_stations",
        "upsert_temperature",
        "yearly_extremes_job",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).collect() == []


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())


def test_cli_lists_all_queries(capsys):
    cli.main(["queries"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)

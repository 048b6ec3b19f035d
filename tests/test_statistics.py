"""Tests that samples, sketches and model fits match exact results within their error bounds."""

import math
from datetime import date

import numpy as np
import pytest

from isotherm.forecast.linear import TERMS
from isotherm.operators.readings import sample_rows
from isotherm.operators.zones import assign_climate_zones
from isotherm.plans import archive, climate, inputs, models
from isotherm.plans.inputs_sql import (
    EXACT_TOTAL,
    HISTORY,
    MEMBERS,
    PRECIPITATION,
    TEMPERATURE,
)
from isotherm.plans.reports_sql import REPORT_YEARS, STATION_MONTHLY_MEAN_ALL_YEARS
from isotherm.session import create_small_df
from tests.support import READING_SCHEMA, assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_to_pandas(data_dir, sql):
    return run_sql(data_dir, sql).to_pandas(date_as_object=False)


def test_sample_is_uniform_and_independent_of_partitioning(spark, medium_dir):
    sample_pdf = archive.sample_readings(spark, medium_dir).toPandas()
    high_volume_stations_sql = (
        "SELECT station, count(*) n FROM temperature GROUP BY 1 HAVING n > 999"
    )
    counts_pdf = query_to_pandas(medium_dir, high_volume_stations_sql)
    for n, n_sampled in [
        (n, (sample_pdf.station == station).sum())
        for station, n in counts_pdf.dropna().values
    ]:
        assert abs(n_sampled - 0.05 * n) <= 0.002 * n + 1.5 * math.sqrt(n)
    readings_df = inputs.temperature(spark, medium_dir)
    shuffled_df = readings_df.repartition(7)
    assert collect_sorted_rows(sample_rows(shuffled_df)) == collect_sorted_rows(
        sample_rows(readings_df)
    )
    assert collect_sorted_rows(sample_rows(shuffled_df, seed=1)) != collect_sorted_rows(
        sample_rows(shuffled_df)
    )


def test_approx_station_counts_are_within_tolerance(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"""SELECT period, count(*), count(DISTINCT station)
            FROM (SELECT station, unnest([strftime(obs_date, '%Y-%m'), strftime(obs_date, '%Y'),
                                          'all']) AS period
                  FROM {TEMPERATURE} WHERE {REPORT_YEARS} AND temp_c > 10) GROUP BY 1 ORDER BY 1""",
    )
    assert collect_sorted_rows(
        archive.approx_monthly_station_counts(spark, data_dir)
    ) == [
        (period, n_readings, pytest.approx(n_stations, rel=0.05, abs=2))
        for period, n_readings, n_stations in zip(*exact_counts.to_pydict().values())
    ]


def assert_percentiles(result, groups, probabilities, relative_error):
    assert len(result) == len(groups)
    for row in result:
        key = tuple(row[:-4])
        n = row[-4]
        estimates = row[-3:]
        values = groups.get_group(key).to_numpy()
        assert n == len(values)
        for probability, estimate in zip(probabilities, estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + relative_error) * n
            assert (values <= estimate).sum() >= (probability - relative_error) * n


def test_temperature_percentiles(spark, data_dir):
    readings_sql = (
        f"SELECT station, month(obs_date) AS month, temp_c FROM {TEMPERATURE}"
    )
    groups = (
        query_to_pandas(data_dir, readings_sql).groupby(["station", "month"]).temp_c
    )
    result = archive.approx_temperature_percentiles(spark, data_dir).collect()
    assert_percentiles(result, groups, (0.05, 0.5, 0.95), 0.01)


def test_wet_day_percentiles(spark, data_dir):
    wet_days_pdf = query_to_pandas(
        data_dir,
        f"""SELECT region_name, station, obs_date, CAST({EXACT_TOTAL} AS DOUBLE) AS mm
            FROM {PRECIPITATION} JOIN {MEMBERS} USING (station) GROUP BY ALL HAVING mm > 0""",
    )
    result = archive.approx_wet_day_percentiles(spark, data_dir).collect()
    assert_percentiles(
        result, wet_days_pdf.groupby(["region_name"]).mm, (0.5, 0.9, 0.99), 0.002
    )


def test_climate_zone_clustering_converges(spark, data_dir):
    result_df = climate.station_climate_zones(spark, data_dir)
    features_sql = f"""
        SELECT station, avg(departure) AS warmth_c, stddev_pop(departure) AS spread_c
        FROM (SELECT station, temp_c - avg(temp_c) OVER (PARTITION BY month(obs_date)) AS departure
              FROM {TEMPERATURE}) GROUP BY station"""
    assert_same_rows(result_df.drop("zone_id"), run_sql(data_dir, features_sql))
    zones_pdf = result_df.toPandas()
    points = zones_pdf[["warmth_c", "spread_c"]].to_numpy()
    centroids = zones_pdf.groupby("zone_id")[["warmth_c", "spread_c"]].mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.warmth_c.is_monotonic_increasing
    )
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == zones_pdf.zone_id).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("n_distinct", [1, 3, 5])
def test_low_cardinality_input_gets_one_zone_per_distinct_value(spark, n_distinct):
    values = [0.0] * 200 + [float(2**n) for n in range(1, n_distinct)]
    rows = [(str(n), date(2013, 7, 1), 6, value) for n, value in enumerate(values)]
    zones = (
        assign_climate_zones(create_small_df(spark, rows, READING_SCHEMA))
        .orderBy("warmth_c")
        .collect()
    )
    assert [row.zone_id for row in zones] == [1] * 200 + list(range(2, n_distinct + 1))


def test_station_adjusted_series_converges(spark, data_dir):
    result_df = climate.station_adjusted_series(spark, data_dir)
    means_df = result_df.select("year", "month", "station", "avg_temp_c")
    assert_same_rows(means_df, run_sql(data_dir, STATION_MONTHLY_MEAN_ALL_YEARS))
    result_pdf = result_df.toPandas()
    by_month = result_pdf.groupby(["year", "month"])
    by_station = result_pdf.groupby("station")
    reconstructed_means = (
        result_pdf.network_temp_c + result_pdf.station_offset_c + result_pdf.residual_c
    )
    np.testing.assert_allclose(reconstructed_means, result_pdf.avg_temp_c, atol=1e-9)
    assert (
        by_month.network_temp_c.nunique().max()
        == by_station.station_offset_c.nunique().max()
        == 1
    )
    assert by_month.residual_c.mean().abs().max() <= 0.0101
    assert by_station.residual_c.mean().abs().max() < 1e-9
    assert abs(by_station.station_offset_c.first().mean()) < 1e-9


def build_regression_inputs(data_dir):
    pdf = query_to_pandas(
        data_dir, f"FROM {HISTORY} WHERE obs_date < DATE '2013-07-04'"
    )
    annual_angle = 2 * np.pi * pdf.obs_date.dt.dayofyear / 365
    diurnal_angle = 2 * np.pi * pdf.obs_hour / 24
    linear_terms = [
        np.ones(len(pdf)),
        pdf.lat - 60,
        pdf.lon - 18,
        pdf.obs_date.dt.year - 2000,
    ]
    harmonic_terms = [
        trig_fn(angle)
        for angle in (annual_angle, diurnal_angle)
        for trig_fn in (np.sin, np.cos)
    ]
    return np.column_stack([*linear_terms, *harmonic_terms]), pdf.temp_c.to_numpy()


def test_linear_baseline_matches_least_squares_fit(spark, data_dir):
    coefficients = dict(models.fit_linear_baseline(spark, data_dir).collect())
    expected = np.linalg.lstsq(*build_regression_inputs(data_dir))[0]
    assert [coefficients[term] for term in TERMS] == pytest.approx(expected, abs=1e-8)

"""Test the analyses on small synthetic datasets with known results."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from isotherm import cli
from isotherm.forecast import kernel
from isotherm.forecast.targets import Place, at_hours
from isotherm.operators import grid, indices, quality, sites, stations, storms, zones
from isotherm.operators.summaries import daily_precipitation
from isotherm.plans import inputs, steps
from isotherm.session import create_small_df
from isotherm.sources.warehouse import SCHEMAS
from tests.support import (
    POSITION_SCHEMA,
    READING_SCHEMA,
    read_report_lines,
    collect_sorted_rows,
    write_lines,
    write_tables,
)

PRECIPITATION_SCHEMA = "station string, obs_date date, precip_mm double"
RECEIVED_AT = datetime(2013, 8, 1)


def july(day):
    return date(2013, 7, day)


def test_return_levels_are_accurate_for_partial_and_full_years(spark):
    # One day in ten exceeds 40 mm; the excess is exponentially distributed with a mean of 8 mm.
    excess = -8 * np.log((np.arange(7300) + 0.5) / 7300)
    totals = (
        np.random.default_rng(1).permutation([*(40 + excess), *[0.0] * 65_700]).tolist()
    )
    rows = [
        (f"{region} {n // n_days}", date(2001, 1, 1) + timedelta(n % n_days), total)
        for region, n_days in (("fragments", 50), ("years", 365))
        for n, total in enumerate(totals)
    ]
    region_stations = [(id, id.split()[0]) for id in {row[0] for row in rows}]
    levels_df = indices.estimate_precipitation_return_levels(
        create_small_df(spark, rows, PRECIPITATION_SCHEMA),
        create_small_df(spark, region_stations, SCHEMAS["region_stations"]),
    )
    partial_years, full_years = collect_sorted_rows(levels_df)
    assert partial_years[1:] == pytest.approx(full_years[1:])
    expected = [40 + 8 * math.log(36.525 * period) for period in (10, 50, 100)]
    assert full_years[3:] == pytest.approx(expected, rel=0.01)


def test_ten_year_return_level_is_exceeded_about_once_per_decade(spark, large_dir):
    precipitation_df = inputs.precipitation(spark, large_dir)
    region_stations_df = inputs.members(spark, large_dir)
    levels_df = indices.estimate_precipitation_return_levels(
        precipitation_df, region_stations_df
    )
    daily_df = (
        daily_precipitation(precipitation_df)
        .join(region_stations_df, "station")
        .join(levels_df, "region_name")
    )
    assert (
        7
        < daily_df.count()
        / 365.25
        / daily_df.filter("precip_mm > once_in_10_years_mm").count()
        < 14
    )


def test_temperature_indices_count_only_observed_nights_and_daytimes(spark):
    readings = [("noon", july(1), 12, 26.0), ("noon", july(2), 12, -1.0)]
    readings += [("night", july(1), 3, 21.0), ("night", july(2), 22, -1.0)]
    indices_df = indices.compute_temperature_indices(
        create_small_df(spark, readings, READING_SCHEMA)
    )
    columns = "station n_nights tropical_nights n_daytimes ice_days frost_days summer_days".split()
    assert collect_sorted_rows(indices_df.select(*columns, "heating_degree_days")) == [
        ("night", 2, 1, 0, 0, 1, 0, 18.0),
        ("noon", 0, 0, 2, 1, 1, 1, 18.0),
    ]


def test_season_and_hour_weights_do_not_require_position(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, temperature=[("unlocated", july(3), 22, 1.0, RECEIVED_AT)]
    )
    assert steps.season_weights(spark, data_dir).first().w_season == pytest.approx(
        math.exp(-0.01)
    )
    assert steps.hour_weights(spark, data_dir).first().w_hour == pytest.approx(
        math.exp(-1)
    )


def test_wet_or_missing_day_ends_dry_spell(spark):
    amounts = [(1, 0.0), (2, 0.9), (3, 0.5), (3, 0.5), (4, 0.0), (6, 0.0)]
    precipitation_df = create_small_df(
        spark, [("1", july(day), mm) for day, mm in amounts], PRECIPITATION_SCHEMA
    )
    spells_df = indices.find_dry_spells(precipitation_df).select("start_date", "n_days")
    assert collect_sorted_rows(spells_df) == [(july(1), 2), (july(4), 1), (july(6), 1)]


def test_sensor_ceiling_requires_maximum_on_five_distinct_dates(spark):
    readings = [("stuck", july(day), 12, 30.0) for day in range(1, 6)]
    readings += [("four dates", july(1 + n % 4), n, 30.0) for n in range(9)]
    readings += [("beaten", july(day), 12, 30.0 + (day == 9)) for day in range(1, 10)]
    ceilings_df = quality.detect_sensor_ceilings(
        create_small_df(spark, readings, READING_SCHEMA)
    )
    assert collect_sorted_rows(ceilings_df) == [("stuck", 30.0, 5, july(1), july(5))]


def test_oversampled_day_biases_monthly_mean(spark):
    readings = [
        *(("1", july(1), hour, 20.0) for hour in range(3)),
        ("1", july(2), 0, 8.0),
    ]
    bias_df = quality.compute_sampling_bias(
        create_small_df(spark, readings, READING_SCHEMA)
    )
    assert collect_sorted_rows(bias_df) == [("1", 2013, 7, 2, 17.0, 14.0, 3.0)]


def test_unlocated_stations_are_classified_by_cause(spark):
    readings_df = create_small_df(
        spark, [(id, july(1), 0, 1.0) for id in ("1", "1 ", "2", "3")], READING_SCHEMA
    )
    stations_df = create_small_df(
        spark, [("1", 60.0, 15.0), ("2", 160.0, 15.0)], POSITION_SCHEMA
    )
    assert collect_sorted_rows(
        stations.find_unlocated_stations(readings_df, stations_df)
    ) == [
        ("1 ", 1, "padded_id"),
        ("2", 1, "bad_position"),
        ("3", 1, "unregistered"),
    ]


def test_area_weighted_mean_and_neighbour_departures_for_colocated_stations(spark):
    # A cell around latitude 60 has half the area of one around the equator.
    samples = {
        "a": (60.01, 9.0),
        "b": (60.01, 10.0),
        "c": (60.01, 14.0),
        "d": (0.01, 29.0),
    }
    readings_df = create_small_df(
        spark,
        [(id, july(1), 0, temp_c) for id, (_, temp_c) in samples.items()],
        READING_SCHEMA,
    )
    positions_df = create_small_df(
        spark, [(id, lat, 0.0) for id, (lat, _) in samples.items()], POSITION_SCHEMA
    )
    (mean,) = collect_sorted_rows(
        grid.compute_area_weighted_mean(readings_df, positions_df, grid.Grid(0.1, 0.1))
    )
    assert mean == pytest.approx((2013, 7, 2, 4, (11 + 2 * 29) / 3), abs=0.01)
    departures_df = grid.compute_neighbour_departures(readings_df, positions_df).select(
        "station", "departure_c"
    )
    assert collect_sorted_rows(departures_df) == [("a", -3.0), ("b", -1.5), ("c", 4.5)]


def test_frost_probability_is_weighted_fraction_below_zero(spark):
    readings = [("1", july(3), 2, value) for value in (-0.1, 0.0, 5.0, 9.0)]
    positions_df = create_small_df(spark, [("1", 60.0, 18.0)], POSITION_SCHEMA)
    targets_df = at_hours(Place().as_table(spark), [4])
    probabilities_df = kernel.estimate_probability_below(
        create_small_df(spark, readings, READING_SCHEMA), positions_df, targets_df
    )
    assert probabilities_df.first().chance == pytest.approx(0.25)


def test_rainstorm_links_heavy_rain_within_one_day_and_100_km(spark):
    positions = [("a", 60.0, 15.0), ("b", 60.8, 15.0), ("c", 61.6, 15.0)]
    daily_totals = [("a", 1, 20.0), ("b", 2, 30.0), ("c", 3, 30.0), ("c", 4, 19.9)]
    daily_totals += [("c", 5, 21.0), ("a", 5, 22.0), ("unknown", 5, 90.0)]
    precipitation_df = create_small_df(
        spark,
        [(id, july(day), mm) for id, day, mm in daily_totals],
        PRECIPITATION_SCHEMA,
    )
    assert collect_sorted_rows(
        storms.rainstorm_events(
            precipitation_df, create_small_df(spark, positions, POSITION_SCHEMA)
        )
    ) == [
        ("a", july(5), 22.0, july(5), july(5), 1, 1),
        ("b", july(2), 30.0, july(1), july(3), 3, 3),
        ("c", july(5), 21.0, july(5), july(5), 1, 1),
    ]


def test_raises_when_iteration_limit_is_reached(spark, small_dir, monkeypatch):
    monkeypatch.setattr(zones, "_MAX_ITERATIONS", 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        zones.assign_climate_zones(inputs.temperature(spark, small_dir))
    monkeypatch.setattr(sites, "_DEEPEST_LEVEL", 0)
    with pytest.raises(RuntimeError, match="neither linked nor apart"):
        sites.station_sites(inputs.positions(spark, small_dir))


def test_cli_cleans_archive(spark, tmp_path):
    rows = [
        ("1", july(day), hour, 10.0 + hour, RECEIVED_AT)
        for day in range(1, 6)
        for hour in (0, 1)
    ]
    rows += [
        rows[0],
        ("1", july(9), 0, 40.0, RECEIVED_AT),
        ("1", july(9), None, 10.0, RECEIVED_AT),
    ]
    data_dir = write_tables(tmp_path, temperature=rows)
    output_dir = f"{tmp_path}/out"
    cli.main(f"clean --data {data_dir} --output {output_dir}".split(), spark)
    counts = dict(spark.read.parquet(f"{output_dir}/counts").drop("station").collect())
    assert counts == {
        "clean": 5,
        "ceiling": 5,
        "superseded": 1,
        "spike": 1,
        "incomplete": 1,
    }
    assert collect_sorted_rows(inputs.temperature(spark, output_dir)) == rows[:10:2]


def test_cli_runs_sql_and_writes_no_output_for_invalid_query(spark, tmp_path):
    def run_sql_command(*args):
        cli.main(
            ["sql", "--data", data_dir, "--output", f"{tmp_path}/out", *args], spark
        )

    data_dir = write_tables(
        tmp_path, stations=[("1", 60.0, 15.0, None), ("2", 61.0, 15.0, None)]
    )
    for invalid_query, error in (
        ("SELEC 1", "PARSE"),
        ("SELECT * FROM nowhere", "NOT_FOUND"),
    ):
        with pytest.raises(Exception, match=error):
            run_sql_command("--query", invalid_query)
        assert not (tmp_path / "out").exists()
    query_path = write_lines(
        tmp_path / "q.sql", "SELECT station, lat", "FROM stations ORDER BY -lat;"
    )
    run_sql_command("--file", query_path)
    assert read_report_lines(tmp_path / "out") == ["2;61.0", "1;60.0"]
    with pytest.raises(FileExistsError):
        run_sql_command("--query", "SELECT 1")

"""Compare nearest stations, sites and the forecast lattice with brute force at edge cases."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from isotherm.forecast.kernel import compute_kernel_totals
from isotherm.forecast.lattice import (
    approximate_product_forecast,
    explode_to_lattice_nodes,
)
from isotherm.forecast.targets import TARGET_KEY, is_valid_request
from isotherm.operators.components import connected_components
from isotherm.operators.nearest import nearest_stations
from isotherm.operators.sites import station_sites
from isotherm.plans import inputs, kernels
from isotherm.session import create_small_df
from tests.support import (
    POSITION_SCHEMA,
    READING_SCHEMA,
    distance_km,
    collect_sorted_rows,
)

REQUEST_SCHEMA = "target_id bigint, target_lat double, target_lon double"
EDGE_CASE_POSITIONS = [(59.0, 18.0), (0.0, 180.0), (90.0, 0.0), (-89.5, 40.0)]


def generate_nearby_points(rng, centre, degrees, n):
    """Yield n random positions around a centre, wrapping at the poles and the antimeridian."""
    lon_scale = 90 / degrees if abs(centre[0]) > 89 else 1
    for _ in range(n):
        lat = centre[0] + rng.uniform(-degrees, degrees)
        lon = centre[1] + rng.uniform(-degrees, degrees) * lon_scale
        if abs(lat) > 90:
            lat = math.copysign(180, lat) - lat
            lon = lon + 180
        yield lat, (lon + 180) % 360 - 180


def assign_ids(points):
    return [(str(index), *point) for index, point in enumerate(points)]


def test_nearest_stations_match_brute_force(spark):
    rng = random.Random(1)
    points = [
        p
        for centre in EDGE_CASE_POSITIONS
        for p in generate_nearby_points(rng, centre, 3, 60)
    ]
    stations = assign_ids(
        [
            *points,
            *generate_nearby_points(rng, (59.0, 18.0), 0.001, 200),
            *[(58.0, 17.0)] * 150,
        ]
    )
    targets = [
        p
        for centre in EDGE_CASE_POSITIONS
        for p in generate_nearby_points(rng, centre, 5, 15)
    ]
    targets += [
        *generate_nearby_points(rng, (59.0, 18.0), 0.002, 15),
        (58.0, 17.0),
        (-59.0, -162.0),
        (20.0, -70.0),
    ]
    requests = [(target_id, *position) for target_id, position in enumerate(targets)]
    nearest_df = nearest_stations(
        create_small_df(spark, requests, REQUEST_SCHEMA),
        create_small_df(spark, stations, POSITION_SCHEMA),
    )
    expected = [
        (target_id, rank, station)
        for target_id, *position in requests
        for rank, (_, station) in enumerate(
            sorted((distance_km(*position, lat, lon), id) for id, lat, lon in stations)[
                :3
            ],
            start=1,
        )
    ]
    assert collect_sorted_rows(nearest_df.drop("distance_km")) == expected


def test_nearest_stations_returns_all_when_fewer_than_requested(spark):
    stations_df = create_small_df(
        spark, assign_ids([(60.0, 15.0), (-60.0, 15.0)]), POSITION_SCHEMA
    )
    nearest_df = nearest_stations(
        create_small_df(spark, [(1, -1.0, 0.0)], REQUEST_SCHEMA), stations_df
    )
    assert collect_sorted_rows(nearest_df.drop("distance_km")) == [
        (1, 1, "1"),
        (1, 2, "0"),
    ]


def test_station_sites_match_brute_force(spark):
    rng = random.Random(2)
    points = [
        p
        for centre in EDGE_CASE_POSITIONS[:3]
        for p in generate_nearby_points(rng, centre, 0.03, 90)
    ]
    # Two dense clusters linked only by their closest stations, and a third just out of range.
    for lat in (10.0, 10.0063, 10.01285):
        points += generate_nearby_points(rng, (lat, 10.0), 0.001, 80)
    stations = assign_ids([*points, *[(30.0, 30.0)] * 50])
    site_by_station = {id: id for id, *_ in stations}
    for a, *position_a in stations:
        for b, *position_b in stations:
            if (
                site_by_station[a] != site_by_station[b]
                and distance_km(*position_a, *position_b) <= 0.5
            ):
                min_site, max_site = sorted((site_by_station[a], site_by_station[b]))
                site_by_station = {
                    id: min_site if site == max_site else site
                    for id, site in site_by_station.items()
                }
    site_sizes = Counter(site_by_station.values())
    assert {160, 80, 50, 1} <= set(site_sizes.values())
    sites_df = station_sites(create_small_df(spark, stations, POSITION_SCHEMA))
    assert collect_sorted_rows(sites_df) == sorted(
        (id, site, site_sizes[site]) for id, site in site_by_station.items()
    )


def test_long_chain_forms_single_component(spark):
    edges_df = (
        spark.range(2000).filter("id != 1500").selectExpr("id AS a", "id + 1 AS b")
    )
    components = connected_components(edges_df).groupBy("component")
    extents_df = components.agg(F.min("node"), F.max("node"), F.count("*"))
    assert collect_sorted_rows(extents_df.drop("component")) == [
        (0, 1500, 1501),
        (1501, 2000, 500),
    ]


@pytest.mark.parametrize("centre", EDGE_CASE_POSITIONS)
def test_lattice_approximates_distance_weights(spark, centre):
    points = assign_ids(generate_nearby_points(random.Random(3), centre, 1.5, 25))
    node_weights = {id: {} for id, *_ in points}
    nodes_df = explode_to_lattice_nodes(
        create_small_df(spark, points, POSITION_SCHEMA), "lat", "lon", 100, reach=6
    )
    for row in nodes_df.collect():
        assert row.node not in node_weights[row.station]
        node_weights[row.station][row.node] = row.share
    for a, *position_a in points:
        for b, *position_b in points:
            actual = sum(
                weight * node_weights[b].get(node, 0)
                for node, weight in node_weights[a].items()
            )
            expected = math.exp(-((distance_km(*position_a, *position_b) / 100) ** 2))
            assert actual == pytest.approx(
                expected, rel=0.01 if abs(centre[0]) < 89 else 0.03
            )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approximate_forecasts_match_exact_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    requests_df = (
        inputs.requests(spark, data_dir)
        .filter(is_valid_request())
        .select("target_id", *TARGET_KEY)
    )
    kernel_totals_df = compute_kernel_totals(
        *inputs.read_network(spark, data_dir), requests_df
    )
    product_totals_df = kernel_totals_df.select(
        "target_id", "product_weight", "product_weighted"
    )
    exact = {
        id: weighted_sum / weight
        for id, weight, weighted_sum in product_totals_df.collect()
        if weight >= 0.01
    }
    approximate = dict(
        kernels.approx_kernel_forecast_requests(spark, data_dir).collect()
    )
    assert len(approximate) == requests_df.count() > len(exact) > 0
    assert max(abs(approximate[id] - value) for id, value in exact.items()) < 0.05


def test_approximate_forecast_is_null_without_eligible_history(spark, no_broadcast):
    day = date(2013, 7, 4)
    readings_df = create_small_df(spark, [("1", day, 6, 12.5)], READING_SCHEMA)
    times = [(day + timedelta(1), 8), (day + timedelta(1), 6), (day, 8)]
    requests = [(target_id, 60.0, 15.0, *time) for target_id, time in enumerate(times)]
    forecasts_df = approximate_product_forecast(
        readings_df,
        create_small_df(spark, [("1", 60.5, 15.0)], POSITION_SCHEMA),
        create_small_df(
            spark, requests, f"{REQUEST_SCHEMA}, target_date date, target_hour int"
        ),
    )
    assert collect_sorted_rows(forecasts_df) == [
        (0, pytest.approx(12.5)),
        (1, None),
        (2, None),
    ]

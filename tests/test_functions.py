"""Known-value and property-based tests for kernel weights, distances and exact sums."""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isotherm.functions.geo import great_circle_km
from isotherm.functions.kernels import Bandwidths, hour_weight, season_weight
from isotherm.functions.numbers import exact_sum
from isotherm.operators.readings import get_latest_readings
from isotherm.session import create_small_df
from isotherm.sources.warehouse import SCHEMAS
from tests.support import distance_km

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)
positions = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


def test_distances_and_weights_match_known_values(spark):
    result_df = spark.range(1).select(
        great_circle_km(*map(F.lit, (0.0, 0.0, 0.0, 1.0))),
        great_circle_km(*map(F.lit, (8.0, 0.0, -8.0, 180.0))),
        season_weight(F.datediff(F.lit("2013-07-04"), F.lit("1950-07-04")), 10),
        season_weight(F.lit(-364), 1),
        hour_weight(F.lit(24 - 0), 2),
        hour_weight(F.lit(24 - 23), 2),
    )
    expected = [111.125113, math.pi * 6367, 0.077305, math.exp(-1), 1, 0.778801]
    assert list(result_df.first()) == pytest.approx(expected, abs=1e-6, rel=1e-7)


@few_examples
@given(st.lists(st.tuples(positions, positions), min_size=20, max_size=50))
def test_distance_is_symmetric_and_never_nan(spark, pairs):
    schema = "a double, b double, c double, d double"
    df = create_small_df(spark, [(*a, *b) for a, b in pairs], schema)
    distances = df.select(great_circle_km(*"abcd"), great_circle_km(*"cdab")).collect()
    for (a, b), (forward_km, reverse_km) in zip(pairs, distances):
        assert forward_km == reverse_km == pytest.approx(distance_km(*a, *b), abs=1e-3)


@few_examples
@given(st.lists(st.decimals(-1000, 1000, places=6), min_size=20, max_size=200))
def test_exact_sum_matches_decimal_sum(spark, amounts):
    df = create_small_df(spark, [(float(amount),) for amount in amounts], "mm double")
    assert df.agg(exact_sum("mm")).first()[0] == float(sum(amounts, Decimal()))


@pytest.mark.parametrize(
    "amounts, total",
    [
        ([99999999999999.0, 0.25], 99999999999999.25),
        ([99999999999999.0, 0.1, 0.2, -99999999999999.0], 0.3),
        ([1e300, 1.0], 1e300),
        ([0.0000005, 2.9999995, -0.0000015], 2.999999),
    ],
)
def test_exact_sum_handles_large_and_high_precision_values(spark, amounts, total):
    df = create_small_df(spark, [(amount,) for amount in amounts], "mm double")
    assert df.agg(exact_sum("mm")).first()[0] == total


def test_latest_reading_uses_received_at_and_breaks_ties_by_highest_value(spark):
    noon = datetime(9999, 1, 1, 12)
    microsecond = timedelta(microseconds=1)
    ranked_versions = [
        (1e300, None),
        (-1e300, noon),
        (-0.1, noon),
        (20.0, noon),
        (20.000000001, noon),
    ]
    ranked_versions += [(1e299, noon), (1e300, noon), (-1e300, noon + microsecond)]
    version_pairs = list(permutations(ranked_versions, 2))
    rows = [
        (str(n), noon.date(), 6, *row)
        for n, pair in enumerate(version_pairs)
        for row in pair
    ]
    latest_df = get_latest_readings(
        create_small_df(spark, rows, SCHEMAS["temperature"])
    )
    for row in latest_df.collect():
        assert (row.temp_c, row.received_at) == max(
            version_pairs[int(row.station)], key=ranked_versions.index
        )


def test_bandwidths_must_be_positive():
    with pytest.raises(ValueError):
        Bandwidths(km=0)

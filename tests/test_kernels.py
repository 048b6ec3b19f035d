"""Compare multi-date kernel forecasts with brute-force weighting of every reading per target."""

import random
from datetime import date, datetime, timedelta

import pytest

from isotherm import cli
from isotherm.plans import kernels, kernels_sql
from tests.support import assert_same_rows, read_report_lines, run_sql, write_tables

FIRST_DAY = date(1968, 11, 1)
N_DAYS = 800


@pytest.fixture(scope="module")
def many_dates_dir(tmp_path_factory):
    """Write synthetic readings spanning the Unix epoch, with enough dates for a partial block."""
    rng = random.Random(5)
    days = [FIRST_DAY + timedelta(offset) for offset in range(N_DAYS)]
    stations = [
        (str(id), rng.uniform(57, 62), rng.uniform(13, 19), None) for id in range(5)
    ]
    readings = [
        (
            id,
            rng.choice(days),
            rng.randrange(25),
            rng.randrange(-99, 99) / 10,
            datetime(2000, 1, 1),
        )
        for id, *_ in stations * 400
    ]
    target_dates = [
        FIRST_DAY - timedelta(1),
        *days[100:104],
        *rng.sample(days[104:], 48),
    ]
    places = [
        (id, None, 59.0, 16.0 + id % 3, day)
        for id, day in enumerate(target_dates + target_dates[:3])
    ]
    requests = [
        (id, 59.0 + id, 16.0, days[-1], 12, datetime(2000, 1, 1)) for id in range(3)
    ]
    return write_tables(
        tmp_path_factory.mktemp("many-dates"),
        temperature=readings,
        stations=stations,
        forecast_places=places,
        forecast_requests=requests,
    )


@pytest.mark.parametrize(
    "query",
    [
        kernels.forecast_kernel_instant,
        kernels.forecast_kernel_sum,
        kernels.kernel_bandwidth_search,
    ],
)
def test_packed_date_forecasts_match_reference_sql(spark, many_dates_dir, query):
    expected = run_sql(many_dates_dir, getattr(kernels_sql, query.__name__.upper()))
    assert_same_rows(query(spark, many_dates_dir), expected)


def test_cli_forwards_bandwidth_options(spark, many_dates_dir, tmp_path):
    def run_cli(command):
        options = f"--data {many_dates_dir} --km 200 --days 20 --hours 4"
        cli.main(
            f"--show 0 {command} {options} --output {tmp_path}/{command}".split(), spark
        )
        return f"{tmp_path}/{command}"

    def compute_exact_forecasts(key, targets):
        weighted_sql = kernels_sql.weighted_readings_sql(targets, widths=(200, 20, 4))
        forecast_sql = f"SELECT {key}, {kernels_sql.BOTH_KERNELS} FROM {weighted_sql} GROUP BY {key}"
        return run_sql(many_dates_dir, forecast_sql)

    noon_forecasts = compute_exact_forecasts(
        "place_id", "(SELECT *, 12 AS target_hour FROM forecast_places)"
    )
    output_dir = run_cli("forecast-places")
    hours = [f"{hour:02d}:00:00" for hour in range(24, 3, -2)]
    for method in ("kernel_sum", "kernel_product", "decision_tree", "random_forest"):
        rows = [line.split(";") for line in read_report_lines(f"{output_dir}/{method}")]
        place_ids = sorted({int(id) for id, *_ in rows})
        assert [(int(id), time) for id, time, _ in rows] == [
            (p, h) for p in place_ids for h in hours
        ]
        if method.startswith("kernel"):
            actual = {
                int(id): float(temp_c)
                for id, time, temp_c in rows
                if time == "12:00:00" and temp_c
            }
            expected = {
                row["place_id"]: row[f"{method}_c"]
                for row in noon_forecasts.to_pylist()
            }
            assert actual == pytest.approx(expected, rel=1e-9)
    ids, _, product_forecasts = (
        compute_exact_forecasts("target_id", "forecast_requests").to_pydict().values()
    )
    forecasts = dict(spark.read.parquet(run_cli("forecast-requests")).collect())
    assert forecasts == pytest.approx(dict(zip(ids, product_forecasts)), abs=0.05)

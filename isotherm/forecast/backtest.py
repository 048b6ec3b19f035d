"""Backtest forecasts against observed temperatures from held-out stations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.forecast import kernel, trees
from isotherm.forecast.history import target_features
from isotherm.forecast.kernel import (
    HELD_OUT_COLUMN,
    TOTALS_BY_METHOD,
    BANDWIDTH_COLUMNS,
    forecasts_from_totals,
    kernel_forecast,
    compute_kernel_totals,
)
from isotherm.forecast.targets import TARGET_KEY
from isotherm.functions.geo import great_circle_km
from isotherm.functions.kernels import Bandwidths
from isotherm.operators.joins import skew_safe_join
from isotherm.operators.readings import HOUR_KEY, filter_hourly_readings
from isotherm.session import checkpoint, run_concurrently, create_small_df

METHODS = (*kernel.METHODS, *trees.METHODS)


def _rmse(forecast: Column) -> Column:
    return F.sqrt(F.avg((forecast - F.col("observed_c")) ** 2))


def _measurement_key_columns() -> list[Column]:
    """Return the backtest case key columns, aliased to the source reading's column names."""
    columns = (HELD_OUT_COLUMN, "target_date", "target_hour")
    return [F.col(column).alias(name) for column, name in zip(columns, HOUR_KEY)]


def build_backtest_cases(
    temperature: DataFrame, positions: DataFrame, places: DataFrame
) -> DataFrame:
    """Build labeled hourly targets from the nearest station reporting on each place's target date.

    Each case has the station's coordinates, its ID as ``held_out_station`` and the mean of that
    hour's readings as ``observed_c``. Distance ties are broken by the smallest station ID.
    """
    readings = filter_hourly_readings(temperature).withColumnRenamed(
        "obs_date", "target_date"
    )
    dates = places.select("target_date").distinct()
    hourly_means = checkpoint(
        skew_safe_join(readings, dates, ["target_date"], "left_semi")
        .groupBy("station", "target_date", F.col("obs_hour").alias("target_hour"))
        .agg(F.avg("temp_c").alias("observed_c"))
    )
    active_stations = (
        hourly_means.select("station", "target_date")
        .distinct()
        .join(positions, "station")
    )
    places = places.select("place_id", "target_lat", "target_lon", "target_date")
    distance_km = great_circle_km("lat", "lon", "target_lat", "target_lon")
    nearest_stations = (
        skew_safe_join(active_stations, places, ["target_date"])
        .groupBy("place_id", "target_date")
        .agg(F.min(F.struct(distance_km, "station", "lat", "lon")).alias("nearest"))
        .select("target_date", "nearest.station", "nearest.lat", "nearest.lon")
        .distinct()
    )
    cases = hourly_means.join(
        nearest_stations, ["station", "target_date"]
    ).withColumnsRenamed(
        {"station": HELD_OUT_COLUMN, "lat": "target_lat", "lon": "target_lon"}
    )
    return checkpoint(cases.select(HELD_OUT_COLUMN, *TARGET_KEY, "observed_c"))


def _with_kernel_forecasts(
    temperature: DataFrame,
    positions: DataFrame,
    cases: DataFrame,
    bandwidths: Bandwidths,
) -> DataFrame:
    forecasts = kernel_forecast(
        temperature, positions, cases.drop("observed_c"), bandwidths
    )
    return cases.join(
        forecasts.drop("n_readings"), [HELD_OUT_COLUMN, *TARGET_KEY], "left"
    )


def kernel_backtest(
    temperature: DataFrame,
    positions: DataFrame,
    cases: DataFrame,
    bandwidths: Bandwidths = Bandwidths(),
) -> DataFrame:
    """Return each case's observed value and both kernel forecasts, with its station held out."""
    scored_cases = _with_kernel_forecasts(temperature, positions, cases, bandwidths)
    return scored_cases.select(
        *_measurement_key_columns(), "observed_c", "kernel_sum_c", "kernel_product_c"
    )


def grid_search_bandwidths(
    temperature: DataFrame,
    positions: DataFrame,
    cases: DataFrame,
    km: Sequence[float] = (50, 100, 200),
    days: Sequence[float] = (5, 10, 20),
    hours: Sequence[float] = (1, 2, 4),
) -> DataFrame:
    """Compute the product kernel's RMSE on the cases for every bandwidth combination in one pass.

    ``n_cases`` excludes cases whose weights vanish for a combination, so compare it alongside RMSE.
    """
    grid = sorted(set(product(km, days, hours)))
    candidates = [Bandwidths(*params) for params in grid]
    totals = compute_kernel_totals(
        temperature, positions, cases, TOTALS_BY_METHOD["kernel_product"], candidates
    )
    forecast = F.col("kernel_product_c")
    metrics = (
        totals.select(
            *BANDWIDTH_COLUMNS, "observed_c", *forecasts_from_totals(["kernel_product"])
        )
        .groupBy(*BANDWIDTH_COLUMNS)
        .agg(F.count(forecast).alias("n_cases"), _rmse(forecast).alias("rmse_c"))
    )
    grid_df = create_small_df(
        cases.sparkSession,
        grid,
        ", ".join(f"{name} double" for name in BANDWIDTH_COLUMNS),
    )
    return grid_df.join(metrics, BANDWIDTH_COLUMNS, "left").fillna({"n_cases": 0})


def stack_forecasts(
    temperature: DataFrame,
    positions: DataFrame,
    cases: DataFrame,
    training_end: date,
    bandwidths: Bandwidths = Bandwidths(),
    settings: trees.TreeSettings = trees.TreeSettings(),
) -> DataFrame:
    """Return forecasts in long format, one row per eligible case and method in :data:`METHODS`.

    A case is eligible if it falls on or after ``training_end`` and both kernels can forecast it.
    The tree models are trained on earlier readings from stations with no backtest case, so no
    method has data leakage from its test station.
    """
    test_cases = cases.filter(F.col("target_date") >= training_end)
    kernel_forecasts = _with_kernel_forecasts(
        temperature, positions, test_cases, bandwidths
    ).dropna()
    training_positions = positions.join(
        cases.select(F.col(HELD_OUT_COLUMN).alias("station")), "station", "left_anti"
    )

    def fit() -> dict[str, trees.TreeModel | None]:
        training_set = trees.build_archive_training_set(
            temperature, training_positions, training_end
        )
        return trees.fit_models(training_set, settings=settings)

    kernel_forecasts, models = run_concurrently(
        cases.sparkSession, lambda: checkpoint(kernel_forecasts), fit
    )
    wide_df = trees.predict(kernel_forecasts, target_features(), models).select(
        *_measurement_key_columns(),
        "observed_c",
        *(F.col(f"{name}_c").alias(name) for name in METHODS),
    )
    return wide_df.unpivot(
        [*HOUR_KEY, "observed_c"], list(METHODS), "method", "predicted_temp_c"
    )


def compute_rmse_by_hour(stacked_forecasts: DataFrame) -> DataFrame:
    """Compute the case count and each method's RMSE per hour of the day."""
    rmse_columns = [
        _rmse(F.when(F.col("method") == name, F.col("predicted_temp_c"))).alias(
            f"{name}_rmse_c"
        )
        for name in METHODS
    ]
    n_cases = F.count_if(F.col("method") == METHODS[0]).alias("n_cases")
    return stacked_forecasts.groupBy("obs_hour").agg(n_cases, *rmse_columns)

"""Kernel forecasts, diagnostics and backtests on the typed archive."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.forecast import backtest, kernel, lattice, targets
from isotherm.operators import nearest
from isotherm.plans import inputs

# Bounding box of the station network and grid spacing of the forecast map, in degrees.
MAP_LATS = (55, 69)
MAP_LONS = (11, 24)
MAP_STEP = 0.5


def _forecast_places(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    hourly_targets = targets.at_hours(inputs.places(spark, data_dir))
    forecasts = kernel.kernel_forecast(
        *inputs.read_network(spark, data_dir), hourly_targets, **options
    )
    return forecasts.drop(*targets.PLACE_DATE_KEY)


def _build_backtest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.build_backtest_cases(
        *inputs.read_network(spark, data_dir), inputs.places(spark, data_dir)
    )


def forecast_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each requested place and date to the eleven target hours of a full-day forecast."""
    return targets.build_full_day_targets(inputs.requests(spark, data_dir))


def station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and distance weight from every station to every forecast place."""
    places = inputs.places(spark, data_dir)
    return kernel.compute_distance_weights(inputs.positions(spark, data_dir), places)


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest stations for each forecast request."""
    return nearest.nearest_stations(
        inputs.requests(spark, data_dir), inputs.positions(spark, data_dir)
    )


def reading_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each past reading's three kernel weights for the default midnight forecast."""
    return kernel.compute_reading_weights(*inputs.read_network(spark, data_dir))


def forecast_kernel_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a day's temperatures at each place using the sum of the three weights."""
    forecasts = _forecast_places(spark, data_dir, methods=["kernel_sum"])
    return forecasts.withColumnRenamed("kernel_sum_c", "predicted_temp_c")


def forecast_kernel_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a day's temperatures at each place using the product of the three weights."""
    forecasts = _forecast_places(spark, data_dir, methods=["kernel_product"])
    return forecasts.withColumnRenamed("kernel_product_c", "predicted_temp_c")


def forecast_kernel_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each place with both kernels, using all readings before the target timestamp."""
    return _forecast_places(spark, data_dir, cutoff=kernel.Cutoff.INSTANT)


def forecast_kernel_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total weight, effective sample size and spread for each product-kernel forecast."""
    hourly_targets = targets.at_hours(inputs.places(spark, data_dir))
    support = kernel.compute_kernel_support(
        *inputs.read_network(spark, data_dir), hourly_targets
    )
    return support.drop(*targets.PLACE_DATE_KEY)


def forecast_frost_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frost probability at each forecast place and hour using the product kernel."""
    hourly_targets = targets.at_hours(inputs.places(spark, data_dir))
    probabilities = kernel.estimate_probability_below(
        *inputs.read_network(spark, data_dir), hourly_targets
    )
    return probabilities.drop(*targets.PLACE_DATE_KEY)


def forecast_kernel_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the default date with the product kernel on a half-degree grid over the network."""
    grid = targets.build_place_grid(
        spark, MAP_LATS, MAP_LONS, MAP_STEP, targets.Place().day
    )
    forecasts = kernel.kernel_forecast(
        *inputs.read_network(spark, data_dir),
        targets.at_hours(grid),
        methods=["kernel_product"],
    )
    prediction_col = F.col("kernel_product_c").alias("predicted_temp_c")
    return forecasts.select("target_lat", "target_lon", "target_hour", prediction_col)


def approx_kernel_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each request's product-kernel forecast to within a few hundredths of a degree."""
    requests = inputs.requests(spark, data_dir)
    return lattice.approximate_product_forecast(
        *inputs.read_network(spark, data_dir), requests
    )


def kernel_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both kernels on each place's nearest reporting station, holding that station out."""
    return backtest.kernel_backtest(
        *inputs.read_network(spark, data_dir), _build_backtest_cases(spark, data_dir)
    )


def kernel_bandwidth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product kernel's holdout error for a grid of 27 bandwidth combinations."""
    errors = backtest.grid_search_bandwidths(
        *inputs.read_network(spark, data_dir), _build_backtest_cases(spark, data_dir)
    )
    return errors.withColumns(
        {name: F.col(name).cast("int") for name in kernel.BANDWIDTH_COLUMNS}
    )

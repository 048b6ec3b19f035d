"""A single monthly temperature series for a network whose stations open and close.

A simple mean over stations jumps whenever a cold or warm station joins or leaves. Here every
monthly mean is decomposed, by least squares, into a network value for the month, a constant
offset for the station and a residual.

For given network values the optimal offsets are just per-station means, which leaves a linear
system with one unknown per month. It is solved by conjugate gradients: each iteration is one Spark
pass over the stations, and the driver only holds vectors with one entry per calendar month.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.numbers import double_array
from isotherm.operators.summaries import station_monthly_mean
from isotherm.session import checkpoint, create_small_df

_MAX_ITERATIONS = 1000


def _conjugate_gradients(
    apply: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    start: np.ndarray,
    scale: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``apply(x) = target`` by conjugate gradients with diagonal preconditioner ``scale``.

    Iteration stops once every entry of ``residual / scale`` is within ``tolerance`` of zero.
    """
    solution, residual = start, target - apply(start)
    direction = residual / scale
    for _ in range(_MAX_ITERATIONS):
        if np.abs(residual / scale).max() <= tolerance:
            return solution
        residual_norm_sq = residual @ (residual / scale)
        matvec = apply(direction)
        step_size = residual_norm_sq / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = (
            residual / scale
            + (residual @ (residual / scale)) / residual_norm_sq * direction
        )
    raise ArithmeticError(
        f"the network series did not converge in {_MAX_ITERATIONS} steps"
    )


def _station_mean(monthly_values: np.ndarray) -> Column:
    """Average ``monthly_values`` over the month indices in a station's ``slots`` column."""
    values = double_array(monthly_values)
    total = F.aggregate(
        "slots", F.lit(0.0), lambda acc, index: acc + F.get(values, index)
    )
    return total / F.size("slots")


def compute_adjusted_series(
    temperature: DataFrame, tolerance_c: float = 0.01
) -> DataFrame:
    """Decompose monthly means into ``network_temp_c + station_offset_c + residual_c``.

    The offsets have zero mean. The mean residual is zero for every station, and within
    ``tolerance_c`` of zero for every month.
    """
    means = checkpoint(station_monthly_mean(temperature))
    month_stats = sorted(
        means.groupBy("year", "month").agg(F.count("*"), F.avg("avg_temp_c")).collect()
    )
    index_rows = [
        (year, month, index) for index, (year, month, *_) in enumerate(month_stats)
    ]
    month_lookup = create_small_df(
        means.sparkSession, index_rows, "year int, month int, slot int"
    )
    indexed_means = means.join(F.broadcast(month_lookup), ["year", "month"])
    network_values = (
        _solve_network_values(indexed_means, month_stats, tolerance_c)
        if month_stats
        else np.zeros(1)
    )

    mean = F.col("avg_temp_c")
    network_temp = F.get(double_array(network_values), "slot")
    offset = F.avg(mean - network_temp).over(Window.partitionBy("station"))
    return indexed_means.select(
        "station",
        "year",
        "month",
        "avg_temp_c",
        network_temp.alias("network_temp_c"),
        offset.alias("station_offset_c"),
        (mean - network_temp - offset).alias("residual_c"),
    )


def _solve_network_values(
    indexed_means: DataFrame, month_stats: list, tolerance_c: float
) -> np.ndarray:
    """Solve for the network value of each ``year, month, n_stations, unadjusted mean`` row."""
    n_stations, unadjusted_means = np.array(
        [row[2:] for row in month_stats], dtype=float
    ).T
    stations = checkpoint(
        indexed_means.groupBy("station").agg(
            F.collect_list("slot").alias("slots"), F.avg("avg_temp_c").alias("level")
        )
    )

    def sum_by_month(station_value: Column) -> np.ndarray:
        contributions = stations.select("slots", station_value.alias("share"))
        sums = (
            contributions.select(F.explode("slots").alias("slot"), "share")
            .groupBy("slot")
            .sum("share")
        )
        return np.array([total for _, total in sorted(sums.collect())])

    network_values = _conjugate_gradients(
        apply=lambda values: n_stations * values - sum_by_month(_station_mean(values)),
        target=n_stations * unadjusted_means - sum_by_month(F.col("level")),
        start=unadjusted_means,
        scale=n_stations,
        tolerance=tolerance_c,
    )
    mean_offset = stations.agg(
        F.avg(F.col("level") - _station_mean(network_values))
    ).collect()[0][0]
    return network_values + mean_offset

"""Approximate product-kernel forecasts for large target sets, in O(stations + targets) time.

A Gaussian is the convolution of two narrower ones. Instead of weighting every station-target
pair, each station scatters its readings onto nearby nodes of a fixed lattice, and each target
gathers from its nearby nodes, about a hundred in each case. The same idea underlies Gaussian
gridding for non-uniform FFTs (Greengard and Lee, 2004).

The lattice reproduces each distance weight to within 0.5%, and the truncated tails total at most
a few thousandths of ``min_weight``. All weights stay positive, so a forecast is still a weighted
mean of observed temperatures, with an approximation error of a few hundredths of a degree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.forecast.seasons import SeasonBlocks
from isotherm.forecast.targets import TARGET_KEY, is_valid_request
from isotherm.functions.calendar import SEASON_DAYS
from isotherm.functions.geo import EARTH_RADIUS_KM, haversine
from isotherm.functions.kernels import Bandwidths, gaussian, hour_weight
from isotherm.operators.joins import skew_safe_join, spread
from isotherm.session import checkpoint

# Distance between nodes, as a fraction of the distance bandwidth.
_NODE_SPACING = 0.6
# Maximum total weight of each truncated tail, as a fraction of ``min_weight``.
_TAIL_FRACTION = 1e-3
# Extra nodes on each ring, which keep the small rings near the poles circular.
_SPARE_NODES = 4


def _ring_geometry(ring: Column, step: float) -> dict[str, Column]:
    """Return a ring's latitude and width in radians. Rings are indexed from 0 at the South Pole.

    Uses the asymptotic formula for Gauss-Legendre quadrature nodes and weights. The rings are
    roughly ``step`` apart, but unlike evenly spaced rings they stay accurate at the poles.
    """
    angle = (ring + 0.75) * step
    correction = (step / math.pi) ** 2 / 8
    return {
        "ring_phi": angle + correction * F.cot(angle) - math.pi / 2,
        "ring_width": step * (1 - correction / F.sin(angle) ** 2),
    }


def explode_to_lattice_nodes(
    df: DataFrame, lat: str, lon: str, width_km: float, reach: float
) -> DataFrame:
    """Explode each row into one row per nearby lattice ``node``, with its weight as ``share``.

    The dot product of two positions' shares over their common nodes gives the distance weight
    between them. Weights below ``exp(-reach^2)`` are not reproduced.
    """
    n_rings = math.ceil(math.pi * EARTH_RADIUS_KM / (_NODE_SPACING * width_km))
    ring_step = math.pi / (n_rings + 0.5)
    radius = min(reach * width_km / math.sqrt(2) / EARTH_RADIUS_KM, math.pi)
    phi, lam = F.radians(lat), F.radians(lon)

    ring_position = (phi + math.pi / 2) / ring_step - 0.25
    min_ring = F.greatest(F.floor(ring_position - radius / ring_step), F.lit(0))
    max_ring = F.least(F.floor(ring_position + radius / ring_step), F.lit(n_rings - 1))
    ring, ring_phi = F.col("ring"), F.col("ring_phi")
    rings = df.withColumn("ring", F.explode(F.sequence(min_ring, max_ring)))
    rings = rings.withColumns(_ring_geometry(ring, ring_step)).withColumns(
        {
            "n_nodes": F.ceil(F.cos(ring_phi) * 2 * n_rings) + _SPARE_NODES,
            "along": haversine(ring_phi - phi),
            "across": F.cos(ring_phi) * F.cos(phi),
        }
    )

    n_nodes = F.col("n_nodes")
    hav_lat = F.col("along")
    cos_product = F.col("across")
    node_step = 2 * math.pi / n_nodes
    max_hav_lon = (math.sin(radius / 2) ** 2 - hav_lat) / cos_product
    half_arc = 2 * F.asin(
        F.sqrt(F.least(F.greatest(max_hav_lon, F.lit(0.0)), F.lit(1.0)))
    )
    min_index = F.round((lam - half_arc) / node_step).cast("long")
    max_index = F.least(
        F.round((lam + half_arc) / node_step).cast("long"), min_index + n_nodes - 1
    )
    area = F.col("ring_width") * F.cos(ring_phi) * node_step * EARTH_RADIUS_KM**2
    nodes = rings.withColumn(
        "scale", F.sqrt(area * (4 / math.pi)) / width_km
    ).withColumn("index", F.explode(F.sequence(min_index, max_index)))

    sine = F.sqrt(
        F.least(
            hav_lat + cos_product * haversine(F.col("index") * node_step - lam),
            F.lit(1.0),
        )
    )
    distance_km = F.asin(sine) * (2 * EARTH_RADIUS_KM)
    return nodes.select(
        *df.columns,
        (ring * (2 * n_rings + _SPARE_NODES) + F.pmod("index", n_nodes)).alias("node"),
        (F.col("scale") * gaussian(distance_km, width_km / math.sqrt(2))).alias(
            "share"
        ),
    )


def _compute_node_totals(
    temperature: DataFrame,
    positions: DataFrame,
    times: DataFrame,
    widths: Bandwidths,
    reach: float,
) -> DataFrame:
    """Sum ``weight`` and ``weighted`` temperature per node and requested date and hour."""
    days = [
        day for (day,) in times.select(F.unix_date("target_date")).distinct().collect()
    ]
    radius_days = min(math.ceil(reach * widths.days), SEASON_DAYS // 2)
    seasons = SeasonBlocks(days, [widths.days], ["s", "st"], radius_days)
    nodes = explode_to_lattice_nodes(
        spread(positions, "station"), "lat", "lon", widths.km, reach
    )
    node_sums = (
        spread(seasons.packed_sums(temperature), "station")
        .join(nodes.hint("merge"), "station")
        .groupBy("node", "obs_hour", "block")
        .agg(*(F.expr(f"sum(share * {name}) AS {name}") for name in seasons.columns))
    )
    hour_factor = hour_weight(F.col("target_hour") - F.col("obs_hour"), widths.hours)
    return (
        skew_safe_join(
            seasons.unpack(spread(node_sums, "node")), times, ["target_date"]
        )
        .filter(F.col("obs_hour") < F.col("target_hour"))
        .groupBy("node", "target_date", "target_hour")
        .agg(*_scaled_sums(hour_factor, "sum_s", "sum_st"))
    )


def _scaled_sums(
    factor: Column, weight_col: str, weighted_sum_col: str
) -> list[Column]:
    return [
        F.sum(factor * F.col(weight_col)).alias("weight"),
        F.sum(factor * F.col(weighted_sum_col)).alias("weighted"),
    ]


def approximate_product_forecast(
    temperature: DataFrame,
    positions: DataFrame,
    requests: DataFrame,
    widths: Bandwidths = Bandwidths(),
    min_weight: float = 0.01,
) -> DataFrame:
    """Return ``target_id, predicted_temp_c`` for every request with a date, hour and position.

    The module's error bounds hold where the exact weights total at least ``min_weight``. Below
    half of that, the readings are too distant to be informative and the prediction is null.
    """
    valid_requests = requests.filter(is_valid_request()).select(
        "target_id", *TARGET_KEY
    )
    times = checkpoint(valid_requests.select("target_date", "target_hour").distinct())
    reach = math.sqrt(
        math.log(max(temperature.count() / (min_weight * _TAIL_FRACTION), math.e))
    )
    totals = checkpoint(
        _compute_node_totals(temperature, positions, times, widths, reach)
    )

    targets = spread(
        valid_requests.select(*TARGET_KEY).distinct(), "target_lat", "target_lon"
    )
    nodes = explode_to_lattice_nodes(
        targets, "target_lat", "target_lon", widths.km, reach
    )
    forecasts = (
        skew_safe_join(nodes, totals, ["node", "target_date", "target_hour"])
        .groupBy(*TARGET_KEY)
        .agg(*_scaled_sums(F.col("share"), "weight", "weighted"))
        .filter(F.col("weight") >= min_weight / 2)
        .select(
            *TARGET_KEY, (F.col("weighted") / F.col("weight")).alias("predicted_temp_c")
        )
    )
    predictions = skew_safe_join(
        valid_requests, checkpoint(forecasts), TARGET_KEY, "left"
    )
    return predictions.select("target_id", "predicted_temp_c")

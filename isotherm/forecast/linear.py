"""An interpretable least-squares baseline for temperature by position, year, season and hour."""

from __future__ import annotations

import math
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.calendar import HOURS_PER_DAY, SEASON_DAYS
from isotherm.operators.readings import filter_hourly_readings
from isotherm.session import create_small_df

TERMS = (
    "intercept",
    "lat",
    "lon",
    "year",
    "season_sin",
    "season_cos",
    "hour_sin",
    "hour_cos",
)

# Position and year are centered on these values, so the intercept applies at this point.
ORIGIN_LAT, ORIGIN_LON, ORIGIN_YEAR = 60, 18, 2000

# Singular values below this fraction of the largest are treated as rounding noise.
_RANK_TOLERANCE = 1e-12
_STATION_TERMS = ("lat", "lon")
_LABEL = "temp_c"


def _reading_terms() -> dict[str, Column]:
    season_angle = F.dayofyear("obs_date") * (2 * math.pi / SEASON_DAYS)
    hour_angle = F.col("obs_hour") * (2 * math.pi / HOURS_PER_DAY)
    return {
        "intercept": F.lit(1.0),
        "year": (F.year("obs_date") - ORIGIN_YEAR).cast("double"),
        "season_sin": F.sin(season_angle),
        "season_cos": F.cos(season_angle),
        "hour_sin": F.sin(hour_angle),
        "hour_cos": F.cos(hour_angle),
        _LABEL: F.col(_LABEL),
    }


def _compute_gram_matrix(
    readings: DataFrame, positions: DataFrame
) -> np.ndarray | None:
    """Compute the Gram matrix of the terms over all readings, with the label as the last term.

    Position is constant within a station, so products of the other terms are pre-aggregated by
    station to avoid joining individual readings.
    """
    terms = _reading_terms()
    pairs = list(combinations_with_replacement(sorted(terms), 2))
    station_sums = (
        readings.select(
            "station", *(value.alias(name) for name, value in terms.items())
        )
        .groupBy("station")
        .agg(*(F.expr(f"sum({a} * {b}) AS {a}_by_{b}") for a, b in pairs))
        .join(positions, "station")
        .withColumns(
            {"lat": F.col("lat") - ORIGIN_LAT, "lon": F.col("lon") - ORIGIN_LON}
        )
    )

    def build_sum_expr(*pair: str) -> str:
        a, b = sorted("intercept" if term in _STATION_TERMS else term for term in pair)
        factors = [f"{a}_by_{b}", *(term for term in pair if term in _STATION_TERMS)]
        return f"sum({' * '.join(factors)})"

    names = [*TERMS, _LABEL]
    sums = station_sums.selectExpr(
        *(build_sum_expr(a, b) for a in names for b in names)
    ).collect()[0]
    return None if sums[0] is None else np.array(sums).reshape(len(names), len(names))


def fit_linear_baseline(
    temperature: DataFrame, positions: DataFrame, before: date
) -> DataFrame:
    """Fit all readings before a date that have a position, and return ``term, coefficient``.

    Builds the 8 by 8 normal equations in one pass and solves them by pseudo-inverse, so
    rank-deficient data, such as from a single station, still has a least-squares solution.
    """
    products = _compute_gram_matrix(
        filter_hourly_readings(temperature, before), positions
    )
    rows = []
    if products is not None:
        gram = products[:-1, :-1]
        moments = products[:-1, -1]
        # Normalize the terms, with a lower bound on the scale to avoid amplifying rounding noise.
        scale = np.sqrt(np.maximum(np.diag(gram), gram[0, 0]))
        scaled_coefs = np.linalg.lstsq(
            gram / np.outer(scale, scale), moments / scale, _RANK_TOLERANCE
        )[0]
        rows = zip(TERMS, (scaled_coefs / scale).tolist())
    return create_small_df(
        temperature.sparkSession, rows, "term string, coefficient double"
    )

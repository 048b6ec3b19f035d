"""Positions and distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6367.0

AXES = ("x", "y", "z")


def is_valid_position(lat: str | Column = "lat", lon: str | Column = "lon") -> Column:
    """Return whether latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def haversine(angle: Column) -> Column:
    """Return ``sin(angle / 2)^2`` for an angle in radians."""
    return F.pow(F.sin(angle / 2), 2)


def great_circle_km(
    lat_a: str | Column, lon_a: str | Column, lat_b: str | Column, lon_b: str | Column
) -> Column:
    """The distance along the surface between two positions in decimal degrees."""
    phi_a, phi_b = F.radians(lat_a), F.radians(lat_b)
    lon_term = (
        F.cos(phi_a) * F.cos(phi_b) * haversine(F.radians(lon_b) - F.radians(lon_a))
    )
    half_angle = F.asin(F.sqrt(haversine(phi_b - phi_a) + lon_term))
    # For antipodal points, rounding can push the sine just above 1, where asin returns NaN.
    return F.nanvl(half_angle, F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def cartesian_coordinates(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates in km.

    Euclidean distance between these points preserves great-circle distance ordering, with no
    special cases at the poles or the antimeridian.
    """
    phi, lam = F.radians(lat), F.radians(lon)
    xy_radius = F.cos(phi) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * F.cos(lam),
        "y": xy_radius * F.sin(lam),
        "z": F.sin(phi) * EARTH_RADIUS_KM,
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle arc length to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def bounding_box() -> list[Column]:
    """Build the aggregates ``x_lo``, ``x_hi``, ... for a group's Cartesian bounding box."""
    return [
        agg_fn(axis).alias(f"{axis}_{suffix}")
        for axis in AXES
        for suffix, agg_fn in (("lo", F.min), ("hi", F.max))
    ]


def euclidean_norm(components: list[Column]) -> Column:
    """Return the Euclidean norm of a 3D vector."""
    x, y, z = (F.pow(component, 2) for component in components)
    return F.sqrt(x + y + z)

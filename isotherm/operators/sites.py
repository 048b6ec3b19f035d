"""Cluster stations into sites by transitive proximity, e.g. a mast relocated several times.

A site can hold any number of stations, so a pairwise station join is avoided. Instead, space is
divided into grid cells small enough that all stations in a cell are linked. Two neighbouring cells
are linked if their representative (probe) stations are. If the probes are too far apart but the
bounding boxes are in range, both cells are subdivided and rechecked. Sites are the connected
components of the cell graph.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.geo import (
    AXES,
    bounding_box,
    chord_km,
    great_circle_km,
    cartesian_coordinates,
    euclidean_norm,
)
from isotherm.operators.components import connected_components
from isotherm.operators.joins import skew_safe_join
from isotherm.session import checkpoint, materialize

# Each level splits a cell into four along every axis. At the deepest level, cells are smaller
# than the coordinate precision.
_CUTS_PER_LEVEL = 4
_DEEPEST_LEVEL = 20
# One-micrometre tolerance for bounding box comparisons, so rounding errors cannot drop a link.
_SLACK_KM = 1e-9
# Block width for the candidate neighbour join, in multiples of the link distance.
_BLOCK_LINKS = 4


class _Grid:
    """Hierarchical spatial grid for a given link distance."""

    def __init__(self, link_km: float) -> None:
        self.link_km = link_km
        self.reach = chord_km(link_km) + _SLACK_KM
        self.edge = 0.999 * chord_km(link_km) / math.sqrt(3)

    def cell(self, level: int, layer: str | Column = "layer") -> Column:
        """Return the id of the cell containing a point at the given level."""
        subdivisions = float(_CUTS_PER_LEVEL**level)
        indexes = (F.floor(F.col(axis) / self.edge * subdivisions) for axis in AXES)
        return F.concat_ws(",", layer, *indexes)

    def boxes(self, points: DataFrame, level: int) -> DataFrame:
        """Return each non-empty cell at ``level`` with its ancestors, bounding box and probe."""
        parent = self.cell(max(level - 1, 0)).alias("parent")
        by_cell = points.groupBy(
            "layer", "root", parent, self.cell(level).alias("cell")
        )
        return by_cell.agg(
            F.min(F.struct("lat", "lon")).alias("probe"), *bounding_box()
        )

    def neighbours(self, boxes: DataFrame) -> DataFrame:
        """Return candidate cell pairs ``a, b`` by joining on blocks with a bounded cell count."""
        block_km = _BLOCK_LINKS * self.link_km
        left = boxes.select("layer", F.struct("*").alias("a"))
        for axis in AXES:
            first_block = F.floor(
                (F.col(f"a.{axis}_lo") - self.reach - self.edge) / block_km
            )
            last_block = F.floor((F.col(f"a.{axis}_hi") + self.reach) / block_km)
            left = left.withColumn(axis, F.explode(F.sequence(first_block, last_block)))
        block_keys = [
            F.floor(F.col(f"{axis}_lo") / block_km).alias(axis) for axis in AXES
        ]
        right = boxes.select("layer", F.struct("*").alias("b"), *block_keys)
        return left.join(right, ["layer", *AXES]).filter(
            F.col("a.root") < F.col("b.root")
        )

    def judge(self, pairs: DataFrame) -> DataFrame:
        """Return the cell pairs that are either ``linked`` or need further subdivision."""
        gaps = [
            F.greatest(
                F.col(f"a.{axis}_lo") - F.col(f"b.{axis}_hi"),
                F.col(f"b.{axis}_lo") - F.col(f"a.{axis}_hi"),
                F.lit(0.0),
            )
            for axis in AXES
        ]
        extents = [
            F.col(f"{side}.{axis}_hi") - F.col(f"{side}.{axis}_lo")
            for side in "ab"
            for axis in AXES
        ]
        probe_distance = great_circle_km(
            "a.probe.lat", "a.probe.lon", "b.probe.lat", "b.probe.lon"
        )
        is_linked = probe_distance <= self.link_km
        nearby_pairs = pairs.filter(euclidean_norm(gaps) <= self.reach)
        return nearby_pairs.filter(is_linked | (F.greatest(*extents) > 0)).select(
            F.col("a.root").alias("root_a"),
            F.col("b.root").alias("root_b"),
            F.col("a.cell").alias("cell_a"),
            F.col("b.cell").alias("cell_b"),
            is_linked.alias("linked"),
        )


def _find_linked_cells(points: DataFrame, grid: _Grid) -> DataFrame:
    """Return edges ``a, b`` between top-level cells that contain a linked pair of stations."""
    root_keys = ["root_a", "root_b"]
    links = []
    pairs = grid.neighbours(grid.boxes(points, 0))
    for level in range(1, _DEEPEST_LEVEL + 1):
        classified = materialize(grid.judge(pairs), "cell-pairs")
        links.append(classified.filter("linked").select(*root_keys))
        unresolved = classified.filter("NOT linked").join(
            links[-1], root_keys, "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, links).toDF("a", "b")
        children = grid.boxes(points, level)
        pairs = unresolved.select("cell_a", "cell_b")
        for side in "ab":
            child = children.select(
                F.col("parent").alias(f"cell_{side}"), F.struct("*").alias(side)
            )
            pairs = pairs.join(child, f"cell_{side}")
    raise RuntimeError(
        f"some cells were neither linked nor apart after {_DEEPEST_LEVEL} levels"
    )


def with_cluster(
    rows: DataFrame, link_km: float, layers: Column | None = None
) -> DataFrame:
    """Add a ``cluster`` id to rows with ``lat, lon``, using single-linkage clustering.

    Two rows are linked if they are within ``link_km`` of each other. If the array column
    ``layers`` is given, they must also share a layer.
    """
    if not link_km > 0:
        raise ValueError(f"the link length must be positive, not {link_km}")
    grid = _Grid(link_km)
    layers = F.lit([0]) if layers is None else layers
    indexed = rows.withColumns(cartesian_coordinates()).withColumn(
        "home", grid.cell(0, layers[0])
    )
    indexed = checkpoint(indexed)
    points = indexed.withColumn("layer", F.explode(layers)).withColumn(
        "root", grid.cell(0)
    )
    cross_layer_edges = (
        points.filter(F.col("home") != F.col("root")).select("home", "root").distinct()
    )
    edges = _find_linked_cells(points, grid).union(cross_layer_edges)
    components = checkpoint(connected_components(edges).toDF("home", "cluster"))
    clustered = skew_safe_join(indexed.drop(*AXES), components, ["home"], "left")
    return clustered.select(
        *rows.columns, F.coalesce("cluster", "home").alias("cluster")
    )


def station_sites(positions: DataFrame, link_km: float = 0.5) -> DataFrame:
    """Return ``station, site_id, n_stations``, where stations within ``link_km`` share a site.

    Links are transitive, with no limit on path length. ``site_id`` is the smallest station id
    in the site.
    """
    members = with_cluster(positions, link_km).select("station", "cluster")
    sites = members.groupBy("cluster").agg(
        F.min("station").alias("site_id"), F.count("*").alias("n_stations")
    )
    return skew_safe_join(members, checkpoint(sites), ["cluster"]).drop("cluster")

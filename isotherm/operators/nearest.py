"""Exact k-nearest-neighbour search for stations on the sphere, with no distance limit.

Stations are indexed in a hierarchical grid, where each cell has a 3D bounding box around its
stations. For each target location, the search descends the levels and prunes cells that cannot
contain one of its nearest stations. It visits a few dozen cells per level regardless of station
density or distance, so the cost scales with targets times levels, not targets times stations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.geo import (
    AXES,
    bounding_box,
    great_circle_km,
    is_valid_position,
    cartesian_coordinates,
    euclidean_norm,
)
from isotherm.operators.joins import (
    fits_broadcast,
    fixed_row_bytes,
    skew_safe_join,
    spread,
    total_bytes,
)
from isotherm.session import checkpoint

PLACE_COLUMNS = ["target_lat", "target_lon"]

# Spark reshuffles for every window over floating-point keys. Prefixing an integer hash lets all
# levels reuse one partitioning of the targets.
_PLACE_KEY = ["place_hash", *PLACE_COLUMNS]

# Each level splits a cell into a 4x4 grid, down to cells of about two metres.
_BITS_PER_LEVEL = 2
_DEEPEST_LEVEL = 12
# The search starts at the deepest level with at most this many cells, and ends at the first level
# with at most this many stations per cell.
_SMALL_STATION_COUNT = 32
# Bounding boxes are compared with a 1 mm tolerance, so that rounding errors cannot drop a tie.
_TOLERANCE_KM = 1e-6


def _cell_id(level: Column) -> Column:
    """Return the id of the grid cell containing ``lat, lon`` at the given level."""
    cells_per_degree = F.pow(F.lit(2.0), level * _BITS_PER_LEVEL) / 512
    row = F.floor((F.col("lat") + 90) * cells_per_degree)
    column = F.floor((F.col("lon") + 180) * cells_per_degree)
    return row * 2 ** (_BITS_PER_LEVEL * _DEEPEST_LEVEL) + column


def _compute_cell_bounding_boxes(stations: DataFrame) -> DataFrame:
    """Return ``level, parent, cell, n_stations`` and the bounding box of every non-empty cell."""
    level = F.col("level")
    return (
        stations.withColumns(cartesian_coordinates())
        .withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(_DEEPEST_LEVEL))))
        .groupBy(
            "level", _cell_id(level - 1).alias("parent"), _cell_id(level).alias("cell")
        )
        .agg(F.count("*").alias("n_stations"), *bounding_box())
    )


def _prune_candidate_cells(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the cells whose minimum distance to the target is within the search radius ``reach``.

    The radius is an upper bound on the distance to the k-th nearest station. It shrinks to the
    farthest corner of any cell with at least k stations.
    """
    lower_gaps = [F.col(f"{axis}_lo") - F.col(axis) for axis in AXES]
    upper_gaps = [F.col(axis) - F.col(f"{axis}_hi") for axis in AXES]
    min_distance = euclidean_norm(
        [F.greatest(a, b, F.lit(0.0)) for a, b in zip(lower_gaps, upper_gaps)]
    )
    max_distance = euclidean_norm(
        [F.least(a, b) for a, b in zip(lower_gaps, upper_gaps)]
    )
    search_radius = F.least("reach", F.when(F.col("n_stations") >= k, max_distance))
    within_radius = F.col("nearest") <= F.col("reach") + _TOLERANCE_KM
    return (
        candidates.withColumns({"nearest": min_distance, "reach": search_radius})
        .filter(within_radius)
        .withColumn("reach", F.min("reach").over(Window.partitionBy(*_PLACE_KEY)))
        .filter(within_radius)
        .select(*_PLACE_KEY, *AXES, "reach", F.col("cell").alias("parent"))
    )


def _expand_to_child_cells(
    frontier: DataFrame, children: DataFrame, n_bytes: int
) -> DataFrame:
    """Replace each target's candidate cells with their children."""
    if not fits_broadcast(frontier.sparkSession, n_bytes):
        # A salted join reads its input twice, so checkpoint to avoid recomputing earlier levels.
        frontier = checkpoint(frontier)
    return skew_safe_join(frontier, children, ["parent"], lookup_bytes=n_bytes)


def _find_nearest_to_places(
    targets: DataFrame, positions: DataFrame, k: int
) -> DataFrame:
    # Ties are broken by id, so only the first k ids at one position can be among the nearest.
    position_window = Window.partitionBy("lat", "lon").orderBy("station")
    ranked = positions.withColumn("nth", F.row_number().over(position_window))
    stations = checkpoint(ranked.filter(F.col("nth") <= k).drop("nth"))
    boxes = checkpoint(_compute_cell_bounding_boxes(stations))
    level_stats = (
        boxes.groupBy("level").agg(F.count("*"), F.max("n_stations")).collect()
    )
    n_cells = {level: count for level, count, _ in level_stats}
    last_level = min(
        (
            level
            for level, _, max_stations in level_stats
            if max_stations <= _SMALL_STATION_COUNT
        ),
        default=_DEEPEST_LEVEL,
    )
    first_level = max(
        (
            level
            for level in n_cells
            if n_cells[level] <= _SMALL_STATION_COUNT and level <= last_level
        ),
        default=1,
    )

    hashed = targets.withColumn("place_hash", F.xxhash64(*PLACE_COLUMNS))
    initial_cols = {
        **cartesian_coordinates(*PLACE_COLUMNS),
        "reach": F.lit(float("inf")),
    }
    frontier = spread(hashed.distinct(), "place_hash").withColumns(initial_cols)
    root_cells = (
        boxes.filter(F.col("level") == first_level)
        .select("parent")
        .distinct()
        .collect()
    )
    frontier = frontier.withColumn(
        "parent", F.explode(F.lit([cell for (cell,) in root_cells] or [0]))
    )
    for level in sorted(n_cells.keys() & range(first_level, last_level + 1)):
        cells = boxes.filter(F.col("level") == level).drop("level")
        frontier = _prune_candidate_cells(
            _expand_to_child_cells(
                frontier, cells, n_cells[level] * fixed_row_bytes(cells)
            ),
            k,
        )

    leaf_stations = stations.withColumn("parent", _cell_id(F.lit(last_level)))
    candidates = _expand_to_child_cells(
        frontier,
        leaf_stations,
        leaf_stations.agg(total_bytes(leaf_stations)).collect()[0][0],
    )
    distance = great_circle_km(*PLACE_COLUMNS, "lat", "lon").alias("distance_km")
    distance_window = Window.partitionBy(*_PLACE_KEY).orderBy("distance_km", "station")
    return (
        candidates.select(*_PLACE_KEY, "station", distance)
        .withColumn("nearness", F.row_number().over(distance_window))
        .filter(F.col("nearness") <= k)
        .drop("place_hash")
    )


def nearest_stations(
    requests: DataFrame, positions: DataFrame, k: int = 3
) -> DataFrame:
    """Return each request's k nearest stations as ``target_id, nearness, station, distance_km``.

    Ties are broken by station id. Requests without a valid position are dropped, and duplicate
    positions are searched only once.
    """
    valid_requests = requests.filter(is_valid_position(*PLACE_COLUMNS)).select(
        "target_id", *PLACE_COLUMNS
    )
    nearest = checkpoint(
        _find_nearest_to_places(valid_requests.select(*PLACE_COLUMNS), positions, k)
    )
    joined = skew_safe_join(valid_requests, nearest, PLACE_COLUMNS)
    return joined.select("target_id", "nearness", "station", "distance_km")

"""Cluster stations into climate zones by seasonally adjusted temperature mean and variability."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.readings import filter_valid_readings
from isotherm.session import checkpoint

Centre = tuple[float, float]

_TRAITS = ["warmth_c", "spread_c"]
_MAX_ITERATIONS = 100
# Clustering has converged when no centre moves further than this tolerance, in degrees.
_SETTLED_C = 1e-4


def compute_station_features(temperature: DataFrame) -> DataFrame:
    """Return ``station, warmth_c, spread_c``: the mean and standard deviation of anomalies.

    Anomalies are relative to the monthly normal, the network-wide mean for that calendar month.
    Readings are scanned once; everything else is derived from their moments per station and month.
    """
    moments = checkpoint(
        filter_valid_readings(temperature, "temp_c")
        .groupBy("station", F.month("obs_date").alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.avg("temp_c").alias("mean"),
            F.var_pop("temp_c").alias("variance"),
        )
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("n") * value) / F.sum("n")

    monthly_normals = moments.groupBy("month").agg(
        weighted_mean(F.col("mean")).alias("norm")
    )
    anomaly = F.col("mean") - F.col("norm")
    variance = (
        weighted_mean(F.col("variance") + anomaly**2) - weighted_mean(anomaly) ** 2
    )
    return (
        moments.join(F.broadcast(monthly_normals), "month")
        .groupBy("station")
        .agg(
            weighted_mean(anomaly).alias("warmth_c"),
            F.sqrt(F.greatest(variance, F.lit(0.0))).alias("spread_c"),
        )
    )


def _nearest_centre(centres: list[Centre]) -> Column:
    """Return a struct of the ``distance`` to the nearest centre and its 1-based ``zone``."""
    candidates = [
        F.struct(
            F.hypot(F.col("warmth_c") - warmth, F.col("spread_c") - spread).alias(
                "distance"
            ),
            F.lit(zone).alias("zone"),
        )
        for zone, (warmth, spread) in enumerate(centres, start=1)
    ]
    return F.array_min(F.array(*candidates))


def _fit_zone_centres(features: DataFrame, n_zones: int, seed: int) -> list[Centre]:
    """Fit k-means centres with no empty clusters, ordered by their stations' mean ``warmth_c``."""
    vectors = VectorAssembler(inputCols=_TRAITS, outputCol="features").transform(
        features
    )
    model = KMeans(k=n_zones, seed=seed, maxIter=_MAX_ITERATIONS, tol=_SETTLED_C).fit(
        vectors
    )
    centres = [
        (float(warmth), float(spread)) for warmth, spread in model.clusterCenters()
    ]
    # Spark may leave a cluster empty. If so, reseed it with the station farthest from its centre
    # and iterate until convergence. Usually the centres have already converged on the first pass.
    for _ in range(_MAX_ITERATIONS):
        zone_stats = (
            features.select(*_TRAITS, _nearest_centre(centres).alias("nearest"))
            .groupBy("nearest.zone")
            .agg(*map(F.avg, _TRAITS), F.max(F.struct("nearest.distance", *_TRAITS)))
            .collect()
        )
        centre_by_mean = {
            (warmth, spread): centres[zone - 1]
            for zone, warmth, spread, _ in zone_stats
        }
        max_distance, *outlier = max(farthest for *_, farthest in zone_stats)
        if len(centre_by_mean) < n_zones and max_distance > 0:
            centres = [*centre_by_mean.values(), tuple(outlier)]
        elif any(
            math.dist(mean, centre) > _SETTLED_C
            for mean, centre in centre_by_mean.items()
        ):
            centres = list(centre_by_mean)
        else:
            return [centre_by_mean[mean] for mean in sorted(centre_by_mean)]
    raise RuntimeError(f"the zone centres did not settle in {_MAX_ITERATIONS} passes")


def assign_climate_zones(
    temperature: DataFrame, n_zones: int = 5, seed: int = 42
) -> DataFrame:
    """Return station features with a k-means ``zone_id``, numbered from coldest to warmest."""
    features = checkpoint(compute_station_features(temperature))
    if features.isEmpty():
        return features.withColumn("zone_id", F.lit(None).cast("int"))
    centres = _fit_zone_centres(features, n_zones, seed)
    return features.withColumn("zone_id", _nearest_centre(centres).getField("zone"))

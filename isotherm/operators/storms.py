"""Detect rainstorm events by clustering heavy-precipitation station-days in space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.sites import with_cluster
from isotherm.operators.summaries import daily_precipitation

STORM_DAY_MM = 20.0


def rainstorm_events(
    precipitation: DataFrame,
    positions: DataFrame,
    storm_day_mm: float = STORM_DAY_MM,
    link_km: float = 100.0,
) -> DataFrame:
    """Return the peak, date range, and station and station-day counts of each rainstorm event.

    Station-days of at least ``storm_day_mm`` are linked if they are at most a day and ``link_km``
    apart, and each connected component is an event. Peak ties are broken by earliest date, then
    smallest station id. Stations without a position are excluded.
    """
    storm_days = daily_precipitation(precipitation).filter(
        F.col("precip_mm") >= storm_day_mm
    )
    # Two dates share a layer if and only if they are at most a day apart.
    day = F.unix_date("obs_date")
    clustered = with_cluster(
        storm_days.join(positions, "station"), link_km, F.array(day - 1, day)
    )
    peak_sort_key = F.struct((-F.col("precip_mm")).alias("lack"), "obs_date", "station")
    events = clustered.groupBy("cluster").agg(
        F.min(peak_sort_key).alias("peak"),
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count_distinct("station").alias("n_stations"),
        F.count("*").alias("n_station_days"),
    )
    return events.select(
        F.col("peak.station").alias("peak_station"),
        F.col("peak.obs_date").alias("peak_date"),
        (-F.col("peak.lack")).alias("peak_mm"),
        *events.drop("cluster", "peak").columns,
    )

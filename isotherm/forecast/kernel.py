"""Kernel regression (Nadaraya, 1964; Watson, 1964): forecasts as weighted means of past readings.

Each reading has three weights, based on its distance from the target in space, season and hour.
The sum kernel adds them and the product kernel multiplies them. Each weight depends on a
different part of the target, so the history does not need to be weighted once per target. It is
aggregated exactly in three steps, and only the first one scans it:

1. by station, hour of day and target *date*, applying the season weight;
2. by target *place*, date and hour of day, applying the distance weight;
3. by target, applying the hour weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.forecast import terms
from isotherm.forecast.seasons import SeasonBlocks
from isotherm.forecast.targets import Place, at_hours
from isotherm.functions.geo import great_circle_km
from isotherm.functions.kernels import (
    Bandwidths,
    gaussian,
    hour_weight,
    season_weight,
    weighted_mean,
    zero_if_negligible,
)
from isotherm.operators.joins import (
    fits_broadcast,
    measure_table_bytes,
    skew_safe_join,
    spread,
    total_bytes,
)
from isotherm.operators.readings import HOUR_KEY, filter_hourly_readings
from isotherm.operators.stations import with_position
from isotherm.session import get_shuffle_partitions

# Column names of the total weight and the weighted temperature sum for each method.
TOTALS_BY_METHOD = {
    "kernel_sum": ("sum_weight", "sum_weighted"),
    "kernel_product": ("product_weight", "product_weighted"),
}
METHODS = tuple(TOTALS_BY_METHOD)
TOTALS = (
    "n_readings",
    *TOTALS_BY_METHOD["kernel_sum"],
    *TOTALS_BY_METHOD["kernel_product"],
)
HELD_OUT_COLUMN = "held_out_station"
BANDWIDTH_COLUMNS = ["h_km", "h_days", "h_hours"]


class Cutoff(Enum):
    """The rule that determines which readings a forecast may use."""

    DATE_AND_HOUR = "date_and_hour"
    """Require both an earlier date and an earlier hour: a 04:00 forecast uses only night hours."""
    INSTANT = "instant"
    """Use all readings before the target time, including earlier hours of the target date."""


def _explode_values(values: set[float]) -> Column:
    """Explode the values into one row each, or return a literal if there is only one."""
    options = [float(value) for value in sorted(values)]
    return F.lit(options[0]) if len(options) == 1 else F.explode(F.lit(options))


def _aggregate_by_station(
    temperature: DataFrame, seasons: SeasonBlocks, cutoff: Cutoff
) -> DataFrame:
    """Step 1: collect hourly sums into an ``hours`` array per ``station, target_date, h_days``.

    Keeping a station's hours in one row means its distance to a place is computed only once.
    ``hour_limited`` flags the sums that apply only to later target hours.
    """
    is_instant = cutoff is Cutoff.INSTANT
    sums = seasons.unpack(
        spread(seasons.packed_sums(temperature, is_instant), "station")
    )
    hour_limited = (
        F.col("own_date").eqNullSafe(F.col("target_date"))
        if is_instant
        else F.lit(True)
    )
    sum_columns = [name for name in sums.columns if name.startswith("sum_")]
    hours = F.collect_list(
        F.struct("obs_hour", hour_limited.alias("hour_limited"), *sum_columns)
    )
    return sums.groupBy("station", "target_date", "h_days").agg(hours.alias("hours"))


def _aggregate_by_place(
    pairs: DataFrame, place_key: list[str], widths_km: set[float], totals: Sequence[str]
) -> DataFrame:
    """Step 2: aggregate station-place pairs by place, bandwidths and hour."""
    if HELD_OUT_COLUMN in place_key:
        pairs = pairs.filter(~F.col("station").eqNullSafe(F.col(HELD_OUT_COLUMN)))
    return (
        pairs.withColumn(
            "km", great_circle_km("lat", "lon", "target_lat", "target_lon")
        )
        .withColumn("h_km", _explode_values(widths_km))
        .withColumn("d", gaussian(F.col("km"), F.col("h_km")))
        .select(*place_key, "h_km", "h_days", "d", F.inline("hours"))
        .groupBy(*place_key, "h_km", "h_days", "obs_hour", "hour_limited")
        .agg(*terms.distance_aggregates(totals))
    )


def _hour_weight(width: float | Column) -> Column:
    return hour_weight(F.col("target_hour") - F.col("obs_hour"), width)


def compute_kernel_totals(
    temperature: DataFrame,
    positions: DataFrame,
    targets: DataFrame,
    totals: Sequence[str] = TOTALS,
    bandwidth_grid: Sequence[Bandwidths] = (Bandwidths(),),
    cutoff: Cutoff = Cutoff.DATE_AND_HOUR,
) -> DataFrame:
    """Compute ``totals`` for each target with an eligible reading. They are additive over batches.

    ``targets`` holds distinct rows with a position, date and hour, and any non-null id columns.
    If it has a ``held_out_station`` column, that station's readings are excluded for the row.
    Each target gets a row for every combination of the bandwidths in ``bandwidth_grid``.
    """
    place_key = [column for column in targets.columns if column != "target_hour"]
    by_day = targets.filter(F.col("target_date").isNotNull()).groupBy(
        F.unix_date("target_date")
    )
    bytes_by_day = dict(by_day.agg(total_bytes(targets)).collect())
    seasons = SeasonBlocks(
        bytes_by_day,
        {widths.days for widths in bandwidth_grid},
        terms.station_terms(totals),
    )
    pairs = skew_safe_join(
        _aggregate_by_station(temperature, seasons, cutoff).join(positions, "station"),
        targets.select(*place_key).distinct(),
        ["target_date"],
        lookup_bytes=sum(bytes_by_day.values()),
    )
    return (
        _aggregate_by_place(
            pairs, place_key, {widths.km for widths in bandwidth_grid}, totals
        )
        .join(targets, place_key)
        .filter(~F.col("hour_limited") | (F.col("obs_hour") < F.col("target_hour")))
        .withColumn(
            "h_hours", _explode_values({widths.hours for widths in bandwidth_grid})
        )
        .withColumn("h", _hour_weight(F.col("h_hours")))
        .groupBy(*targets.columns, *BANDWIDTH_COLUMNS)
        .agg(*terms.hour_aggregates(totals))
    )


def _distance_weight(place: Place, widths: Bandwidths) -> Column:
    return gaussian(
        great_circle_km("lat", "lon", F.lit(place.lat), F.lit(place.lon)), widths.km
    )


def _season_weight(place: Place, widths: Bandwidths) -> Column:
    return season_weight(F.datediff(F.lit(place.day), "obs_date"), widths.days)


def compute_totals_at_place(
    temperature: DataFrame,
    positions: DataFrame,
    place: Place,
    widths: Bandwidths = Bandwidths(),
) -> DataFrame:
    """Compute the :data:`TOTALS` per ``target_hour`` for a full day at one place.

    Follows the steps of :func:`compute_kernel_totals`, with literals instead of a targets table.
    """
    return (
        filter_hourly_readings(temperature, before=place.day)
        .withColumn("s", _season_weight(place, widths))
        .groupBy("station", "obs_hour")
        .agg(*terms.season_aggregates(TOTALS))
        .join(positions, "station")
        .withColumn("d", _distance_weight(place, widths))
        .groupBy("obs_hour")
        .agg(*terms.distance_aggregates(TOTALS))
        .transform(at_hours)
        .filter(F.col("obs_hour") < F.col("target_hour"))
        .withColumn("h", _hour_weight(widths.hours))
        .groupBy("target_hour")
        .agg(*terms.hour_aggregates(TOTALS))
    )


def forecasts_from_totals(methods: Sequence[str] = METHODS) -> list[Column]:
    """Return a ``<method>_c`` forecast column per method, null where the weight is negligible."""
    totals = {method: TOTALS_BY_METHOD[method] for method in methods}
    return [
        weighted_mean(weighted_sum, total_weight).alias(f"{method}_c")
        for method, (total_weight, weighted_sum) in totals.items()
    ]


def kernel_forecast(
    temperature: DataFrame,
    positions: DataFrame,
    targets: DataFrame,
    widths: Bandwidths = Bandwidths(),
    cutoff: Cutoff = Cutoff.DATE_AND_HOUR,
    methods: Sequence[str] = METHODS,
) -> DataFrame:
    """Return targets with ``n_readings`` and a forecast per method, using all eligible readings."""
    required = [
        "n_readings",
        *(total for method in methods for total in TOTALS_BY_METHOD[method]),
    ]
    totals = compute_kernel_totals(
        temperature, positions, targets, required, [widths], cutoff
    )
    return totals.select(
        *targets.columns, "n_readings", *forecasts_from_totals(methods)
    )


def estimate_probability_below(
    temperature: DataFrame,
    positions: DataFrame,
    targets: DataFrame,
    threshold_c: float = 0.0,
    widths: Bandwidths = Bandwidths(),
) -> DataFrame:
    """Return targets with ``chance``, the probability of a temperature below ``threshold_c``.

    This is the fraction of product-kernel weight on readings below the threshold. The default
    gives the risk of frost, which a point forecast of, say, 2 degrees does not convey.
    """
    is_below = (F.col("temp_c") < threshold_c).cast("double")
    outcomes = filter_hourly_readings(temperature).withColumn("temp_c", is_below)
    probabilities = kernel_forecast(
        outcomes, positions, targets, widths, methods=["kernel_product"]
    )
    return probabilities.withColumnRenamed("kernel_product_c", "chance")


def compute_kernel_support(
    temperature: DataFrame,
    positions: DataFrame,
    targets: DataFrame,
    widths: Bandwidths = Bandwidths(),
    min_weight: float = 1e-100,
) -> DataFrame:
    """Compute reliability metrics for product-kernel forecasts with at least ``min_weight``.

    ``effective_n`` is the effective sample size, and ``spread_c`` is the weighted standard
    deviation of the contributing temperatures.
    """
    weight = F.col("product_weight")
    mean = F.col("product_weighted") / weight
    variance = F.col("product_weighted_squares") / weight - mean**2
    square_totals = ["product_weighted_squares", "product_squared_weights"]
    required = [*TOTALS_BY_METHOD["kernel_product"], *square_totals]
    totals = compute_kernel_totals(temperature, positions, targets, required, [widths])
    return totals.filter(weight >= min_weight).select(
        *targets.columns,
        weight.alias("total_weight"),
        (weight**2 / F.col("product_squared_weights")).alias("effective_n"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("spread_c"),
    )


def compute_time_weights(
    temperature: DataFrame,
    place: Place = Place(),
    hour: int = 24,
    widths: Bandwidths = Bandwidths(),
) -> DataFrame:
    """Compute ``w_season`` and ``w_hour`` for readings before ``place.day``. Needs no positions."""
    return filter_hourly_readings(temperature, before=place.day).select(
        *HOUR_KEY,
        "temp_c",
        zero_if_negligible(_season_weight(place, widths)).alias("w_season"),
        zero_if_negligible(hour_weight(hour - F.col("obs_hour"), widths.hours)).alias(
            "w_hour"
        ),
    )


def compute_reading_weights(
    temperature: DataFrame,
    positions: DataFrame,
    place: Place = Place(),
    hour: int = 24,
    widths: Bandwidths = Bandwidths(),
) -> DataFrame:
    """Return every eligible reading with its three weights, to explain a single forecast."""
    distance_weight = zero_if_negligible(_distance_weight(place, widths))
    stations = positions.select("station", distance_weight.alias("w_distance"))
    eligible = compute_time_weights(temperature, place, hour, widths).filter(
        F.col("obs_hour") < hour
    )
    joined = with_position(eligible, stations)
    return joined.select(*HOUR_KEY, "temp_c", "w_distance", "w_season", "w_hour")


def compute_distance_weights(
    positions: DataFrame, places: DataFrame, widths: Bandwidths = Bandwidths()
) -> DataFrame:
    """Return ``place_id, station, distance_km, w_distance`` for every place-station pair.

    Stations are first repartitioned across all tasks. If ``places`` is too large to broadcast,
    stations are hashed into blocks and ``places`` is replicated for each block.
    """
    spark = positions.sparkSession
    n_bytes = measure_table_bytes(places)
    n_blocks = 1 if fits_broadcast(spark, n_bytes) else get_shuffle_partitions(spark)
    block_id = F.pmod(F.hash("station"), F.lit(n_blocks))
    stations = spread(positions, "station", "lat").withColumn("block", block_id)
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    replicated_places = places.select(
        "place_id", "target_lat", "target_lon", all_block_ids
    )
    distance_km = great_circle_km("lat", "lon", "target_lat", "target_lon").alias(
        "distance_km"
    )
    pairs = skew_safe_join(
        stations, replicated_places, ["block"], lookup_bytes=n_bytes * n_blocks
    )
    return pairs.select("place_id", "station", distance_km).withColumn(
        "w_distance", zero_if_negligible(gaussian(F.col("distance_km"), widths.km))
    )

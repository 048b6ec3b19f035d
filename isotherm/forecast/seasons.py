"""Season-weighted aggregation of the full history for many target dates in one scan.

Duplicating each reading per target date would cost one hash lookup per date, which would dominate
forecast runtime. Instead, dates are packed into *blocks*, where each has a *lane* (a column group).
Each reading is looked up once per block, and lanes are unpivoted to rows only after aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.forecast.terms import product_sql, sum_column_name
from isotherm.functions.calendar import SEASON_DAYS, season_distance, season_phase
from isotherm.functions.kernels import gaussian
from isotherm.functions.numbers import double_array
from isotherm.operators.joins import fixed_row_bytes, skew_safe_join
from isotherm.operators.readings import filter_hourly_readings

# Wide rows take longer to compile, so lanes are added only until the block count drops to
# _FEW_BLOCKS, with at most _MAX_SUMS sum columns per row.
_FEW_BLOCKS = 4
_MAX_SUMS = 48


class SeasonBlocks:
    """All (target date, season bandwidth) pairs, packed into blocks. Dates are Unix epoch days.

    ``terms`` are the products of season weight and temperature to sum. Readings whose seasonal
    distance from a date exceeds ``reach_days`` may be excluded from its sums; by default none are.
    """

    def __init__(
        self,
        target_days: Collection[int],
        widths_days: Collection[float],
        terms: Sequence[str],
        reach_days: int = SEASON_DAYS // 2,
    ) -> None:
        pairs = sorted(product(target_days, widths_days))
        self._n_pairs = len(pairs)
        self._terms = terms
        self._reach_days = reach_days
        self._n_lanes = max(
            1, min(math.ceil(len(pairs) / _FEW_BLOCKS), _MAX_SUMS // len(terms))
        )
        self._days = double_array(day for day, _ in pairs).cast("array<int>")
        self._widths = double_array(width for _, width in pairs)
        self._slots = {
            f"{sum_column_name(term)}_{lane}": (term, lane)
            for term, lane in product(terms, range(self._n_lanes))
        }

    @property
    def columns(self) -> list[str]:
        """Names of the packed sum columns, one per term and lane."""
        return list(self._slots)

    def _weights(self, spark: SparkSession) -> DataFrame:
        """Build a lookup of each lane's day and weight by phase and block (its first pair's index)."""
        slice_start = F.col("block") + 1
        blocks = spark.range(0, self._n_pairs, self._n_lanes, 1).selectExpr(
            "int(id) AS block"
        )
        lane_exprs = [
            f"get({name}, {lane}) AS {name}_{lane}"
            for name, lane in product(("day", "s"), range(self._n_lanes))
        ]
        return (
            blocks.select(
                "block",
                F.slice(self._days, slice_start, self._n_lanes).alias("day"),
                F.slice(self._widths, slice_start, self._n_lanes).alias("width"),
                F.explode(F.sequence(F.lit(0), F.lit(SEASON_DAYS - 1))).alias("phase"),
            )
            .withColumn(
                "gap",
                F.transform("day", lambda day: season_distance(day - F.col("phase"))),
            )
            .filter(F.array_min("gap") <= self._reach_days)
            .withColumn("s", F.zip_with("gap", "width", gaussian))
            .selectExpr("phase", "block", *lane_exprs)
        )

    def packed_sums(
        self, temperature: DataFrame, with_target_day: bool = False
    ) -> DataFrame:
        """Sum readings before each lane's date into :attr:`columns` by ``station, obs_hour, block``.

        If ``with_target_day`` is set, readings on the target date are included too. They are
        grouped into separate rows, with that date as ``own_date``.
        """
        group_keys = ["station", "obs_hour", "block"]
        if with_target_day:
            days_sql = ", ".join(f"day_{lane}" for lane in range(self._n_lanes))
            group_keys.append(
                F.expr(
                    f"if(unix_date(obs_date) IN ({days_sql}), obs_date, NULL) AS own_date"
                )
            )
        aggregates = []
        for column, (term, lane) in self._slots.items():
            date_filter = (
                f"unix_date(obs_date) {'<=' if with_target_day else '<'} day_{lane}"
            )
            term_sql = product_sql(term, s=f"s_{lane}", t="temp_c")
            aggregates.append(
                F.expr(f"sum({term_sql}) FILTER (WHERE {date_filter}) AS {column}")
            )
        readings = filter_hourly_readings(temperature).withColumn(
            "phase", season_phase("obs_date")
        )
        weights = self._weights(temperature.sparkSession)
        n_bytes = (
            math.ceil(self._n_pairs / self._n_lanes)
            * SEASON_DAYS
            * fixed_row_bytes(weights)
        )
        weighted_readings = skew_safe_join(
            readings, weights, ["phase"], lookup_bytes=n_bytes
        )
        return weighted_readings.groupBy(*group_keys).agg(*aggregates)

    def unpack(self, packed_df: DataFrame) -> DataFrame:
        """Unpivot to one row per non-empty lane, with its ``target_date``, ``h_days`` and sums."""
        keys = [
            name for name in packed_df.columns if name not in ("block", *self._slots)
        ]
        sum_columns = [sum_column_name(term) for term in self._terms]
        lane_structs = ", ".join(
            f"struct(block + {lane} AS pair, {', '.join(f'{s}_{lane} AS {s}' for s in sum_columns)})"
            for lane in range(self._n_lanes)
        )
        unpivoted_df = packed_df.selectExpr(
            *keys, f"inline(array({lane_structs}))"
        ).dropna(subset=sum_columns)
        target_date = F.date_from_unix_date(F.get(self._days, "pair")).alias(
            "target_date"
        )
        return unpivoted_df.select(
            *keys,
            target_date,
            F.get(self._widths, "pair").alias("h_days"),
            *sum_columns,
        )

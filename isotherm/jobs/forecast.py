"""Forecast jobs: single- and multi-location forecasts, model training and batch scoring."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.forecast import trees
from isotherm.forecast.backtest import METHODS
from isotherm.forecast.history import target_features
from isotherm.forecast.kernel import (
    Cutoff,
    forecasts_from_totals,
    kernel_forecast,
    compute_totals_at_place,
)
from isotherm.forecast.targets import PLACE_DATE_KEY, Place, at_hours, is_valid_request
from isotherm.functions.calendar import hour_label
from isotherm.functions.kernels import Bandwidths
from isotherm.jobs.load import read_input
from isotherm.operators.joins import skew_safe_join
from isotherm.operators.readings import in_hour_sample, filter_hourly_readings
from isotherm.session import checkpoint, run_concurrently, create_small_df
from isotherm.sources.delivery import TEMPERATURE_LINE, run_with_quarantine
from isotherm.sources.files import HadoopFileSystem
from isotherm.sources.lines import read_lines
from isotherm.sources.reports import write_report, write_single_file
from isotherm.sources.warehouse import write_table


def forecast_day(
    history: DataFrame,
    positions: DataFrame,
    place: Place,
    bandwidths: Bandwidths = Bandwidths(),
    settings: trees.TreeSettings = trees.TreeSettings(),
) -> DataFrame:
    """Return ``target_hour`` and the forecasts of all four methods from a materialized history."""
    spark = history.sparkSession
    totals = compute_totals_at_place(history, positions, place, bandwidths)
    kernel_df, models = run_concurrently(
        spark,
        lambda: checkpoint(totals.select("target_hour", *forecasts_from_totals())),
        lambda: trees.fit_models(trees.with_features(history), settings=settings),
    )
    tree_df = trees.predict(at_hours(place.as_table(spark)), target_features(), models)
    forecasts = tree_df.join(kernel_df, "target_hour", "left")
    return forecasts.select("target_hour", *(f"{method}_c" for method in METHODS))


class ParsedHistory(NamedTuple):
    """Training data parsed from a delivery, with rejected rows keyed by quarantine name."""

    history: DataFrame
    positions: DataFrame
    rejected: dict[str, DataFrame]

    def screen(
        self, output_dir: str, strict: bool, job_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Run ``job_fn`` while quarantining rejected rows, or fail on them if ``strict``."""
        quarantines = {
            f"{output_dir}/quarantine/{name}": df for name, df in self.rejected.items()
        }
        return run_with_quarantine(quarantines, strict, job_fn)


def load_history_from_text(
    spark: SparkSession,
    temperature_path: str,
    stations_path: str,
    cutoff_date: date,
    fraction: float = 1.0,
    seed: int = 42,
) -> ParsedHistory:
    """Materialize a parsed sample with station positions, plus the rejected lines, in one scan."""
    stations = read_input(spark, "stations", stations_path)
    positions = checkpoint(stations.rows)
    validated = TEMPERATURE_LINE.judge(read_lines(spark, temperature_path))
    is_malformed = F.col("reason").isNotNull()
    is_rejected = is_malformed | F.col("lat").isNull()
    is_sampled = (F.col("obs_date") < cutoff_date) & in_hour_sample(fraction, seed)
    raw_cols = {
        name: F.when(is_rejected, F.col(name)) for name in ("file_name", "line")
    }
    joined = skew_safe_join(validated, positions, ["station"], "left")
    staged = trees.materialize_history(
        joined.filter(is_rejected | is_sampled).withColumns(raw_cols)
    )
    rejected = {
        "temperature": staged.filter(is_malformed).select(
            "file_name", "line", "reason"
        ),
        "stations": stations.rejected,
        "unknown_stations": staged.filter(is_rejected & ~is_malformed).drop(
            "reason", "lat", "lon"
        ),
    }
    history = filter_hourly_readings(staged.filter(~is_rejected)).drop(
        "file_name", "line", "reason"
    )
    return ParsedHistory(history, positions, rejected)


def forecast_job(
    spark: SparkSession,
    temperature_path: str,
    stations_path: str,
    output_dir: str,
    place: Place = Place(),
    bandwidths: Bandwidths = Bandwidths(),
    fraction: float = 0.05,
    seed: int = 42,
    strict: bool = False,
) -> DataFrame:
    """Forecast one day at one location from a deterministic sample of earlier raw readings.

    Writes one directory per method under ``output_dir``, each with a single file of
    ``HH:00:00;degrees`` lines from hour 24 down to 4. Malformed lines and readings from stations
    without a position go to ``<output_dir>/quarantine``; if ``strict``, they fail the job instead.
    """
    HadoopFileSystem(spark).require_absent(output_dir)
    parsed = load_history_from_text(
        spark, temperature_path, stations_path, place.day, fraction, seed
    )

    def forecast_and_write() -> DataFrame:
        history, positions, _ = parsed
        forecasts = forecast_day(
            history, positions, place, bandwidths, trees.TreeSettings(seed=seed)
        )
        # Safe to collect: one row per forecast hour, regardless of the history size.
        hourly_df = create_small_df(
            spark, sorted(forecasts.collect(), reverse=True), forecasts.schema
        )
        label = hour_label("target_hour").alias("time")
        outputs = {
            method: hourly_df.select(label, F.col(f"{method}_c")) for method in METHODS
        }
        run_concurrently(
            spark,
            *(
                partial(write_single_file, outputs[m], f"{output_dir}/{m}")
                for m in outputs
            ),
        )
        return hourly_df

    return parsed.screen(output_dir, strict, forecast_and_write)


def places_job(
    temperature: DataFrame,
    positions: DataFrame,
    places: DataFrame,
    output_dir: str,
    training_end: date,
    bandwidths: Bandwidths = Bandwidths(),
    cutoff: Cutoff = Cutoff.DATE_AND_HOUR,
) -> DataFrame:
    """Forecast one day for each of ``places`` with all four methods, using the full archive.

    Writes one directory per method under a new ``output_dir``, with ``place_id;HH:00:00;degrees``
    lines sorted by place, then from hour 24 down to 4. Kernel forecasts are null when there are no
    readings to weight. Tree models are trained on readings before ``training_end``, and their
    forecasts are null for target dates before it.
    """
    spark = temperature.sparkSession
    HadoopFileSystem(spark).require_absent(output_dir)
    targets = at_hours(places.select("place_id", *PLACE_DATE_KEY))
    join_keys = ["place_id", "target_hour"]
    kernel_df, models = run_concurrently(
        spark,
        lambda: checkpoint(
            kernel_forecast(temperature, positions, targets, bandwidths, cutoff)
        ),
        lambda: trees.fit_models(
            trees.build_archive_training_set(temperature, positions, training_end)
        ),
    )
    eligible_targets = targets.filter(
        is_valid_request() & (F.col("target_date") >= training_end)
    )
    tree_df = trees.predict(eligible_targets, target_features(), models)
    forecasts = targets.join(kernel_df, join_keys, "left").join(
        tree_df, join_keys, "left"
    )
    forecasts = forecasts.select(*join_keys, *(f"{method}_c" for method in METHODS))
    forecasts = checkpoint(forecasts.orderBy("place_id", F.desc("target_hour")))
    label = hour_label("target_hour").alias("time")
    outputs = {
        method: forecasts.select("place_id", label, f"{method}_c") for method in METHODS
    }
    run_concurrently(
        spark,
        *(partial(write_report, outputs[m], f"{output_dir}/{m}") for m in outputs),
    )
    return forecasts


def fit_and_save_models(
    training_df: DataFrame, paths: Mapping[str, str], settings: trees.TreeSettings
) -> dict[str, str | None]:
    """Fit a model for each method in ``paths`` and save it to its path, which must not exist.

    Returns each model's path, or ``None`` if the training set is empty and nothing was saved.
    """
    spark = training_df.sparkSession
    models = trees.fit_models(training_df, list(paths), settings)

    def save(method: str) -> str | None:
        model = models[method]
        return None if model is None else trees.save_model(spark, model, paths[method])

    return dict(zip(paths, run_concurrently(spark, *(partial(save, m) for m in paths))))


def training_job(
    history: DataFrame,
    paths: Mapping[str, str],
    settings: trees.TreeSettings = trees.TreeSettings(),
) -> dict[str, str | None]:
    """Run :func:`fit_and_save_models` on ``history``, failing fast if any path already exists."""
    for path in paths.values():
        HadoopFileSystem(history.sparkSession).require_absent(path)
    return fit_and_save_models(trees.build_training_set(history), paths, settings)


def scoring_job(
    requests: DataFrame,
    model_paths: Mapping[str, str | None],
    output_dir: str,
    earliest: date | None = None,
) -> DataFrame:
    """Score all requests with each method's saved model and write the results to a new table."""
    loaders = [
        partial(trees.load_model, path, method) for method, path in model_paths.items()
    ]
    models = dict(zip(model_paths, run_concurrently(requests.sparkSession, *loaders)))
    return write_table(trees.answer_requests(requests, models, earliest), output_dir)

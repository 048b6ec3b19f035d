"""Live forecasting: kernels refined by each batch, and forests that answer live requests."""

from __future__ import annotations

import logging
from dataclasses import asdict
from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.forecast import trees, verification
from isotherm.forecast.history import build_located_history
from isotherm.forecast.kernel import (
    TOTALS,
    forecasts_from_totals,
    compute_totals_at_place,
)
from isotherm.forecast.targets import Place
from isotherm.functions.kernels import Bandwidths
from isotherm.jobs.forecast import training_job
from isotherm.operators.readings import HOUR_KEY, filter_hourly_readings
from isotherm.sources.files import HadoopFileSystem
from isotherm.streaming.live_table import (
    IncrementalAggregation,
    start_incremental_aggregation,
)
from isotherm.streaming.sinks import (
    append_batch_if_absent,
    read_committed_batches,
    start,
)

log = logging.getLogger(__name__)

_PREDICTION_SCHEMA = "target_id bigint, scored boolean, predicted_temp_c double"
_FORECAST_COLUMNS = ["target_id", "target_lat", "target_lon", "predicted_temp_c"]
_HISTORY_SCHEMA = "obs_date date, obs_hour int, lat double, lon double, temp_c double"


def _compute_kernel_totals(
    batch: DataFrame, positions: DataFrame, place: dict, widths: dict
) -> DataFrame:
    target = Place(place["lat"], place["lon"], date.fromisoformat(place["day"]))
    return compute_totals_at_place(batch, positions, target, Bandwidths(**widths))


def _merge_kernel_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("target_hour").agg(
        *(F.sum(name).alias(name) for name in TOTALS)
    )


def _finalize_forecasts(totals: DataFrame, **_) -> DataFrame:
    return totals.select("target_hour", "n_readings", *forecasts_from_totals())


_KERNEL_FORECAST = IncrementalAggregation(
    "kernel forecast", _merge_kernel_totals, _finalize_forecasts, _compute_kernel_totals
)


def kernel_forecast(
    temperature: DataFrame,
    positions: DataFrame,
    folder: str,
    place: Place = Place(),
    widths: Bandwidths = Bandwidths(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain both kernel forecasts for one place and day, storing only hourly weight totals."""
    settings = {
        "place": asdict(place) | {"day": place.day.isoformat()},
        "widths": asdict(widths),
    }
    return start_incremental_aggregation(
        temperature, folder, _KERNEL_FORECAST, interval, positions=positions, **settings
    )


def _predict_requests(
    requests: DataFrame, model: trees.TreeModel | None, earliest: date | None = None
) -> DataFrame:
    return trees.answer_requests(requests, {"predicted_temp": model}, earliest)


def _load_or_train_forest(
    history: DataFrame, folder: str, settings: trees.TreeSettings
) -> trees.TreeModel | None:
    """Load the job's random forest, first training it on ``history`` and saving it if missing."""
    path = f"{folder}/model"
    if not HadoopFileSystem(history.sparkSession).exists(path):
        path = training_job(history, {trees.RANDOM_FOREST: path}, settings)[
            trees.RANDOM_FOREST
        ]
    return trees.load_model(path, trees.RANDOM_FOREST)


def score_requests(
    requests: DataFrame,
    history: DataFrame,
    folder: str,
    earliest: date | None = None,
    settings: trees.TreeSettings = trees.TreeSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Score each request exactly once with a fixed random forest and append the predictions.

    The first run trains the model on ``history`` and saves it in ``folder``. Every run scores
    with that saved model, so identical requests get identical predictions across restarts.
    """
    predictions = _predict_requests(
        requests, _load_or_train_forest(history, folder, settings), earliest
    )
    writer = predictions.writeStream.format("parquet").option(
        "path", f"{folder}/answers"
    )
    return start(writer, folder, interval)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions written by :func:`score_requests`."""
    return spark.read.schema(_PREDICTION_SCHEMA).parquet(f"{folder}/answers")


def _merge_verification_state(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_readings", "total_c")]
    return rows.groupBy(*HOUR_KEY, *_FORECAST_COLUMNS).agg(*sums)


def _finalize_verification(
    rows: DataFrame, positions: DataFrame, max_km: float, **_
) -> DataFrame:
    is_forecast = F.col("station").isNull()
    observed_mean = (F.col("total_c") / F.col("n_readings")).alias("observed_c")
    forecasts = rows.filter(is_forecast).select(
        *_FORECAST_COLUMNS, "obs_date", "obs_hour"
    )
    hourly_means = rows.filter(~is_forecast).select(*HOUR_KEY, observed_mean)
    return verification.verify_forecasts(forecasts, hourly_means, positions, max_km)


_FORECAST_VERIFICATION = IncrementalAggregation(
    "verified forecasts", _merge_verification_state, _finalize_verification
)
AGGREGATIONS = (_KERNEL_FORECAST, _FORECAST_VERIFICATION)


def verify_forecasts(
    temperature: DataFrame,
    requests: DataFrame,
    positions: DataFrame,
    history: DataFrame,
    folder: str,
    earliest: date | None = None,
    max_km: float = 100.0,
    interval: str | None = None,
) -> StreamingQuery:
    """Score requests as in :func:`score_requests` and match the forecasts to observations.

    Forecasts and hourly sums are persisted on arrival, so they may arrive in either order.
    Forecasts are immutable, and a late reading from a closer station replaces an earlier match.
    """
    models = {
        "predicted_temp": _load_or_train_forest(history, folder, trees.TreeSettings())
    }
    scored_df = trees.with_predictions(requests, models, earliest).filter("scored")
    forecasts = scored_df.select(
        *_FORECAST_COLUMNS, *verification.observation_time_columns()
    )
    readings = filter_hourly_readings(temperature).select(
        *HOUR_KEY, F.lit(1).alias("n_readings"), F.col("temp_c").alias("total_c")
    )
    combined_df = readings.unionByName(forecasts, allowMissingColumns=True)
    settings = {"positions": positions, "max_km": max_km, "earliest": str(earliest)}
    return start_incremental_aggregation(
        combined_df, folder, _FORECAST_VERIFICATION, interval, **settings
    )


def _get_latest_model_version(spark: SparkSession, models_dir: str) -> int | None:
    """Return the latest model version, or ``None`` if there are no models.

    Models are versioned by their number of training readings, so the latest sorts last.
    """
    versions = HadoopFileSystem(spark).names(models_dir)
    return int(versions[-1]) if versions else None


def _model_path(models_dir: str, n_readings: int | None) -> str | None:
    return None if n_readings is None else f"{models_dir}/{n_readings:020d}"


def retrain(
    temperature: DataFrame,
    positions: DataFrame,
    folder: str,
    models_dir: str,
    settings: trees.TreeSettings = trees.TreeSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Accumulate geolocated readings and retrain on the full history whenever new ones arrive.

    The trigger ``interval`` controls the training cost. Each random forest is published to
    ``models_dir`` only after it is fully saved.
    """
    spark = temperature.sparkSession
    history_dir = f"{folder}/history"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch_if_absent(
            spark,
            history_dir,
            batch_id,
            lambda: build_located_history(batch, positions),
        )
        readings = read_committed_batches(spark, history_dir, _HISTORY_SCHEMA)
        n_readings = readings.count()
        if n_readings > (_get_latest_model_version(spark, models_dir) or 0):
            training_set = trees.build_stored_training_set(readings)
            model = trees.fit_model(training_set, trees.RANDOM_FOREST, settings)
            trees.save_model(spark, model, _model_path(models_dir, n_readings))
            log.info("a forest of %d readings is ready to serve", n_readings)

    return start(temperature.writeStream.foreachBatch(process_batch), folder, interval)


def serve(
    requests: DataFrame, folder: str, models_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Score each request exactly once with the latest model published by :func:`retrain`.

    This runs as a separate query, so the previous model keeps serving during retraining.
    ``model_readings`` identifies the model behind a prediction by its number of training readings.
    Requests that arrive before the first model are marked as not scored.
    """
    spark = requests.sparkSession
    load_cached_model = lru_cache(maxsize=1)(trees.load_model)

    def score_batch(batch: DataFrame) -> DataFrame:
        latest_version = _get_latest_model_version(spark, models_dir)
        model = load_cached_model(
            _model_path(models_dir, latest_version), trees.RANDOM_FOREST
        )
        return _predict_requests(batch, model).withColumn(
            "model_readings", F.lit(latest_version).cast("long")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch_if_absent(
            spark, f"{folder}/answers", batch_id, lambda: score_batch(batch)
        )

    return start(requests.writeStream.foreachBatch(process_batch), folder, interval)


def retrain_and_serve(
    temperature: DataFrame,
    requests: DataFrame,
    positions: DataFrame,
    folder: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start :func:`retrain` and :func:`serve`. If no model exists, serving waits for training."""
    models_dir = f"{folder}/models"
    training_query = retrain(
        temperature, positions, f"{folder}/trainer", models_dir, interval=interval
    )
    try:
        if not HadoopFileSystem(temperature.sparkSession).names(models_dir):
            training_query.processAllAvailable()
        return [training_query, serve(requests, folder, models_dir, interval)]
    except BaseException:
        training_query.stop()
        raise


def read_served_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions written by :func:`serve`."""
    return read_committed_batches(
        spark, f"{folder}/answers", f"{_PREDICTION_SCHEMA}, model_readings bigint"
    )

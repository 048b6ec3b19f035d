"""Streaming jobs that replay a data directory and run until all input is processed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.plans import inputs
from isotherm.plans.deliveries import unpack
from isotherm.session import checkpoint, run_concurrently, new_scratch_path
from isotherm.sources.files import HadoopFileSystem
from isotherm.sources.warehouse import SCHEMAS, read_table, table_path
from isotherm.streaming import feeds, forecast, load, reports
from isotherm.streaming.results import read_result

N_BATCHES = 3


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return feeds.replay(spark, table_path(data_dir, table), SCHEMAS[table], N_BATCHES)


def _replay_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return run_concurrently(
        spark, *(partial(_replay_table, spark, data_dir, table) for table in tables)
    )


def _to_epoch_micros(name: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {name})")


def _run_stream_job(
    spark: SparkSession, start_in: Callable[[str], StreamingQuery]
) -> DataFrame:
    job_dir = new_scratch_path(spark, "stream")
    start_in(job_dir).awaitTermination()
    return read_result(spark, job_dir)


def stream_load_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery's temperature files as they arrive and return a summary per file."""
    input_dir = f"{unpack(spark, data_dir, ['temperature'])}/temperature"
    files_per_batch = feeds.compute_batch_size(
        HadoopFileSystem(spark).count(f"{input_dir}/*/part-*"), N_BATCHES
    )
    job_dir = new_scratch_path(spark, "stream")
    load.load_temperature(
        spark, input_dir, job_dir, files_per_batch=files_per_batch
    ).awaitTermination()
    return load.load_summary(spark, job_dir)


def stream_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the maximum and minimum temperature per year."""
    return _run_stream_job(
        spark,
        partial(reports.yearly_extremes, _replay_table(spark, data_dir, "temperature")),
    )


def stream_monthly_counts_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count readings and distinct stations above 10 degrees per month."""
    stream = _replay_table(spark, data_dir, "temperature")
    return _run_stream_job(spark, partial(reports.monthly_warm_counts, stream))


def stream_station_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute monthly means per station. Corrections replace earlier values."""
    stream = _replay_table(spark, data_dir, "temperature")
    return _run_stream_job(spark, partial(reports.station_monthly_mean, stream))


def stream_warm_wet_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track warm and wet stations from the temperature and precipitation streams."""
    streams = _replay_tables(spark, data_dir, "temperature", "precipitation")
    return _run_stream_job(spark, partial(reports.warm_wet_stations, *streams))


def stream_daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily totals, late-arriving amounts and a flag for 100 mm or more."""
    stream = _replay_table(spark, data_dir, "precipitation")
    return _run_stream_job(spark, partial(reports.daily_precipitation, stream))


def stream_regional_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute mean monthly precipitation per region."""
    stream = _replay_table(spark, data_dir, "precipitation")
    members = inputs.members(spark, data_dir)
    return _run_stream_job(
        spark, partial(reports.regional_precipitation, stream, members)
    )


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest temperature reading per station, with the station's coordinates."""
    stream = _replay_table(spark, data_dir, "temperature")
    positions = inputs.positions(spark, data_dir)
    latest_readings = _run_stream_job(
        spark, partial(reports.latest_readings, stream, positions)
    )
    return latest_readings.drop("received_at")


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track station outages of three days or more, closing or revising them as readings arrive."""
    streams = _replay_tables(spark, data_dir, "temperature", "precipitation")
    return _run_stream_job(spark, partial(reports.station_outages, *streams))


def stream_kernel_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update both kernel forecasts for the default location and date with each micro-batch."""
    stream = _replay_table(spark, data_dir, "temperature")
    positions = inputs.positions(spark, data_dir)
    return _run_stream_job(spark, partial(forecast.kernel_forecast, stream, positions))


def stream_score_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request once on arrival, using a random forest model saved beforehand."""
    stream = _replay_table(spark, data_dir, "forecast_requests")
    job_dir = new_scratch_path(spark, "stream")
    history = inputs.history(spark, data_dir, inputs.TRAINING_END)
    forecast.score_requests(
        stream, history, job_dir, inputs.TRAINING_END
    ).awaitTermination()
    return forecast.read_predictions(spark, job_dir)


def stream_verify_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each served forecast to the nearest station's reading, regardless of arrival order."""
    streams = _replay_tables(spark, data_dir, "temperature", "forecast_requests")
    static_inputs = inputs.positions(spark, data_dir), inputs.history(
        spark, data_dir, inputs.TRAINING_END
    )
    start_query = partial(
        forecast.verify_forecasts,
        *streams,
        *static_inputs,
        earliest=inputs.TRAINING_END,
    )
    return _run_stream_job(spark, start_query)


def stream_retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer live requests while the forest is retrained, switching to each new model.

    Both are released period by period in the order of their arrival, a period's requests before its
    readings. So no answer rests on a later reading, and the last model has learned them all.
    """
    job_dir = new_scratch_path(spark, "stream")
    fs = HadoopFileSystem(spark)
    arrival_times = {
        "temperature": _to_epoch_micros("received_at"),
        "forecast_requests": _to_epoch_micros("requested_at"),
    }
    request_quantiles = F.percentile_approx(
        _to_epoch_micros("requested_at"), [n / N_BATCHES for n in range(N_BATCHES)]
    )
    boundaries = inputs.requests(spark, data_dir).agg(request_quantiles).first()[0] or [
        0
    ]

    def stage_table(table: str) -> tuple[dict[int, str], DataFrame]:
        df = read_table(spark, data_dir, table)
        input_dir = f"{job_dir}/inbox/{table}"
        fs.make_folder(input_dir)
        paths_by_period = feeds.split_by_time(
            df, arrival_times[table], boundaries, f"{job_dir}/held/{table}"
        )
        return paths_by_period, feeds.read_parquet_stream(
            spark, input_dir, SCHEMAS[table]
        )

    staged_paths, streams = zip(
        *run_concurrently(
            spark, *(partial(stage_table, table) for table in arrival_times)
        )
    )
    positions = checkpoint(inputs.positions(spark, data_dir))
    queries = forecast.retrain_and_serve(*streams, positions, job_dir, "0 seconds")
    try:
        for period in range(len(boundaries) + 1):
            for paths_by_period, query in reversed([*zip(staged_paths, queries)]):
                if path := paths_by_period.get(period):
                    fs.publish(
                        path, path.replace(f"{job_dir}/held/", f"{job_dir}/inbox/")
                    )
                    query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return forecast.read_served_predictions(spark, job_dir)

"""Tests for streaming jobs across restarts, including recovery from mid-batch failures."""

from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from isotherm import cli
from isotherm.forecast import trees
from isotherm.forecast.history import build_located_history
from isotherm.session import create_small_df
from isotherm.sources.files import HadoopFileSystem
from isotherm.sources.warehouse import SCHEMAS
from isotherm.streaming import forecast, load, reports
from isotherm.streaming.feeds import compute_batch_size, replay, read_parquet_stream
from isotherm.streaming.results import read_result
from isotherm.streaming.sinks import await_all, start
from tests.support import (
    POSITION_SCHEMA,
    get_physical_plan,
    collect_sorted_rows,
    write_lines,
)

DAY = date(2013, 7, 1)
RECEIVED = datetime(2013, 7, 1, 12)
LATER = RECEIVED + timedelta(days=2)


class FileStreamSource:
    """A directory-backed streaming source that tests append to, one Parquet file at a time."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.path = folder / table
        self.schema = SCHEMAS[table]
        self.numbers = count()
        self.path.mkdir()

    def deliver(self, *rows):
        output_path = str(self.path / str(next(self.numbers)))
        create_small_df(self.spark, rows, self.schema).coalesce(1).write.parquet(
            output_path
        )

    def stream(self):
        return read_parquet_stream(self.spark, str(self.path), self.schema)


@pytest.fixture
def temperature(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "temperature")


@pytest.fixture
def precipitation(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "precipitation")


@pytest.fixture
def job(tmp_path):
    return tmp_path / "job"


def remove_last_batch_commit(folder):
    """Simulate a failure between writing a batch and committing it to the checkpoint."""
    latest = max(
        (folder / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name)
    )
    for path in (latest, latest.with_name(f".{latest.name}.crc")):
        path.unlink(missing_ok=True)


def await_result(spark, job_dir, query):
    query.awaitTermination()
    return collect_sorted_rows(read_result(spark, str(job_dir)))


def test_batch_retry_is_idempotent(spark, precipitation, job):
    def run_job():
        query = reports.daily_precipitation(precipitation.stream(), str(job))
        return await_result(spark, job, query)

    precipitation.deliver(
        ("1", DAY, 6, 99.9, RECEIVED), ("1", date(1990, 1, 1), 6, 1.0, RECEIVED)
    )
    assert run_job()[1] == ("1", DAY, 99.9, 0.0, 0, False)
    remove_last_batch_commit(job)
    precipitation.deliver(("1", DAY, 7, 0.1, LATER))
    assert run_job() == [
        ("1", date(1990, 1, 1), 1.0, 1.0, 1, False),
        ("1", DAY, 100.0, 0.1, 1, True),
    ]


def test_restart_recovers_unpublished_batch(spark, temperature, job, monkeypatch):
    def run_job():
        return await_result(
            spark, job, reports.monthly_warm_counts(temperature.stream(), str(job))
        )

    def raise_os_error(*_):
        raise OSError("stopped")

    temperature.deliver(("1", DAY, 6, 11.0, RECEIVED))
    assert run_job() == [(2013, 7, 1, 1)]
    temperature.deliver(("1", DAY, 7, 12.0, RECEIVED), ("2", DAY, 7, 12.0, RECEIVED))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(HadoopFileSystem, "publish", raise_os_error)
        run_job()
    assert collect_sorted_rows(read_result(spark, str(job))) == [(2013, 7, 1, 1)]
    assert run_job() == [(2013, 7, 3, 2)]


@pytest.mark.parametrize("n_files, by_station", [(1, False), (4, False), (4, True)])
def test_replay_emits_each_row_once_across_multiple_batches(
    spark, tmp_path, n_files, by_station
):
    rows = [(f"s{n % 2}", DAY, n, 1.0, RECEIVED) for n in range(20)]
    path = str(tmp_path / "archive")
    schema = SCHEMAS["temperature"]
    archive_df = create_small_df(spark, rows, schema).repartition(n_files)
    archive_df.write.parquet(path, partitionBy=["station"] if by_station else None)
    batches = []
    writer = replay(spark, path, schema).writeStream
    await_all(
        [
            start(
                writer.foreachBatch(
                    lambda df, _: batches.append(collect_sorted_rows(df))
                ),
                tmp_path,
                None,
            )
        ]
    )
    assert len(batches) >= 3 and sorted(sum(batches, [])) == sorted(rows)


def test_batch_size_yields_requested_batch_count():
    sizes = {
        n_files: compute_batch_size(n_files, 3) for n_files in (0, 2, 3, 4, 5, 7, 1000)
    }
    assert sizes == {0: 1, 2: 1, 3: 1, 4: 1, 5: 2, 7: 3, 1000: 334}


def test_restart_with_missing_checkpoint_raises(spark, precipitation, job):
    precipitation.deliver(("1", DAY, 6, 1.0, RECEIVED))
    reports.daily_precipitation(precipitation.stream(), str(job)).awaitTermination()
    (job / "checkpoint").rename(job / "lost")
    with pytest.raises(ValueError, match="lost its checkpoint"):
        reports.daily_precipitation(precipitation.stream(), str(job))


def test_restart_with_different_threshold_raises(spark, temperature, job):
    temperature.deliver(("1", DAY, 6, 11.0, RECEIVED))
    reports.monthly_warm_counts(temperature.stream(), str(job)).awaitTermination()
    temperature.deliver(("1", DAY, 7, 21.0, RECEIVED))
    with pytest.raises(ValueError, match="other settings"):
        reports.monthly_warm_counts(temperature.stream(), str(job), 20)
    assert collect_sorted_rows(read_result(spark, str(job))) == [(2013, 7, 1, 1)]


def test_removes_stations_that_move_out_of_range(
    spark, temperature, precipitation, job
):
    def run_job():
        streams = temperature.stream(), precipitation.stream()
        return await_result(spark, job, reports.warm_wet_stations(*streams, str(job)))

    temperature.deliver(*((station, DAY, 6, 26.0, RECEIVED) for station in "123"))
    precipitation.deliver(*((station, DAY, 6, 100.0, RECEIVED) for station in "123"))
    assert [station for station, *_ in run_job()] == ["1", "2", "3"]
    temperature.deliver(("1", date(1970, 7, 1), 6, 31.0, LATER))
    precipitation.deliver(("2", DAY, 7, -0.1, LATER))
    assert run_job() == [("3", 26.0, 100.0)]
    with pytest.raises(ValueError, match="other settings"):
        reports.warm_wet_stations(
            temperature.stream(), precipitation.stream(), str(job), (0, 5)
        )


def test_late_rows_are_written_incrementally_and_compaction_preserves_results(
    spark, temperature, job, tmp_path, capsys
):
    def run_and_count_stored_rows():
        reports.station_monthly_mean(temperature.stream(), str(job)).awaitTermination()
        return sum(pq.read_metadata(file).num_rows for file in job.rglob("*.parquet"))

    temperature.deliver(*readings(5.0, 5000))
    assert run_and_count_stored_rows() == 5000
    temperature.deliver(*((*row[:4], LATER) for row in readings(7.0, 3)))
    assert run_and_count_stored_rows() == 5003
    rows_before = collect_sorted_rows(read_result(spark, str(job)))
    cli.main(f"compact --folder {job}".split(), spark)
    assert capsys.readouterr().out.split() == [f"{job}/partials/{0:012d}"]
    assert all(
        "snapshots" in file for file in read_result(spark, str(job)).inputFiles()
    )
    remove_last_batch_commit(job)
    temperature.deliver(("2", DAY, 6, 1.0, LATER))
    assert run_and_count_stored_rows() == 5003 + 5000 + 1
    cli.main(f"result --folder {job} --output {tmp_path}/means".split(), spark)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/means")) == [
        *rows_before,
        (2013, 7, "2", 1, 1.0),
    ]


def test_regional_means_keep_initial_members_and_handle_large_values(
    spark, precipitation, job
):
    def run_job(*stations):
        members_df = create_small_df(
            spark,
            [(station, "north") for station in stations],
            SCHEMAS["region_stations"],
        )
        query = reports.regional_precipitation(
            precipitation.stream(), members_df, str(job)
        )
        return await_result(spark, job, query)

    precipitation.deliver(
        ("1", DAY, 6, 99999999999999.0, RECEIVED), ("3", DAY, 6, 9.0, RECEIVED)
    )
    assert run_job("1", "2") == [("north", 2013, 7, 1, 99999999999999.0)]
    remove_last_batch_commit(job)
    precipitation.deliver(
        ("1", DAY, 7, -99999999999998.0, LATER), ("2", DAY, 6, 2.0, LATER)
    )
    assert run_job("3") == [("north", 2013, 7, 2, 1.5)]


def test_latest_readings_ignore_stale_rows_after_restart(spark, temperature, job):
    def run_job():
        positions_df = create_small_df(spark, [("1", 60.0, 15.0)], POSITION_SCHEMA)
        query = reports.latest_readings(temperature.stream(), positions_df, str(job))
        return [(row[0], *row[4:]) for row in await_result(spark, job, query)]

    temperature.deliver(("1", DAY, 7, 1.0, RECEIVED), ("2", DAY, 7, 2.0, RECEIVED))
    assert run_job() == [("1", 1.0, 60.0, 15.0), ("2", 2.0, None, None)]
    remove_last_batch_commit(job)
    temperature.deliver(("1", DAY, 6, 9.0, LATER), ("2", DAY, 7, -3.0, LATER))
    assert run_job() == [("1", 1.0, 60.0, 15.0), ("2", -3.0, None, None)]


def test_kernel_totals_are_not_double_counted_after_restart(spark, temperature, job):
    def run_midnight_forecast():
        positions_df = create_small_df(spark, [("1", 60.0, 15.0)], POSITION_SCHEMA)
        query = forecast.kernel_forecast(temperature.stream(), positions_df, str(job))
        return await_result(spark, job, query)[-1]

    temperature.deliver(("1", DAY, 22, 10.0, RECEIVED))
    assert run_midnight_forecast() == pytest.approx((24, 1, 10, 10))
    remove_last_batch_commit(job)
    temperature.deliver(("1", DAY, 22, 20.0, LATER))
    assert run_midnight_forecast() == pytest.approx((24, 2, 15, 15))


def test_late_reading_splits_outage(spark, temperature, precipitation, job):
    def ingest_and_get_outages(*station_days):
        temperature.deliver(
            *(
                (station, date(2013, 7, day), 6, 1.0, LATER)
                for station, day in station_days
            )
        )
        query = reports.station_outages(
            temperature.stream(), precipitation.stream(), str(job)
        )
        outages = await_result(spark, job, query)
        return [
            (station, started.day, n_days, resumed and resumed.day)
            for _, station, started, n_days, resumed in outages
        ]

    assert ingest_and_get_outages(("1", 1), ("1", 12), ("2", 9)) == [
        ("1", 2, 10, 12),
        ("2", 10, 3, None),
    ]
    remove_last_batch_commit(job)
    assert ingest_and_get_outages(("1", 5), ("2", 10)) == [
        ("1", 2, 3, 5),
        ("1", 6, 6, 12),
    ]


def test_late_reading_from_nearer_station_updates_match_but_not_forecast(
    spark, temperature, tmp_path, job
):
    requests = FileStreamSource(spark, tmp_path, "forecast_requests")
    positions_df = create_small_df(
        spark, [("1", 60.0, 15.0), ("2", 60.5, 15.0)], POSITION_SCHEMA
    )

    def run_job(training_temp):
        archive_df = create_small_df(
            spark, readings(training_temp, 30), SCHEMAS["temperature"]
        )
        streams = temperature.stream(), requests.stream()
        history_df = build_located_history(archive_df, positions_df)
        query = forecast.verify_forecasts(*streams, positions_df, history_df, str(job))
        return [(*row[:3], row[-1]) for row in await_result(spark, job, query)]

    temperature.deliver(("2", date(2018, 12, 25), 0, 1.0, LATER))
    requests.deliver(
        make_request(1, hour=24), make_request(2), make_request(3, hour=None)
    )
    assert run_job(5.0) == [(1, 5.0, "2", 4.0), (2, 5.0, None, None)]
    remove_last_batch_commit(job)
    temperature.deliver(
        *(("1", date(2018, 12, 25), 0, value, LATER) for value in (2.0, 4.0))
    )
    assert run_job(50.0) == [(1, 5.0, "1", 2.0), (2, 5.0, None, None)]


def test_only_newer_correction_overwrites_value(spark, temperature, job):
    def run_job():
        query = reports.station_monthly_mean(temperature.stream(), str(job))
        return await_result(spark, job, query)

    temperature.deliver(("1", DAY, 6, 30.0, RECEIVED), ("1", DAY, 7, 10.0, LATER))
    assert run_job() == [(2013, 7, "1", 2, 20.0)]
    temperature.deliver(("1", DAY, 6, 12.0, LATER), ("1", DAY, 7, 99.0, RECEIVED))
    assert run_job() == [(2013, 7, "1", 2, 11.0)]


def test_monthly_means_shuffle_once_before_aggregating(spark, temperature, job):
    temperature.deliver(*readings(5.0, 3), ("1", DAY, 6, 7.0, LATER))
    query = reports.station_monthly_mean(temperature.stream(), str(job))
    assert await_result(spark, job, query) == [
        (2013, 6, "1", 2, 5.0),
        (2013, 7, "1", 1, 7.0),
    ]
    _, *shuffle_subplans = get_physical_plan(read_result(spark, str(job))).split(
        "Exchange"
    )
    assert len(shuffle_subplans) == 1 and "Aggregate" not in shuffle_subplans[0]


def test_yearly_extremes_persist_across_cli_restart(spark, temperature, job, tmp_path):
    def run_job():
        cli.main(
            f"stream yearly-extremes --feeds {tmp_path} --output {job}".split(), spark
        )
        return collect_sorted_rows(read_result(spark, str(job)))

    temperature.deliver(("9", DAY, 6, 20.0, RECEIVED), ("9", DAY, 7, 5.0, RECEIVED))
    assert run_job() == [("max", 2013, "9", 20.0), ("min", 2013, "9", 5.0)]
    remove_last_batch_commit(job)
    temperature.deliver(("10", DAY, 6, 20.0, LATER))
    assert run_job() == [("max", 2013, "10", 20.0), ("min", 2013, "9", 5.0)]


def test_loads_each_line_exactly_once(spark, tmp_path, job):
    # The malformed lines are synthetic.
    write_lines(tmp_path / "inbox" / "a.csv", "1;2013-07-01;06;1.5", "")
    load.load_temperature(spark, f"{tmp_path}/inbox", str(job)).awaitTermination()
    remove_last_batch_commit(job)
    write_lines(tmp_path / "inbox" / "b.csv", "broken")
    cli.main(f"watch --input {tmp_path}/inbox --output {job}".split(), spark)
    assert collect_sorted_rows(load.load_summary(spark, str(job))) == [
        ("a.csv", 1, 1, DAY, DAY, 1.5),
        ("b.csv", 0, 1, None, None, None),
    ]


def readings(value, n_days):
    return [
        ("1", DAY - timedelta(offset), 6, value, RECEIVED) for offset in range(n_days)
    ]


def make_request(target_id, hour=12):
    return (target_id, 60.0, 15.0, date(2018, 12, 24), hour, RECEIVED)


def test_scores_requests_exactly_once_with_initial_model(spark, tmp_path, job):
    requests = FileStreamSource(spark, tmp_path, "forecast_requests")
    positions_df = create_small_df(spark, [("1", 60.0, 15.0)], POSITION_SCHEMA)

    def run_job(training_temp):
        archive_df = create_small_df(
            spark, readings(training_temp, 30), SCHEMAS["temperature"]
        )
        history_df = build_located_history(archive_df, positions_df)
        forecast.score_requests(
            requests.stream(), history_df, str(job)
        ).awaitTermination()
        return collect_sorted_rows(forecast.read_predictions(spark, str(job)))

    requests.deliver(make_request(1), make_request(2, hour=None))
    assert run_job(5.0) == [(1, True, 5.0), (2, False, None)]
    remove_last_batch_commit(job)
    requests.deliver(make_request(3))
    assert run_job(50.0) == [(1, True, 5.0), (2, False, None), (3, True, 5.0)]


def test_serving_uses_previous_model_until_retraining_succeeds(
    spark, temperature, tmp_path, job, monkeypatch
):
    requests = FileStreamSource(spark, tmp_path, "forecast_requests")
    positions_df = create_small_df(spark, [("1", 60.0, 15.0)], POSITION_SCHEMA)
    models_dir = f"{job}/models"

    def train():
        query = forecast.retrain(
            temperature.stream(), positions_df, f"{job}/trainer", models_dir
        )
        query.awaitTermination()

    def serve_request(target_id):
        requests.deliver(make_request(target_id))
        forecast.serve(requests.stream(), str(job), models_dir).awaitTermination()

    def raise_os_error(*_):
        raise OSError("stopped")

    temperature.deliver(*readings(5.0, 30))
    train()
    temperature.deliver(*readings(25.0, 30))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(trees, "save_model", raise_os_error)
        train()
    serve_request(1)
    remove_last_batch_commit(job)
    train()
    temperature.deliver(*readings(25.0, 1))
    train()
    serve_request(2)
    first, second = collect_sorted_rows(
        forecast.read_served_predictions(spark, str(job))
    )
    assert first == (1, True, 5.0, 30)
    assert second[3] == 61 and 5 < second[2] <= 25

"""End-to-end tests for the report and forecast jobs on text files. All data is synthetic."""

import json

import pytest

from isotherm import cli
from isotherm.jobs import reports
from isotherm.jobs.forecast import forecast_job
from isotherm.jobs.reports import STANDARD_REPORTS, report_job
from isotherm.jobs.run_all import run_reports
from isotherm.sources.delivery import RejectedInputError
from tests.support import read_report_lines, collect_sorted_rows, write_lines

TEMPERATURE = """\
101;1949-07-01;12:00:00;27.0;x
101;1950-07-04;12:00:00;20.0;x
101;2013-07-01;00:00:00;12.0;x
102;2013-07-01;12:00:00;25.0;x
102;2013-07-02;14:00:00;25.0;x
103;2013-07-02;12:00:00;25.0;x
104;2013-07-03;06:00:00;10.0;x
101;2013-07-03;23:30:00;14.0;x
101;2013-07-04;03:00:00;13.0;x
103;2014-01-15;06:00:00;-30.5;x
104;2014-01-16;06:00:00;-30.5;x
104;2015-07-01;12:00:00;31.0;x
104;2013-07-03;06:00:00;n/a""".splitlines()

PRECIPITATION = """\
101;1992-12-31;06:00:00;5.0
101;2013-07-01;06:00:00;60.0
101;2013-07-01;18:00:00;60.0
101;2013-07-02;06:00:00;10.0
102;2013-07-01;06:00:00;100.0
103;2013-07-01;06:00:00;99.9
104;2013-07-01;06:00:00;150.0
102;2016-12-31;06:00:00;4.0
101;2017-01-01;06:00:00;3.0""".splitlines()

STATIONS = """\
101;At target;x;59.4113;18.0578;x
102;"Stray quote;x;58.4;15.6;x
103;Far north;x;67.8;20.2;x
104;South;x;55.6;13.0;x""".splitlines()

MEANS = "2013;7;102;25.0 2013;7;103;25.0 2013;7;101;13.0 2013;7;104;10.0"
COLD_MEANS = "2014;1;103;-30.5 2014;1;104;-30.5"

# Expected output lines, in order, keyed by report name and subdirectory.
EXPECTED = {
    "yearly_extremes_job": {
        "max": "2013;102;25.0 1950;101;20.0 2014;103;-30.5",
        "min": "1950;101;20.0 2013;104;10.0 2014;103;-30.5",
    },
    "yearly_extremes_with_ties_job": {
        "max": "2013;102;25.0 2013;102;25.0 2013;103;25.0 1950;101;20.0 "
        "2014;103;-30.5 2014;104;-30.5",
        "min": "1950;101;20.0 2013;104;10.0 2014;103;-30.5 2014;104;-30.5",
    },
    "monthly_counts_above_job": {
        "readings": "2013;7;6 1950;7;1",
        "stations": "2013;7;3 1950;7;1",
    },
    "monthly_counts_at_least_job": {
        "readings": "2013;7;7 1950;7;1",
        "stations": "2013;7;4 1950;7;1",
    },
    "station_monthly_mean_job": {"means": f"{MEANS} {COLD_MEANS}"},
    "warm_wet_stations_inclusive_job": {"stations": "101;27.0;120.0 102;25.0;100.0"},
    "warm_wet_stations_exclusive_job": {"stations": "101;27.0;120.0"},
    "regional_monthly_precipitation_job": {"months": "2013;7;115.0 2016;12;4.0"},
    "regional_monthly_precipitation_joined_job": {"months": "2013;7;110.0 2016;12;4.0"},
}


@pytest.fixture
def delivery(tmp_path):
    delivery_dir = tmp_path / "delivery"
    write_lines(delivery_dir / "temperature" / "readings.csv", *TEMPERATURE)
    write_lines(delivery_dir / "precipitation" / "readings.csv", *PRECIPITATION)
    write_lines(delivery_dir / "stations" / "stations.csv", *STATIONS)
    write_lines(delivery_dir / "region" / "members.csv", "101", "102", "102")
    return delivery_dir


def test_run_reports_writes_sorted_output_for_all_reports(spark, delivery, tmp_path):
    output_dir = tmp_path / "out"
    row_counts = dict(run_reports(spark, str(delivery), str(output_dir)).collect())
    for name, lines_by_subdir in EXPECTED.items():
        for subdir, lines in lines_by_subdir.items():
            assert (
                read_report_lines(output_dir / "reports" / name / subdir)
                == lines.split()
            ), (name, subdir)
    all_years_lines = read_report_lines(
        output_dir / "reports" / "station_monthly_mean_all_years_job" / "means"
    )
    extra_means = "1949;7;101;27.0 1950;7;101;20.0 2015;7;104;31.0"
    assert sorted(all_years_lines) == sorted(
        f"{MEANS} {COLD_MEANS} {extra_means}".split()
    )
    assert (
        row_counts.keys() == STANDARD_REPORTS.keys()
        and row_counts["yearly_extremes_job"] == 6
    )
    assert (
        spark.read.parquet(
            str(output_dir / "inputs" / "temperature" / "quarantine")
        ).count()
        == 1
    )
    manifest = json.loads(
        (output_dir / "manifest" / "yearly_extremes_job.json").read_text()
    )
    assert manifest["n_rows"] == 6


def test_resumed_run_reruns_only_incomplete_reports(
    spark, delivery, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    report_names = ["monthly_counts_above_job", "yearly_extremes_job"]
    write_report = reports.write_report

    def fail_on_min_report(df, path):
        if path.endswith("/min"):
            raise OSError("stopped")
        write_report(df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(reports, "write_report", fail_on_min_report)
        run_reports(spark, str(delivery), str(output_dir), report_names)
    assert [path.name for path in (output_dir / "reports").iterdir()] == [
        "monthly_counts_above_job"
    ]
    completed_files = set((output_dir / "reports").rglob("part-*"))

    counts_df = run_reports(spark, str(delivery), str(output_dir), report_names)
    assert collect_sorted_rows(counts_df) == [
        ("monthly_counts_above_job", 2),
        ("yearly_extremes_job", 6),
    ]
    assert completed_files < set((output_dir / "reports").rglob("part-*"))
    for subdir, lines in EXPECTED["yearly_extremes_job"].items():
        assert (
            read_report_lines(output_dir / "reports" / "yearly_extremes_job" / subdir)
            == lines.split()
        )


def test_run_reports_validates_directories_before_writing(spark, tmp_path):
    write_lines(tmp_path / "partial" / "temperature" / "readings.csv", *TEMPERATURE)
    with pytest.raises(FileNotFoundError, match="precipitation, region"):
        run_reports(spark, str(tmp_path / "partial"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    write_lines(tmp_path / "taken" / "notes.txt", "not ours")
    with pytest.raises(FileExistsError):
        run_reports(
            spark, f"{tmp_path}/partial", f"{tmp_path}/taken", ["yearly_extremes_job"]
        )


def test_report_job_fails_on_existing_output_or_strict_parse_error(
    spark, delivery, tmp_path
):
    input_paths = {"temperature": str(delivery / "temperature")}
    with pytest.raises(FileExistsError):
        report_job(spark, reports.YearlyExtremes(), input_paths, str(tmp_path))
    with pytest.raises(RejectedInputError, match="n/a"):
        report_job(
            spark,
            reports.YearlyExtremes(),
            input_paths,
            str(tmp_path / "out"),
            strict=True,
        )
    assert not (tmp_path / "out").exists()


def test_cli_passes_report_parameters(spark, delivery, tmp_path):
    command = f"report monthly_counts_at_least_job --temperature {delivery}/temperature"
    cli.main(
        f"{command} --output {tmp_path}/out --years 1949 1950 --threshold 27".split(),
        spark,
    )
    assert read_report_lines(tmp_path / "out" / "readings") == ["1949;7;1"]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine/temperature").count() == 1
    with pytest.raises(SystemExit, match="no parameter temp_band"):
        cli.main(f"{command} --output {tmp_path}/other --temp-band 1 2".split(), spark)


def test_cli_validates_delivery(spark, delivery, tmp_path):
    cli.main(f"validate --input {delivery} --output {tmp_path}/broken".split(), spark)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/broken")) == [
        ("temperature", 13, "readings.csv", TEMPERATURE[-1], "bad_number")
    ]


def test_forecast_job_writes_one_file_per_method(spark, delivery, tmp_path):
    write_lines(delivery / "temperature" / "more.csv", "999;2013-07-01;00:00:00;99.0")
    input_args = f"--temperature {delivery}/temperature --stations {delivery}/stations"
    cli.main(
        f"forecast {input_args} --output {tmp_path}/out --fraction 1".split(), spark
    )
    forecasts = {}
    for method in ("kernel_sum", "kernel_product", "decision_tree", "random_forest"):
        assert len(list((tmp_path / "out" / method).glob("part-*"))) == 1
        rows = [
            line.split(";") for line in read_report_lines(tmp_path / "out" / method)
        ]
        assert [time for time, _ in rows] == [
            f"{hour:02d}:00:00" for hour in range(24, 3, -2)
        ]
        forecasts[method] = [float(value) for _, value in rows]
        assert all(10 <= value <= 27 for value in forecasts[method])
    assert forecasts["kernel_sum"][::5] == pytest.approx(
        [17.598647, 19.737704, 12], abs=1e-6
    )
    assert forecasts["kernel_product"][::5] == pytest.approx(
        [12.915204, 22.620936, 12], abs=1e-6
    )
    unknown_stations_df = spark.read.parquet(
        f"{tmp_path}/out/quarantine/unknown_stations"
    )
    assert collect_sorted_rows(unknown_stations_df.select("station")) == [("999",)]


def test_forecast_job_returns_null_forecasts_without_history(spark, delivery, tmp_path):
    input_paths = f"{delivery}/temperature", f"{delivery}/stations"
    forecasts_df = forecast_job(spark, *input_paths, f"{tmp_path}/out", fraction=0.0)
    assert collect_sorted_rows(forecasts_df) == [
        (hour, None, None, None, None) for hour in range(4, 25, 2)
    ]


def test_forecast_job_fails_on_unknown_station_in_strict_mode(
    spark, delivery, tmp_path
):
    readings_path = write_lines(
        tmp_path / "readings.csv", "999;2013-07-01;00:00:00;9.0"
    )
    with pytest.raises(RejectedInputError, match="999"):
        forecast_job(
            spark, readings_path, f"{delivery}/stations", f"{tmp_path}/out", strict=True
        )


def test_precipitation_sum_handles_14_digit_value(spark, delivery, tmp_path):
    write_lines(
        delivery / "precipitation" / "flood.csv", "101;2014-01-01;06;99999999999999"
    )
    input_paths = {
        dataset: f"{delivery}/{dataset}" for dataset in ("precipitation", "region")
    }
    monthly_df = report_job(
        spark, reports.RegionalPrecipitation(), input_paths, f"{tmp_path}/out"
    )
    assert (2014, 1, 99999999999999.0) in collect_sorted_rows(monthly_df)


@pytest.mark.parametrize(
    "command",
    [
        "load temperature --input {text}/temperature",
        "report yearly_extremes_with_ties_job --temperature {text}/temperature",
        "validate --input {text}",
        "forecast --temperature {text}/temperature --stations {delivery}/stations",
    ],
)
def test_raw_readings_are_scanned_once(spark, delivery, tmp_path, command):
    def get_bytes_read():
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesRead")

    padded_lines = [f"{line};{'x' * 10_000}" for line in TEMPERATURE[:-1]] * 100
    write_lines(
        tmp_path / "text" / "temperature" / "readings.csv",
        *padded_lines,
        TEMPERATURE[-1],
    )
    command = command.format(text=tmp_path / "text", delivery=delivery)
    bytes_before = get_bytes_read()
    cli.main([*command.split(), "--output", f"{tmp_path}/out"], spark)
    assert 1 <= (get_bytes_read() - bytes_before) / sum(map(len, padded_lines)) < 1.5


def test_cli_trains_both_models_from_text_files(spark, delivery, tmp_path):
    input_args = f"--temperature {delivery}/temperature --stations {delivery}/stations"
    command = (
        f"train-models {input_args} --output {tmp_path}/out --before 2013-07-03".split()
    )
    with pytest.raises(RejectedInputError, match="n/a"):
        cli.main([*command, "--strict"], spark)
    cli.main(command, spark)
    training_params = json.loads((tmp_path / "out" / "training.json").read_text())
    assert (training_params["before"], training_params["fraction"]) == ("2013-07-03", 1)
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/record").select("n_train")
        )
        == [(6,)] * 12
    )
    with pytest.raises(FileExistsError):
        cli.main(command, spark)

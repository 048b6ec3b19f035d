"""Tests for raw text ingestion. The malformed lines are synthetic test data."""

from contextlib import suppress
from datetime import date

import pytest
from pyspark.sql import functions as F

from isotherm.jobs.load import load_job, locate_readings
from isotherm.session import create_small_df
from isotherm.sources.delivery import (
    RejectedInputError,
    parse_stations,
    parse_temperature,
)
from isotherm.sources.lines import export_lines, find_lines, read_lines
from isotherm.sources.reports import read_report, write_report
from isotherm.sources.warehouse import SCHEMAS
from tests.support import (
    POSITION_SCHEMA,
    READING_SCHEMA,
    create_lines_df,
    collect_sorted_rows,
    write_lines,
)


def test_rejection_reason_is_first_failed_validation(spark):
    reasons = {
        "": "short_line",
        ";bad;06": "short_line",
        ";bad;06;bad": "no_station",
        "1;1999-02-30;06;bad": "bad_date",
        "1;0000-01-01;06;1": "bad_date",
        "1;1999-02-28;06;1e3": "bad_number",
    }
    valid_df, rejected_df = parse_temperature(create_lines_df(spark, *reasons))
    assert valid_df.isEmpty()
    assert dict(rejected_df.select("line", "reason").collect()) == reasons


def test_accepts_exactly_the_valid_calendar_dates(spark):
    date_strings = [f"{year:04d}-02-29" for year in range(2500)]
    date_strings += [
        f"{y}-{m:02d}-{d:02d}"
        for y in (1999, 2000)
        for m in range(14)
        for d in range(33)
    ]
    valid_dates = []
    for text in date_strings:
        with suppress(ValueError):
            valid_dates.append((date.fromisoformat(text),))
    valid_df = parse_temperature(
        create_lines_df(spark, *(f"1;{text};06;1" for text in date_strings))
    ).rows
    assert collect_sorted_rows(valid_df.select("obs_date")) == sorted(valid_dates)


def test_accepts_nonstandard_time_and_number_formats(spark):
    lines = [
        "01 ;2000-02-29;24:00:00; +3.50 ",
        '1;2000-02-29;6:00:00;3;"',
        "1;2000-02-29;23:30;-3",
    ]
    valid_df = parse_temperature(create_lines_df(spark, *lines)).rows
    obs_date = date(2000, 2, 29)
    assert collect_sorted_rows(
        valid_df.select("station", "obs_date", "obs_hour", "temp_c")
    ) == [
        ("01 ", obs_date, 24, 3.5),
        ("1", obs_date, None, 3.0),
        ("1", obs_date, 23, -3.0),
    ]


def test_rejects_invalid_coordinates(spark):
    valid_df, rejected_df = parse_stations(
        create_lines_df(spark, "a;;;90;-180", "b;;;90.1;0", "c;;;0;x")
    )
    assert collect_sorted_rows(valid_df.select("station", "lat", "lon")) == [
        ("a", 90.0, -180.0)
    ]
    assert collect_sorted_rows(rejected_df.select("line_no", "reason")) == [
        (2, "out_of_range"),
        (3, "bad_number"),
    ]


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    write_lines(tmp_path / "b + c.csv", *(f"b{n}" for n in range(3000)))
    write_lines(tmp_path / "a.csv", "first", "")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = collect_sorted_rows(read_lines(spark, str(tmp_path), numbered=True))
        matched_lines = collect_sorted_rows(
            find_lines(spark, str(tmp_path), F.col("line").endswith("77"))
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines[:2] == [(1, "a.csv", "first"), (2, "a.csv", "")]
    assert lines[2:] == [(n + 3, "b + c.csv", f"b{n}") for n in range(3000)]
    assert matched_lines == [line for line in lines if line[2].endswith("77")]


def test_export_preserves_line_order_across_interleaved_files(spark, tmp_path):
    rows = [(5, "z", "one"), (9, "a", ""), (10, "z", "three"), (2_000_000, "z", "four")]
    rows += [(3_000_000 + n, f"file {n // 50}", str(n)) for n in range(2000)]
    lines_df = create_small_df(spark, rows[::-1], SCHEMAS["station_lines"])
    path = export_lines(lines_df, str(tmp_path / "files"), keep_order=True)
    assert collect_sorted_rows(read_lines(spark, path, numbered=True)) == [
        (line_no, file_name, line)
        for line_no, (_, file_name, line) in enumerate(rows, start=1)
    ]


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    path = write_lines(
        tmp_path / "in" / "t.csv", "1;2000-01-01;06;1", "", "1;2000-01-01;06;1", "x"
    )
    loaded_df = load_job(spark, "temperature", path, str(tmp_path / "out"))
    assert loaded_df.count() == 2
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    ) == [
        ("t.csv", "", "short_line"),
        ("t.csv", "x", "short_line"),
    ]
    with pytest.raises(FileExistsError):
        load_job(spark, "temperature", path, str(tmp_path / "out"))


def test_strict_load_fails_before_writing(spark, tmp_path):
    path = write_lines(
        tmp_path / "t.csv", "1;2000-01-01;06;1", "station;date;time;value"
    )
    with pytest.raises(RejectedInputError, match="bad_date"):
        load_job(spark, "temperature", path, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_quarantines_readings_from_unknown_stations(spark, tmp_path):
    readings_df = create_small_df(
        spark,
        [(station_id, None, 6, 1.0) for station_id in ("1", "1 ", None)],
        READING_SCHEMA,
    )
    positions_df = create_small_df(spark, [("1", 60.0, 15.0)], POSITION_SCHEMA)
    assert locate_readings(readings_df, positions_df, str(tmp_path / "q")).count() == 1
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "q")).select("station")
    ) == [(None,), ("1 ",)]
    with pytest.raises(RejectedInputError):
        locate_readings(
            readings_df, positions_df, str(tmp_path / "unused"), strict=True
        )


def test_report_round_trip_preserves_station_ids(spark, tmp_path):
    station_ids = ["", " 1 ", "01", 'a"b', "a;b", "two\nlines", "back\\slash", "Åsa"]
    df = create_small_df(
        spark,
        [(station_id, 0.1 + 0.2, None) for station_id in station_ids],
        POSITION_SCHEMA,
    )
    write_report(df, str(tmp_path / "report"))
    assert collect_sorted_rows(
        read_report(spark, str(tmp_path / "report"), POSITION_SCHEMA)
    ) == collect_sorted_rows(df)

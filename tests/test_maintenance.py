"""Test merges into stored tables: idempotency, incremental loads and failure recovery."""

from datetime import date, datetime

import pytest

from isotherm import cli
from isotherm.jobs import maintain
from isotherm.session import create_small_df
from isotherm.sources.files import HadoopFileSystem
from isotherm.sources.layout import PartitionLayout
from isotherm.sources.table import VersionedTable
from isotherm.sources.warehouse import SCHEMAS
from tests.support import (
    create_lines_df,
    collect_sorted_rows,
    write_lines,
    write_tables,
)

OLD_DAY = date(1990, 5, 1)
DAY = date(2013, 7, 1)
RECEIVED = datetime(2014, 1, 1)
ARCHIVE = [
    ("1", OLD_DAY, 6, 1.0, RECEIVED),
    ("1", DAY, 6, 2.0, RECEIVED),
    ("1", DAY, 7, 3.0, RECEIVED),
]


@pytest.fixture
def archive(spark):
    return create_small_df(spark, ARCHIVE, SCHEMAS["temperature"])


def stop_before_commit(monkeypatch, job):
    """Run a job and inject a failure after it writes its rows, just before the commit."""

    def fail_write(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(HadoopFileSystem, "write_json", fail_write)
        job()


def test_merge_is_atomic_idempotent_and_preserves_unaffected_partitions(
    spark, archive, tmp_path, monkeypatch
):
    table = maintain.store_temperature(archive, str(tmp_path))
    original_rows = collect_sorted_rows(table.read())
    original_folders = table.latest().folders
    corrections = ["1;2013-07-01;06;9", "1;2013-07-01;06;2.5"]
    lines_df = create_lines_df(
        spark, *corrections, "2;2013-07-01;06;4", "2;2013-07-01;6:00;5"
    )
    stop_before_commit(monkeypatch, lambda: maintain.merge_temperature(table, lines_df))
    assert (
        collect_sorted_rows(VersionedTable(spark, str(tmp_path)).read())
        == original_rows
    )

    merged_rows = collect_sorted_rows(maintain.merge_temperature(table, lines_df))
    assert merged_rows == [
        ("1", OLD_DAY, 6, 1.0, "kept"),
        ("1", DAY, 6, 2.5, "updated"),
        ("1", DAY, 7, 3.0, "kept"),
        ("2", DAY, 6, 4.0, "inserted"),
    ]
    assert (
        table.latest().changed == ["2013"]
        and table.latest().folders["1990"] == original_folders["1990"]
    )
    assert f"{tmp_path}/{original_folders['2013']}" in table.unused_folders()
    quarantine_df = spark.read.parquet(table.notes()["quarantine"])
    assert collect_sorted_rows(quarantine_df.select("line_no", "reason")) == [
        (4, "no_hour")
    ]

    rerun_rows = collect_sorted_rows(maintain.merge_temperature(table, lines_df))
    assert [row[:4] for row in rerun_rows] == [row[:4] for row in merged_rows]
    assert [row[4] for row in rerun_rows] == ["kept", "unchanged", "kept", "unchanged"]
    corrected_df = maintain.merge_temperature(
        table, create_lines_df(spark, "1;1990-05-01;06;0")
    )
    assert [row[4] for row in collect_sorted_rows(corrected_df)] == [
        "updated",
        "kept",
        "kept",
        "kept",
    ]


def test_replacing_precipitation_days_is_idempotent(spark, tmp_path, monkeypatch):
    rows = [*ARCHIVE, ("1", None, 6, 7.0, RECEIVED)]
    archive_df = create_small_df(spark, rows, SCHEMAS["precipitation"])
    table = maintain.store_precipitation(archive_df, str(tmp_path))
    lines_df = create_lines_df(spark, "1;2013-07-01;12;5", "1;2013-07-01;12;5")
    stop_before_commit(
        monkeypatch, lambda: maintain.replace_precipitation_days(table, lines_df)
    )
    for _ in range(2):
        result_df = maintain.replace_precipitation_days(table, lines_df)
        assert collect_sorted_rows(
            result_df.select("obs_date", "precip_mm", "origin")
        ) == [
            (None, 7.0, "archive"),
            (OLD_DAY, 1.0, "archive"),
            (DAY, 5.0, "delivery"),
            (DAY, 5.0, "delivery"),
        ]


def test_monthly_means_refresh_applies_each_file_once(
    spark, archive, tmp_path, monkeypatch
):
    maintain.store_monthly_means(archive, str(tmp_path))
    first_file_df = create_lines_df(
        spark, "1;2013-07-09;06;7", "1;2015-07-09;06;7", file_name="a.csv"
    )
    both_files_df = first_file_df.union(
        create_lines_df(spark, "1;2013-07-09;06;8", file_name="b.csv")
    )

    def refresh(lines_df):
        return maintain.refresh_monthly_means(
            VersionedTable(spark, str(tmp_path)), lines_df
        )

    refresh(first_file_df)
    stop_before_commit(monkeypatch, lambda: refresh(both_files_df))
    for _ in range(2):
        assert collect_sorted_rows(refresh(both_files_df)) == [
            (1990, 5, "1", 1, 0, 1.0),
            (2013, 7, "1", 4, 2, 5.0),
        ]
    applied_files_df = maintain.read_applied_files(VersionedTable(spark, str(tmp_path)))
    assert collect_sorted_rows(applied_files_df.select("file_name", "n_lines")) == [
        ("a.csv", 2),
        ("b.csv", 1),
    ]


def test_late_correction_rewrites_one_bucket_of_one_month(spark, tmp_path, capsys):
    rows = [
        (str(n), day, 6, 1.0, RECEIVED) for n in range(40) for day in (OLD_DAY, DAY)
    ]
    data_dir = write_tables(tmp_path, temperature=rows)
    table_path = f"{tmp_path}/stored"
    correction_path = write_lines(tmp_path / "late.csv", "7;1990-05-01;06;2")
    cli.main(
        f"store temperature --data {data_dir} --table {table_path} --layout 1 4".split(),
        spark,
    )
    cli.main(
        f"merge temperature --input {correction_path} --table {table_path}".split(),
        spark,
    )
    table = VersionedTable(spark, table_path)
    assert len(table.latest().folders) == 8 and len(table.latest().changed) == 1
    assert collect_sorted_rows(table.read().groupBy("temp_c").count()) == [
        (1.0, 79),
        (2.0, 1),
    ]
    capsys.readouterr()
    cli.main(f"unused --table {table_path}".split(), spark)
    (unused_folder,) = capsys.readouterr().out.splitlines()
    assert unused_folder.endswith(f"part={table.latest().changed[0]}")


def test_files_with_same_name_are_deduplicated_by_content(spark, tmp_path):
    def merge(folder):
        input_glob = f"{tmp_path}/in/{folder}/readings.csv"
        cli.main(
            f"merge monthly-means --input {input_glob} --table {table_path}".split(),
            spark,
        )
        return collect_sorted_rows(
            VersionedTable(spark, table_path).read().select("month", "n_added")
        )

    data_dir = write_tables(tmp_path)
    table_path = f"{tmp_path}/means"
    for folder, month in {
        "feb": 2,
        "mar": 3,
        "apr": 4,
        "apr-again": 4,
        "may": 5,
    }.items():
        write_lines(
            tmp_path / "in" / folder / "readings.csv", *[f"1;2013-0{month}-01;06;1"] * 2
        )
    cli.main(
        f"store monthly-means --data {data_dir} --table {table_path}".split(), spark
    )
    assert merge("feb") == [(2, 2)]
    assert merge("mar") == merge("feb") == [(2, 2), (3, 2)]
    assert merge("*") == merge("may") == [(2, 2), (3, 2), (4, 2), (5, 2)]


def test_partition_layout_rejects_zero_buckets():
    with pytest.raises(ValueError):
        PartitionLayout(buckets=0)


def test_cli_stores_and_upserts_stations(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stations=[("1", 0.0, 0.0, None), ("2", 5.0, 5.0, None)]
    )
    updates_path = write_lines(tmp_path / "edition.csv", "1;;;9;9", "1;;;0;1")
    cli.main(
        f"store stations --data {data_dir} --table {tmp_path}/register".split(), spark
    )
    table = VersionedTable(spark, f"{tmp_path}/register")
    for action, moved_km in (
        ("updated", pytest.approx(111.125113)),
        ("unchanged", None),
    ):
        cli.main(
            f"merge stations --input {updates_path} --table {table.path}".split(), spark
        )
        assert collect_sorted_rows(table.read()) == [
            ("1", 0.0, 1.0, action, moved_km),
            ("2", 5.0, 5.0, "kept", None),
        ]
    with pytest.raises(FileExistsError):
        cli.main(
            f"store stations --data {data_dir} --table {table.path}".split(), spark
        )


def test_table_rejects_out_of_partition_rows_and_mismatched_partitioning(
    spark, archive, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "year(obs_date)")
    table.commit(archive)
    with pytest.raises(ValueError, match="not being replaced"):
        table.commit(archive, replacing=["2013"])
    with pytest.raises(ValueError, match="partitioned by"):
        VersionedTable(spark, str(tmp_path), "month(obs_date)")
    table.commit(archive.limit(0), replacing=["2013"])
    assert collect_sorted_rows(table.read()) == ARCHIVE[:1]

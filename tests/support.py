"""Helpers shared by the tests."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from isotherm.session import create_small_df
from isotherm.sources.warehouse import SCHEMAS

READING_SCHEMA = "station string, obs_date date, obs_hour int, temp_c double"
POSITION_SCHEMA = "station string, lat double, lon double"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir, **tables):
    """Write lists of tuples as Parquet tables in `data_dir`. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields])
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect(config={"threads": 4}) as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(df, expected):
    """Assert that a DataFrame and an Arrow table have the same columns, types and rows, ignoring row order."""
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.schema.names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        # Weights can be tiny, so they use only a relative tolerance. spread_c needs a looser
        # absolute tolerance because the square root of a difference amplifies rounding error.
        abs_tolerance = 0 if "weight" in name or name.startswith("w_") else 1e-9
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-5 if name == "spread_c" else abs_tolerance,
            err_msg=name,
        )


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_lines(path, *lines):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_report_lines(report_dir):
    """Read the lines of a report's part files in file name order."""
    part_files = sorted(Path(report_dir).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


def create_lines_df(spark, *lines, file_name="delivery.csv"):
    rows = [(line_no, file_name, line) for line_no, line in enumerate(lines, start=1)]
    return create_small_df(spark, rows, SCHEMAS["temperature_lines"])


@contextmanager
def configured(spark, setting, value):
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def distance_km(lat_a, lon_a, lat_b, lon_b):
    phi_a, phi_b, delta_lon = map(math.radians, (lat_a, lat_b, lon_b - lon_a))
    lon_term = math.cos(phi_a) * math.cos(phi_b) * math.sin(delta_lon / 2) ** 2
    return (
        2
        * 6367
        * math.asin(min(1, math.sqrt(math.sin((phi_b - phi_a) / 2) ** 2 + lon_term)))
    )

"""Read and write reports as directories of headerless, ';'-delimited CSV, one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Whitespace is significant in station IDs and must be preserved. A field is quoted only if it
# contains a delimiter, a quote or a line break.
_CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(rows: DataFrame, path: str) -> None:
    """Write a report to a new directory. Reading its files in name order preserves sort order."""
    rows.write.csv(path, mode="errorifexists", **_CSV_OPTIONS)


def write_single_file(rows: DataFrame, path: str) -> None:
    """Write a small report, such as one day's forecast, as a directory with one part file."""
    write_report(rows.coalesce(1), path)


def read_report(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a report into a DataFrame with the given schema."""
    # Use a null marker that never occurs, so that only unquoted empty fields are read as null.
    options = {**_CSV_OPTIONS, "multiLine": True, "mode": "FAILFAST", "nullValue": "\0"}
    return spark.read.csv(path, schema, **options)

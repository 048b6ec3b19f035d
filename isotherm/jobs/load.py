"""Jobs that validate a delivery and load it into typed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.calendar import calendar_columns
from isotherm.operators.readings import HOUR_KEY
from isotherm.operators.stations import get_unmatched_readings, with_position
from isotherm.session import checkpoint
from isotherm.sources.delivery import (
    INPUT_KINDS,
    LineFormat,
    ParseResult,
    run_with_quarantine,
)
from isotherm.sources.files import HadoopFileSystem, make_staging_path
from isotherm.sources.lines import read_lines
from isotherm.sources.warehouse import write_table


def read_input(spark: SparkSession, kind: str, path: str) -> ParseResult:
    """Parse the text files under ``path`` as ``kind``, returning typed rows and rejected lines."""
    line_format, to_lookup, needs_line_numbers = INPUT_KINDS[kind]
    lines = read_lines(spark, path, numbered=needs_line_numbers)
    valid_df, rejected_df = line_format.parse(lines)
    return ParseResult(
        to_lookup(valid_df) if to_lookup else valid_df.drop(*lines.columns), rejected_df
    )


def tag_for_quarantine(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Tag lines with a ``side`` of 'table' or 'quarantine' for a single-pass partitioned write.

    Valid rows populate the typed columns. Invalid rows populate the ``rejected`` struct, which is
    null for valid rows.
    """
    validated = line_format.judge(lines)
    is_valid = F.col("reason").isNull()
    quarantine_cols = [*lines.columns, "reason"]
    return validated.select(
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in validated.drop(*quarantine_cols).columns
        ),
        F.when(~is_valid, F.struct(*quarantine_cols)).alias("rejected"),
        F.when(is_valid, "table").otherwise("quarantine").alias("side"),
        "file_name",
    )


def load_input(
    spark: SparkSession,
    kind: str,
    path: str,
    table_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Load text files into a new table, writing malformed lines to a new quarantine directory.

    For readings, both outputs come from a single scan, so the table's files contain an all-null
    ``rejected`` column.
    """
    valid_df, rejected_df = read_input(spark, kind, path)
    if strict or INPUT_KINDS[kind].to_lookup:
        return run_with_quarantine(
            {quarantine_path: rejected_df},
            strict,
            lambda: write_table(valid_df, table_path),
        )
    fs = HadoopFileSystem(spark)
    staging_path = make_staging_path(table_path)
    tagged = tag_for_quarantine(read_lines(spark, path), INPUT_KINDS[kind].line).drop(
        "file_name"
    )
    tagged.write.partitionBy("side").parquet(staging_path)
    staged = spark.read.schema(tagged.schema).parquet(staging_path)
    staged.filter(F.col("side") == "quarantine").select("rejected.*").write.parquet(
        quarantine_path
    )
    if not fs.exists(f"{staging_path}/side=table"):
        return write_table(valid_df.limit(0), table_path)
    fs.publish(f"{staging_path}/side=table", table_path)
    return spark.read.schema(valid_df.schema).parquet(table_path)


def load_job(
    spark: SparkSession, kind: str, path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load text files into ``<output>/table``, with malformed lines in ``<output>/quarantine``."""
    HadoopFileSystem(spark).require_absent(output)
    return load_input(
        spark, kind, path, f"{output}/table", f"{output}/quarantine", strict
    )


def validation_job(
    sources: Mapping[str, tuple[str, DataFrame]], quarantine_path: str
) -> DataFrame:
    """Write every line that would fail a strict job to ``quarantine_path`` and return them.

    ``sources`` maps each source name to its input kind and numbered lines. The result has columns
    ``source, line_no, file_name, line, reason``.
    """
    columns = ["line_no", "file_name", "line", "reason"]
    rejected_dfs = [
        INPUT_KINDS[kind]
        .line.parse(lines)
        .rejected.select(F.lit(name).alias("source"), *columns)
        for name, (kind, lines) in sources.items()
    ]
    return write_table(reduce(DataFrame.unionByName, rejected_dfs), quarantine_path)


def locate_readings(
    temperature: DataFrame,
    positions: DataFrame,
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Enrich readings with position and calendar columns, quarantining those with no position."""
    positions = checkpoint(positions)
    readings = temperature.select(*HOUR_KEY, "temp_c")
    enriched = run_with_quarantine(
        {quarantine_path: get_unmatched_readings(readings, positions)},
        strict,
        lambda: with_position(readings, positions),
    )
    return enriched.select("*", *calendar_columns())

"""Read and write raw text as rows of ``file_name``, ``line`` and, if order matters, ``line_no``.

A delivery is a directory of text files. A file may also be split into part files under a
``file_name=<name>`` subdirectory. :func:`export_lines` uses this layout so that no single task
has to write a large file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from isotherm.operators.ordering import number_selected_rows, number_rows

_LINES_PER_CHUNK = 1_000_000
_SPLIT_COLUMNS = ["file_path", "file_block_start"]


def _open_text(
    reader: DataFrameReader | DataStreamReader, path: str
) -> tuple[DataFrame, Column]:
    """Return a DataFrame of the text under ``path`` and a column for each line's file name."""
    text_df = reader.text(path)
    if "file_name" not in text_df.columns:
        escaped_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        return text_df, F.url_decode(escaped_name).alias("file_name")
    if dict(text_df.dtypes)["file_name"] != "string":
        # Partition type inference parses names such as '007' as numbers, so re-read as strings.
        text_df = reader.schema(
            ", ".join(f"{name} string" for name in text_df.columns)
        ).text(path)
    return text_df, F.col("file_name")


def _read_lines_with_splits(spark: SparkSession, path: str) -> DataFrame:
    text_df, file_name = _open_text(spark.read, path)
    split_columns = (f"_metadata.{name}" for name in _SPLIT_COLUMNS)
    return text_df.select(file_name, F.col("value").alias("line"), *split_columns)


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read all lines of the text files under ``path``, including empty lines.

    With ``numbered``, add a 1-based ``line_no`` that runs across the files in name order. This
    materializes a copy of the lines, so use it only when later lines override earlier ones.
    """
    lines = _read_lines_with_splits(spark, path)
    if not numbered:
        return lines.select("file_name", "line")
    return number_rows(lines, _SPLIT_COLUMNS, "line_no").select(
        "line_no", "file_name", "line"
    )


def find_lines(spark: SparkSession, path: str, wanted: Column) -> DataFrame:
    """Return the lines matching the ``wanted`` predicate, numbered as in :func:`read_lines`.

    Intended for predicates that match only a few lines.
    """
    matches = number_selected_rows(
        _read_lines_with_splits(spark, path), wanted, _SPLIT_COLUMNS, "line_no"
    )
    return matches.select("line_no", "file_name", "line")


def read_lines_with_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines with their file's parent ``folder``, for globs over multiple directories."""
    name_length = F.length(F.substring_index("file_path", "/", -1))
    folder = F.left("file_path", F.length("file_path") - name_length).alias("folder")
    return _read_lines_with_splits(spark, path).select(folder, "file_name", "line")


def read_lines_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files as they arrive under ``path``."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    text_df, file_name = _open_text(reader, path)
    return text_df.select(file_name, F.col("value").alias("line"))


def export_lines(lines: DataFrame, path: str, keep_order: bool = False) -> str:
    """Export a delivery stored as a table of lines to text files and return ``path``.

    By default there is no shuffle and line order within a file is not guaranteed. With
    ``keep_order``, each contiguous run of lines from a file is partitioned by its first line
    number, so path order matches ``line_no`` order regardless of the file names.
    """
    if not keep_order:
        lines.select("file_name", "line").write.partitionBy("file_name").text(path)
        return path
    window = Window.partitionBy(F.floor(F.col("line_no") / _LINES_PER_CHUNK)).orderBy(
        "line_no"
    )
    is_run_start = ~F.lag("file_name").over(window).eqNullSafe(F.col("file_name"))
    first_line = F.max(F.when(is_run_start, F.col("line_no"))).over(window)
    runs_df = lines.withColumn("first_line", F.format_string("%020d", first_line))
    sorted_df = runs_df.sortWithinPartitions("first_line", "file_name", "line_no")
    partition_columns = ["first_line", "file_name"]
    sorted_df.select(*partition_columns, "line").write.partitionBy(
        *partition_columns
    ).text(path)
    return path

"""Build a quality-controlled hourly table from the temperature archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.quality import CLEAN, with_quality_status
from isotherm.session import run_concurrently
from isotherm.sources.files import HadoopFileSystem
from isotherm.sources.warehouse import table_path, write_table


def cleaning_job(temperature: DataFrame, output_dir: str) -> DataFrame:
    """Split rows by :func:`with_quality_status` into a new directory and return all with their status.

    Clean rows are written to ``temperature.parquet``, which reports and forecasts can read instead
    of the archive. The rest go to ``quarantine``. ``counts`` holds row counts by station and status.
    """
    spark = temperature.sparkSession
    HadoopFileSystem(spark).require_absent(output_dir)
    classified_df = with_quality_status(temperature)
    is_clean = F.col("status") == CLEAN
    clean_df, quarantined_df = run_concurrently(
        spark,
        lambda: write_table(
            classified_df.filter(is_clean).drop("status"),
            table_path(output_dir, "temperature"),
        ),
        lambda: write_table(
            classified_df.filter(~is_clean), f"{output_dir}/quarantine"
        ),
    )
    output_df = clean_df.withColumn("status", F.lit(CLEAN)).unionByName(quarantined_df)
    counts = output_df.groupBy("station", "status").agg(F.count("*").alias("n_rows"))
    write_table(counts, f"{output_dir}/counts")
    return output_df

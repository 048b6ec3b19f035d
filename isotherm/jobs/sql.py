"""Ad hoc reports from user-supplied SQL over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.sources.files import HadoopFileSystem
from isotherm.sources.reports import read_report, write_report
from isotherm.sources.warehouse import register_views

# Yearly precipitation per region, with subtotals for days that stayed below freezing
# and for days on which the station has no temperature reading.
FREEZING_PRECIPITATION_SQL = """
WITH days AS (
    SELECT station, obs_date, sum(amount) AS amount, max(temp_c) AS high
    FROM (
        SELECT station, obs_date, try_cast(precip_mm AS DECIMAL(28, 6)) AS amount, NULL AS temp_c
        FROM precipitation
        UNION ALL
        SELECT station, obs_date, NULL, temp_c FROM temperature WHERE abs(temp_c) < double('inf')
    )
    WHERE obs_date IS NOT NULL
    GROUP BY station, obs_date
), station_years AS (
    SELECT station, year(obs_date) AS year, count(*) AS n_days, sum(amount) AS amount,
           sum(if(high < 0, amount, 0)) AS freezing, sum(if(high IS NULL, amount, 0)) AS unjudged
    FROM days WHERE amount IS NOT NULL
    GROUP BY station, year(obs_date)
), members AS (
    SELECT DISTINCT station, region_name FROM region_stations WHERE region_name IS NOT NULL
)
SELECT region_name, year, count(*) AS n_stations, sum(n_days) AS n_days,
       double(sum(amount)) AS precip_mm, double(sum(freezing)) AS freezing_mm,
       double(sum(unjudged)) AS unjudged_mm
FROM station_years JOIN members USING (station)
GROUP BY region_name, year
ORDER BY region_name, year
"""


def sql_job(
    spark: SparkSession, data_dir: str, query: str, output_dir: str
) -> DataFrame:
    """Write a query result to a new directory as semicolon-delimited text and read it back.

    Invalid SQL or a reference to a table not in ``data_dir`` fails before anything is written.
    """
    HadoopFileSystem(spark).require_absent(output_dir)
    register_views(spark, data_dir)
    result_df = spark.sql(query)
    write_report(result_df, output_dir)
    return read_report(spark, output_dir, result_df.schema)

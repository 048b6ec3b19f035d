"""DuckDB reference query for the training sample. Fitted models cannot be expressed in SQL."""

from isotherm.plans.inputs_sql import HISTORY, MONTH, YEAR

IN_TRAINING_SAMPLE = """
    obs_date < DATE '2013-07-04'
    AND md5('42|' || station || '|' || strftime(obs_date, '%Y-%m-%d') || '|' || obs_hour)
        < '0ccccccd'"""

FORECAST_HISTORY = f"""
    SELECT station, {YEAR} AS year, {MONTH} AS month, CAST(day(obs_date) AS INT) AS day,
           obs_hour AS hour, lat, lon, temp_c
    FROM {HISTORY} WHERE {IN_TRAINING_SAMPLE}"""

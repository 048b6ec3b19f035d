"""Next-day station temperature forecasts from data available by the end of the previous day."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.calendar import HOURS_PER_DAY
from isotherm.operators.readings import HOUR_KEY, filter_hourly_readings
from isotherm.operators.stations import with_position

_RECENT_DAYS = 7


def next_day_cases(temperature: DataFrame, positions: DataFrame) -> DataFrame:
    """Build the label and lag features for each station-hour also observed on the previous day.

    ``observed_c`` is the hourly mean and ``persistence_c`` is the same hour's mean a day earlier.
    ``recent_c`` is that hour's mean over the preceding week, and ``eve_departure_c`` is the average
    of ``persistence_c - recent_c`` over all hours of the previous day. To prevent data leakage,
    the features use only readings received by the end of their observation date.
    """
    on_time_temp = F.when(
        F.col("received_at").cast("date") <= F.col("obs_date"), F.col("temp_c")
    )
    hour_window = Window.partitionBy("station", "obs_hour").orderBy(
        F.unix_date("obs_date")
    )
    week_window = hour_window.rangeBetween(1 - _RECENT_DAYS, 0)
    day_window = Window.partitionBy("station", "obs_date")
    cases = (
        filter_hourly_readings(temperature)
        .groupBy(*HOUR_KEY)
        .agg(
            F.avg("temp_c").alias("mean_c"), F.avg(on_time_temp).alias("persistence_c")
        )
        .withColumn("observed_c", F.max("mean_c").over(hour_window.rangeBetween(1, 1)))
        .withColumn("recent_c", F.avg("persistence_c").over(week_window))
        .withColumn(
            "eve_departure_c",
            F.avg(F.expr("persistence_c - recent_c")).over(day_window),
        )
        .dropna(subset=["observed_c", "persistence_c"])
        .drop("mean_c")
    )
    return with_position(
        cases.withColumn("obs_date", F.date_add("obs_date", 1)), positions
    )


def _with_features(cases: DataFrame) -> DataFrame:
    def encode_cyclic(phase: Column) -> list[Column]:
        return [F.sin(phase * math.tau), F.cos(phase * math.tau)]

    season = encode_cyclic(F.dayofyear("obs_date") / 365.25)
    hour = encode_cyclic(F.col("obs_hour") / HOURS_PER_DAY)
    features = F.array(
        "persistence_c", "recent_c", "eve_departure_c", "lat", "lon", *season, *hour
    )
    return cases.withColumn("features", array_to_vector(features))


def fit_next_day(cases: DataFrame) -> LinearRegressionModel:
    """Fit least squares in one pass. The small regularization only handles constant features."""
    estimator = LinearRegression(labelCol="observed_c", regParam=1e-6, solver="normal")
    return estimator.fit(_with_features(cases))


def predict_next_day(
    cases: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Return the cases with ``predicted_temp_c``, or an empty DataFrame if ``model`` is None."""
    if model is None:
        predictions = cases.limit(0).withColumn("prediction", F.lit(0.0))
    else:
        predictions = model.transform(_with_features(cases))
    forecast = F.col("prediction").alias("predicted_temp_c")
    return predictions.select(*HOUR_KEY, "observed_c", "persistence_c", forecast)


def evaluate_next_day(forecasts: DataFrame) -> DataFrame:
    """Return ``method, n_cases, rmse_c, bias_c`` for the model and the persistence baseline."""
    methods = F.col("predicted_temp_c").alias("model"), F.col("persistence_c").alias(
        "persistence"
    )
    error = F.col("forecast_c") - F.col("observed_c")
    return (
        forecasts.unpivot("observed_c", methods, "method", "forecast_c")
        .groupBy("method")
        .agg(
            F.count("*").alias("n_cases"),
            F.sqrt(F.avg(error**2)).alias("rmse_c"),
            F.avg(error).alias("bias_c"),
        )
    )

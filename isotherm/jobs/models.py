"""Jobs that train models and record their evaluation metrics."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.forecast import next_day, trees
from isotherm.forecast.history import FEATURES, reading_features
from isotherm.jobs.forecast import load_history_from_text, fit_and_save_models
from isotherm.session import materialize, create_small_df
from isotherm.sources.files import HadoopFileSystem
from isotherm.sources.warehouse import write_table

_TRAINING_SUMMARY_SCHEMA = (
    "model string, feature string, n_train bigint, min_value double, max_value double, "
    "baseline_rmse_c double, train_rmse_c double, importance double"
)


def _build_training_summary(
    history: DataFrame, saved_paths: dict[str, str | None]
) -> DataFrame:
    """Compute training metrics per saved model and feature in a single pass over the history."""
    spark = history.sparkSession
    paths = {method: path for method, path in saved_paths.items() if path}
    models = {method: trees.load_model(path, method) for method, path in paths.items()}
    predictions = trees.predict(history, reading_features(), models)
    errors = (
        (F.col(f"{method}_c") - F.col("temp_c")).alias(method) for method in models
    )
    (stats,) = (
        predictions.select("temp_c", *reading_features(), *errors)
        .agg(
            F.count("*").alias("n"),
            F.stddev_pop("temp_c").alias("spread"),
            *(
                F.array(F.min(f), F.max(f)).cast("array<double>").alias(f)
                for f in FEATURES
            ),
            *(F.sqrt(F.avg(F.col(method) ** 2)).alias(method) for method in models),
        )
        .collect()
    )
    rows = [
        (
            method,
            feature,
            stats.n,
            *stats[feature],
            stats.spread,
            stats[method],
            importance,
        )
        for method, path in paths.items()
        for feature, importance in trees.feature_importances(spark, path).items()
    ]
    return create_small_df(spark, rows, _TRAINING_SUMMARY_SCHEMA)


def train_from_text(
    spark: SparkSession,
    temperature_path: str,
    stations_path: str,
    output_dir: str,
    cutoff_date: date,
    fraction: float = 1.0,
    settings: trees.TreeSettings = trees.TreeSettings(),
    strict: bool = False,
) -> DataFrame:
    """Train the tree and forest models on a ``fraction`` of raw readings before ``cutoff_date``.

    Writes both models, the settings (``training.json``) and the ``record`` table to a new
    directory. Returns that table, which holds each model's training data statistics, RMSE and
    feature importances. Malformed lines and readings from unknown stations go to ``quarantine``;
    if ``strict``, they fail the job instead.
    """
    fs = HadoopFileSystem(spark)
    fs.require_absent(output_dir)
    parsed = load_history_from_text(
        spark, temperature_path, stations_path, cutoff_date, fraction, settings.seed
    )

    def train() -> DataFrame:
        paths = {method: f"{output_dir}/{method}" for method in trees.METHODS}
        saved_paths = fit_and_save_models(
            trees.with_features(parsed.history), paths, settings
        )
        params = {
            "before": cutoff_date.isoformat(),
            "fraction": fraction,
            **vars(settings),
        }
        fs.write_json(f"{output_dir}/training.json", params)
        return write_table(
            _build_training_summary(parsed.history, saved_paths), f"{output_dir}/record"
        )

    return parsed.screen(output_dir, strict, train)


def next_day_job(
    temperature: DataFrame, positions: DataFrame, output_dir: str, cutoff_date: date
) -> DataFrame:
    """Train a next-day temperature model on examples before ``cutoff_date`` and score the rest.

    Writes the ``model``, the reloaded model's ``forecasts``, and the ``errors`` of the model and a
    persistence baseline to a new directory. Returns the forecasts. If there are no training
    examples, no model is fitted and nothing is predicted.
    """
    spark, model = temperature.sparkSession, None
    HadoopFileSystem(spark).require_absent(output_dir)
    examples = materialize(
        next_day.next_day_cases(temperature, positions), "next-day-cases"
    )
    is_train = F.col("obs_date") < cutoff_date
    if not examples.filter(is_train).isEmpty():
        next_day.fit_next_day(examples.filter(is_train)).save(f"{output_dir}/model")
        model = LinearRegressionModel.load(f"{output_dir}/model")
    forecasts = next_day.predict_next_day(examples.filter(~is_train), model)
    forecasts = write_table(forecasts, f"{output_dir}/forecasts")
    write_table(next_day.evaluate_next_day(forecasts), f"{output_dir}/errors")
    return forecasts

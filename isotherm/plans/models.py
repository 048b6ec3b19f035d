"""Training, scoring and evaluation of the ML forecast models on the typed archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.forecast import backtest, linear, trees, validation
from isotherm.forecast.history import build_located_history, build_training_table
from isotherm.forecast.targets import at_hours
from isotherm.jobs.forecast import places_job, scoring_job, training_job
from isotherm.jobs.models import next_day_job
from isotherm.plans import inputs
from isotherm.plans.inputs import TRAINING_END
from isotherm.session import new_scratch_path
from isotherm.sources.warehouse import write_table


def _forecast_places(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    hourly_targets = at_hours(inputs.places(spark, data_dir))
    forecasts = trees.forecast_with_trees(
        inputs.history(spark, data_dir), hourly_targets, TRAINING_END, method
    )
    return forecasts.select("place_id", "target_hour", "predicted_temp_c")


def _train_models(
    spark: SparkSession, data_dir: str, *methods: str
) -> dict[str, str | None]:
    model_paths = {method: new_scratch_path(spark, method) for method in methods}
    return training_job(inputs.history(spark, data_dir, TRAINING_END), model_paths)


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deterministic 5% training sample with the six features and the label."""
    sample = build_located_history(
        *inputs.read_network(spark, data_dir), TRAINING_END, fraction=0.05
    )
    return build_training_table(sample)


def forecast_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a day's temperatures per place after the training period with a regression tree."""
    return _forecast_places(spark, data_dir, trees.DECISION_TREE)


def forecast_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a day's temperatures per place after the training period with a five-tree forest."""
    return _forecast_places(spark, data_dir, trees.RANDOM_FOREST)


def forecast_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a full day per place with both kernels and both tree models, also writing text."""
    network = inputs.read_network(spark, data_dir)
    places = inputs.places(spark, data_dir)
    return places_job(
        *network, places, new_scratch_path(spark, "forecasts"), TRAINING_END
    )


def next_day_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station-hour after the training period from data available the day before."""
    output_path = new_scratch_path(spark, "next-day")
    return next_day_job(
        *inputs.read_network(spark, data_dir), output_path, TRAINING_END
    )


def ml_train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the decision tree, and return its nodes so its rules can be audited."""
    (model_path,) = _train_models(spark, data_dir, trees.DECISION_TREE).values()
    return trees.build_node_table(spark, model_path).drop("tree_id")


def ml_train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, and return the splits and leaf values of all its trees."""
    (model_path,) = _train_models(spark, data_dir, trees.RANDOM_FOREST).values()
    leaf_value = F.when(F.col("feature").isNull(), F.col("value_c"))
    return (
        trees.build_node_table(spark, model_path)
        .drop("n_readings")
        .withColumn("value_c", leaf_value)
    )


def ml_score_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both tree models, then reload them and batch score all requests."""
    model_paths = _train_models(spark, data_dir, *trees.METHODS)
    output_path = new_scratch_path(spark, "answers")
    return scoring_job(
        inputs.requests(spark, data_dir), model_paths, output_path, TRAINING_END
    )


def model_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both tree models' holdout errors on all readings after the training period."""
    return validation.evaluate_holdout(inputs.history(spark, data_dir), TRAINING_END)


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the decision tree's depth using cross-validation with folds grouped by year."""
    return validation.tune_tree_depth(inputs.history(spark, data_dir))


def compare_forecast_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four methods' forecasts for held-out readings and compare their RMSE by hour."""
    network = inputs.read_network(spark, data_dir)
    cases = backtest.build_backtest_cases(*network, inputs.places(spark, data_dir))
    forecasts = backtest.stack_forecasts(*network, cases, TRAINING_END)
    return backtest.compute_rmse_by_hour(
        write_table(forecasts, new_scratch_path(spark, "forecasts"))
    )


def fit_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a least-squares fit on position, year, season and time of day."""
    return linear.fit_linear_baseline(
        *inputs.read_network(spark, data_dir), TRAINING_END
    )

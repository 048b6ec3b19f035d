"""Temperature forecasts using Spark ML regression tree and random forest models.

Spark ML's estimator caches several objects per reading and slows down sharply once they no longer
fit in memory. Above ``spark.isotherm.trees.maxCachedRows`` readings, trees are therefore trained
with the same algorithm in :mod:`isotherm.forecast.histogram_trees`, which caches nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.forecast.bundles import build_located_bundles
from isotherm.forecast.histogram_trees import grow_forests
from isotherm.forecast.history import (
    FEATURES,
    build_located_history,
    reading_features,
    target_features,
)
from isotherm.forecast.targets import is_valid_request
from isotherm.forecast.tree_export import as_model
from isotherm.operators.readings import filter_hourly_readings
from isotherm.session import checkpoint, materialize, run_concurrently, create_small_df
from isotherm.sources.files import HadoopFileSystem, make_staging_path

DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"
METHODS = (DECISION_TREE, RANDOM_FOREST)
CACHE_SETTING = "spark.isotherm.trees.maxCachedRows"

TreeModel = DecisionTreeRegressionModel | RandomForestRegressionModel

_MAX_CACHED_ROWS = 2_000_000
_LEARNED = ["obs_date", "obs_hour", "lat", "lon", "temp_c"]
_MODEL_CLASSES = {
    DECISION_TREE: DecisionTreeRegressionModel,
    RANDOM_FOREST: RandomForestRegressionModel,
}


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. Splits minimise the squared error over Spark's default 32 bins."""

    max_depth: int = 10
    n_trees: int = 5
    seed: int = 42


def _with_feature_vector(rows: DataFrame, features: list[Column]) -> DataFrame:
    """Assemble the six features into a ``features`` vector column."""
    return rows.withColumn("features", array_to_vector(F.array(*features)))


def _max_cached_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(CACHE_SETTING, str(_MAX_CACHED_ROWS)))


def _fits_cache(materialized_df: DataFrame) -> bool:
    return materialized_df.count() <= _max_cached_rows(materialized_df.sparkSession)


def _repartition_for_training(materialized_df: DataFrame) -> DataFrame:
    """Rebalance and sort partitions for Spark ML, unless the history exceeds the cache limit.

    Spark ML resamples by row position, so a seed is reproducible only with the same row order.
    """
    if not _fits_cache(materialized_df):
        return materialized_df
    return checkpoint(
        materialized_df.hint("rebalance", *_LEARNED).sortWithinPartitions(*_LEARNED)
    )


def materialize_history(history: DataFrame) -> DataFrame:
    """Materialize a history so that every pass and task retry reads the same rows."""
    return _repartition_for_training(materialize(history, "history"))


def with_features(materialized_history: DataFrame) -> DataFrame:
    """Select the five training columns, adding ``features`` if the rows fit Spark ML's cache limit.

    The vectors are recomputed on each pass rather than stored.
    """
    training = materialized_history.select(*_LEARNED)
    return (
        _with_feature_vector(training, reading_features())
        if _fits_cache(training)
        else training
    )


def build_training_set(history: DataFrame) -> DataFrame:
    """Build a training set from a history, materializing only the five narrow training columns."""
    return with_features(materialize_history(history.select(*_LEARNED)))


def build_stored_training_set(stored_history: DataFrame) -> DataFrame:
    """Like :func:`build_training_set`, but skip the copy for a history backed by immutable files."""
    return with_features(_repartition_for_training(stored_history.select(*_LEARNED)))


def build_archive_training_set(
    temperature: DataFrame, positions: DataFrame, before: date
) -> DataFrame:
    """Build a training set, for fitting only, from readings before a date and station positions.

    Large training sets stay bundled, which avoids shuffling or joining individual readings.
    """
    if not _fits_cache(temperature):
        bundles = build_located_bundles(
            filter_hourly_readings(temperature, before), positions
        )
        n_readings = bundles.agg(F.sum("n")).first()[0] or 0
        if n_readings > _max_cached_rows(temperature.sparkSession):
            return bundles
    return build_training_set(build_located_history(temperature, positions, before))


def _build_estimator(
    method: str, settings: TreeSettings
) -> DecisionTreeRegressor | RandomForestRegressor:
    common_params = {
        "labelCol": "temp_c",
        "maxDepth": settings.max_depth,
        "seed": settings.seed,
    }
    if method == DECISION_TREE:
        return DecisionTreeRegressor(**common_params)
    if method == RANDOM_FOREST:
        return RandomForestRegressor(numTrees=settings.n_trees, **common_params)
    raise ValueError(f"unknown method {method!r}; choose from {METHODS}")


def _fit_histogram_models(
    training: DataFrame, methods: Sequence[str], settings: TreeSettings
) -> list[TreeModel]:
    """Fit one model per method, sharing the scans of a large training set."""
    spark = training.sparkSession
    estimators = [_build_estimator(method, settings) for method in methods]
    forest_sizes = [
        settings.n_trees if method == RANDOM_FOREST else 1 for method in methods
    ]
    forests = grow_forests(training, forest_sizes, settings.max_depth, settings.seed)
    tasks = (
        partial(as_model, spark, roots, estimator)
        for roots, estimator in zip(forests, estimators)
    )
    return run_concurrently(spark, *tasks)


def fit_model(
    training: DataFrame, method: str, settings: TreeSettings = TreeSettings()
) -> TreeModel | None:
    """Fit a model using one of :data:`METHODS`. Return ``None`` if the training set is empty."""
    estimator = _build_estimator(method, settings)
    if training.isEmpty():
        return None
    if "features" in training.columns:
        return estimator.fit(training)
    return _fit_histogram_models(training, [method], settings)[0]


def fit_models(
    training: DataFrame,
    methods: Sequence[str] = METHODS,
    settings: TreeSettings = TreeSettings(),
) -> dict[str, TreeModel | None]:
    """Fit one model per method concurrently, sharing scans if the training set is large."""
    if methods and "features" not in training.columns and not training.isEmpty():
        return dict(zip(methods, _fit_histogram_models(training, methods, settings)))
    tasks = [
        lambda method=method: fit_model(training, method, settings)
        for method in methods
    ]
    return dict(zip(methods, run_concurrently(training.sparkSession, *tasks)))


def save_model(spark: SparkSession, model: TreeModel, path: str) -> str:
    """Save a model atomically to a new path and return that path."""
    staging_path = make_staging_path(path)
    model.save(staging_path)
    HadoopFileSystem(spark).publish(staging_path, path)
    return path


def load_model(path: str | None, method: str) -> TreeModel | None:
    """Load a saved model. Return ``None`` if there is no path, as for an empty training set."""
    return None if path is None else _MODEL_CLASSES[method].load(path)


def predict(
    rows: DataFrame, features: list[Column], models: dict[str, TreeModel | None]
) -> DataFrame:
    """Add a ``<name>_c`` prediction column for each model, null if the model is missing."""
    predictions = _with_feature_vector(rows, features)
    for name, model in models.items():
        if model is None:
            predictions = predictions.withColumn(
                f"{name}_c", F.lit(None).cast("double")
            )
        else:
            predictions = model.transform(predictions).withColumnRenamed(
                "prediction", f"{name}_c"
            )
    return predictions.drop("features")


def forecast_with_trees(
    history: DataFrame,
    targets: DataFrame,
    training_end: date,
    method: str = DECISION_TREE,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train before ``training_end`` and add ``predicted_temp_c`` to targets on or after that date.

    Earlier targets are dropped to avoid data leakage. An empty history produces no rows.
    """
    training = build_training_set(history.filter(F.col("obs_date") < training_end))
    models = {"predicted_temp": fit_model(training, method, settings)}
    future_targets = targets.filter(F.col("target_date") >= training_end)
    return predict(future_targets, target_features(), models).dropna(
        subset="predicted_temp_c"
    )


def with_leaf(training: DataFrame, tree: DecisionTreeRegressionModel) -> DataFrame:
    """Add each training row's ``leaf`` index, numbered from 0, left to right."""
    predictions = tree.transform(
        _with_feature_vector(training, reading_features()), {tree.leafCol: "leaf"}
    )
    return predictions.select(
        *training.columns, F.col("leaf").cast("int").alias("leaf")
    )


def with_predictions(
    requests: DataFrame,
    models: dict[str, TreeModel | None],
    earliest: date | None = None,
) -> DataFrame:
    """Add a ``scored`` flag and each model's prediction to batch or streaming requests.

    Invalid requests are not scored. To avoid data leakage, neither are requests dated before
    ``earliest``, the end of the training period.
    """
    is_scorable = is_valid_request() & F.lit(
        all(model is not None for model in models.values())
    )
    if earliest is not None:
        is_scorable &= F.col("target_date") >= earliest
    # Unscored requests get zero-filled features, and their predictions are then set to null.
    features = [
        F.when(F.col("scored"), value).otherwise(0) for value in target_features()
    ]
    predictions = predict(requests.withColumn("scored", is_scorable), features, models)
    prediction_columns = (f"{name}_c" for name in models)
    return predictions.withColumns(
        {name: F.when(F.col("scored"), F.col(name)) for name in prediction_columns}
    )


def answer_requests(
    requests: DataFrame,
    models: dict[str, TreeModel | None],
    earliest: date | None = None,
) -> DataFrame:
    """Return ``target_id, scored`` and the prediction columns from :func:`with_predictions`."""
    predictions = with_predictions(requests, models, earliest)
    return predictions.select("target_id", "scored", *(f"{name}_c" for name in models))


class Node(NamedTuple):
    """A node of a fitted tree. The root has ID 1, and node k has children 2k and 2k + 1."""

    tree_id: int
    node_id: int
    feature: str | None
    threshold: float | None
    """Rows with a feature value at or below this threshold go to the left child, 2k."""
    n_readings: int
    value_c: float


NODE_SCHEMA = "tree_id int, node_id int, feature string, threshold double, n_readings bigint, value_c double"


def _load_node_data(spark: SparkSession, path: str) -> DataFrame:
    nodes = spark.read.parquet(f"{path}/data")
    if "treeID" in nodes.columns:
        return nodes.select("treeID", "nodeData.*")
    return nodes.withColumn("treeID", F.lit(0))


def feature_importances(spark: SparkSession, path: str) -> dict[str, float]:
    """Return each feature's share of a saved model's squared error reduction, or 0 if it has none."""
    splits = _load_node_data(spark, path).filter(F.col("leftChild") >= 0)
    gain = F.sum(F.col("gain") * F.col("impurityStats")[0])
    gain_by_feature = dict(splits.groupBy("split.featureIndex").agg(gain).collect())
    total_gain = sum(gain_by_feature.values()) or 1.0
    return {
        feature: gain_by_feature.get(index, 0.0) / total_gain
        for index, feature in enumerate(FEATURES)
    }


def read_leaf_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved tree's label statistics as ``leaf, n, mean, variance``, indexed as in :func:`with_leaf`."""
    leaves = _load_node_data(spark, path).filter(F.col("leftChild") < 0)
    # Spark ML saves an impurity of -1 for a leaf it could not split, but impurityStats is correct.
    variance = (
        F.col("impurityStats")[2] / F.col("impurityStats")[0] - F.col("prediction") ** 2
    )
    leaf_stats = leaves.select(
        "id", "rawCount", "prediction", F.greatest(variance, F.lit(0.0))
    )
    rows = ((leaf, *row[1:]) for leaf, row in enumerate(sorted(leaf_stats.collect())))
    return create_small_df(
        spark, rows, "leaf int, n bigint, mean double, variance double"
    )


def read_nodes(spark: SparkSession, path: str) -> list[Node]:
    """Read the nodes of a saved tree or forest, listing each tree in pre-order.

    A model has fewer than ``2^(max_depth + 1)`` nodes per tree, regardless of training set size.
    """
    rows_by_id = {
        (row.treeID, row.id): row for row in _load_node_data(spark, path).collect()
    }

    def walk(tree: int, stored_id: int, node_id: int) -> Iterator[Node]:
        row = rows_by_id[tree, stored_id]
        if row.leftChild < 0:
            yield Node(tree + 1, node_id, None, None, row.rawCount, row.prediction)
            return
        feature_index, (threshold,) = (
            row.split.featureIndex,
            row.split.leftCategoriesOrThreshold,
        )
        yield Node(
            tree + 1,
            node_id,
            FEATURES[feature_index],
            threshold,
            row.rawCount,
            row.prediction,
        )
        yield from walk(tree, row.leftChild, 2 * node_id)
        yield from walk(tree, row.rightChild, 2 * node_id + 1)

    return [
        node
        for tree in sorted({tree for tree, _ in rows_by_id})
        for node in walk(tree, 0, 1)
    ]


def build_node_table(spark: SparkSession, path: str | None) -> DataFrame:
    """Build an audit table of a saved model's decision rules, empty if there is no model."""
    return create_small_df(spark, read_nodes(spark, path) if path else [], NODE_SCHEMA)

"""Turning grown trees into Spark ML models, by way of the files that Spark ML saves and loads."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import SparkSession

from isotherm.forecast.histogram_trees import Branch
from isotherm.forecast.history import FEATURES
from isotherm.session import new_scratch_path, create_small_df

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


def _iter_node_rows(root: Branch) -> Iterator[tuple]:
    ids = {node.node_id: index for index, node in enumerate(root.walk())}
    for node in root.walk():
        n_readings, weight, total, squares = node.sums.tolist()
        mean = total / weight
        rule = (-1.0, -1, -1, (-1, [], -1))
        if node.children:
            left, right = (child.sums for child in node.children)
            gain = (
                left[1]
                * right[1]
                * ((left[2] / left[1] - right[2] / right[1]) / weight) ** 2
            )
            children = (ids[child.node_id] for child in node.children)
            rule = (float(gain), *children, (node.feature, [node.threshold], -1))
        variance = max(squares / weight - mean * mean, 0.0)
        measures = mean, variance, [weight, total, squares], int(n_readings)
        yield root.tree, (ids[node.node_id], *measures, *rule)


def as_model(
    spark: SparkSession,
    roots: list[Branch],
    learner: DecisionTreeRegressor | RandomForestRegressor,
) -> DecisionTreeRegressionModel | RandomForestRegressionModel:
    """The kind of model that ``learner`` fits, with its settings and these trees."""
    path = new_scratch_path(spark, "grown")
    settings = {param.name: value for param, value in learner.extractParamMap().items()}

    def description(kind: type) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{kind.__name__}",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": learner.uid,
                "paramMap": {
                    name: settings[name] for name in settings if hasattr(kind, name)
                },
                "defaultParamMap": {},
                "numFeatures": len(FEATURES),
                "numTrees": len(roots),
            }
        )

    kind = DecisionTreeRegressionModel
    nodes = create_small_df(
        spark, (row for root in roots for row in _iter_node_rows(root)), _NODE_SCHEMA
    )
    if isinstance(learner, RandomForestRegressor):
        members = [(root.tree, description(kind), 1.0) for root in roots]
        listed = create_small_df(
            spark, members, "treeID int, metadata string, weights double"
        )
        listed.coalesce(1).write.parquet(f"{path}/treesMetadata")
        kind = RandomForestRegressionModel
    else:
        nodes = nodes.select("nodeData.*")
    nodes.coalesce(1).write.parquet(f"{path}/data")
    described = create_small_df(spark, [(description(kind),)], "value string")
    described.coalesce(1).write.text(f"{path}/metadata")
    return kind.load(path)

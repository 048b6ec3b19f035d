"""Holdout evaluation and cross-validated tuning of the tree models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.forecast import trees
from isotherm.forecast.history import reading_features
from isotherm.session import run_concurrently, new_scratch_path, create_small_df


def evaluate_holdout(
    history: DataFrame,
    training_end: date,
    settings: trees.TreeSettings = trees.TreeSettings(),
) -> DataFrame:
    """Train both models on readings before ``training_end`` and evaluate them on the rest.

    The baseline always predicts the mean training label. Returns no rows if either set is empty.
    """
    is_training = F.col("obs_date") < training_end
    training = trees.build_training_set(history.filter(is_training))
    models, (n_train, mean_label) = run_concurrently(
        history.sparkSession,
        lambda: trees.fit_models(training, settings=settings),
        lambda: training.agg(F.count("*"), F.avg("temp_c")).collect()[0],
    )

    def build_metrics(method: str) -> Column:
        error = F.col(f"{method}_c") - F.col("temp_c")
        return F.struct(
            F.lit(method).alias("model"),
            F.lit(n_train).cast("long").alias("n_train"),
            F.count("*").alias("n_test"),
            F.sqrt(F.avg((F.lit(mean_label) - F.col("temp_c")) ** 2)).alias(
                "baseline_rmse_c"
            ),
            F.sqrt(F.avg(error**2)).alias("rmse_c"),
            F.avg(F.abs(error)).alias("mae_c"),
            F.avg(error).alias("bias_c"),
        )

    predictions = trees.predict(
        history.filter(~is_training), reading_features(), models
    )
    metrics_df = predictions.agg(F.array(*map(build_metrics, models)).alias("models"))
    return metrics_df.select(F.inline("models")).filter("n_train > 0 AND n_test > 0")


class _FoldErrors(NamedTuple):
    max_depth: int
    fold: int
    n_train: int
    n_test: int
    baseline_rmse_c: float
    train_rmse_c: float
    test_rmse_c: float


def _evaluate_fold(
    readings: DataFrame,
    fold: int,
    n_folds: int,
    depths: Sequence[int],
    settings: trees.TreeSettings,
) -> list[_FoldErrors]:
    """Fit one tree at the maximum depth with a fold held out, and evaluate it truncated to each depth.

    Trees are built greedily from the root, so a truncated deep tree equals the shallower tree. At
    depth 0 it predicts the mean training label, which is the baseline. Training error comes from
    the tree's stored leaf statistics, so only the held-out readings need to be scored.
    """
    spark = readings.sparkSession
    in_fold = F.pmod(F.year("obs_date"), F.lit(n_folds)) == fold
    max_depth_settings = replace(settings, max_depth=max(depths))
    tree = trees.fit_model(
        readings.filter(~in_fold), trees.DECISION_TREE, max_depth_settings
    )
    path = new_scratch_path(spark, "tree")
    tree.save(path)
    nodes = trees.read_nodes(spark, path)
    prediction_by_node = {node.node_id: node.value_c for node in nodes}
    leaf_ids = [node.node_id for node in nodes if node.feature is None]
    depth_predictions = [
        (
            leaf,
            depth,
            prediction_by_node[node_id >> max(node_id.bit_length() - 1 - depth, 0)],
        )
        for leaf, node_id in enumerate(leaf_ids)
        for depth in (0, *depths)
    ]
    n = F.col("n")
    leaf_mse = F.col("variance") + (F.col("mean") - F.col("value")) ** 2
    test_leaf_stats = (
        trees.with_leaf(readings.filter(in_fold), tree)
        .groupBy("leaf")
        .agg(
            F.count("*").alias("n"),
            F.avg("temp_c").alias("mean"),
            F.var_pop("temp_c").alias("variance"),
            F.lit(True).alias("tested"),
        )
    )
    metrics_df = (
        test_leaf_stats.unionByName(
            trees.read_leaf_stats(spark, path).withColumn("tested", F.lit(False))
        )
        .join(
            F.broadcast(
                create_small_df(
                    spark, depth_predictions, "leaf int, depth int, value double"
                )
            ),
            "leaf",
        )
        .groupBy("depth", "tested")
        .agg(F.sum(n).alias("n"), F.sqrt(F.sum(n * leaf_mse) / F.sum(n)).alias("rmse"))
    )
    metric_rows = metrics_df.collect()
    train = {row.depth: row for row in metric_rows if not row.tested}
    test = {row.depth: row for row in metric_rows if row.tested}
    return [
        _FoldErrors(
            d, fold, train[d].n, test[d].n, test[0].rmse, train[d].rmse, test[d].rmse
        )
        for d in depths
    ]


def tune_tree_depth(
    history: DataFrame,
    depths: Sequence[int] = (6, 8, 10, 12),
    n_folds: int = 3,
    settings: trees.TreeSettings = trees.TreeSettings(),
) -> DataFrame:
    """Cross-validate tree depths and flag the one with the lowest mean test RMSE as ``chosen``.

    Folds consist of whole years, because same-day readings are too correlated to split across folds.
    """
    spark = history.sparkSession
    depths = sorted(set(depths))
    readings = trees.build_training_set(history)
    nonempty_folds = (
        readings.select(F.pmod(F.year("obs_date"), F.lit(n_folds))).distinct().collect()
    )
    folds = (
        sorted(fold for (fold,) in nonempty_folds) if len(nonempty_folds) > 1 else []
    )
    tasks = [
        partial(_evaluate_fold, readings, fold, n_folds, depths, settings)
        for fold in folds
    ]
    results = [
        errors
        for fold_results in run_concurrently(spark, *tasks)
        for errors in fold_results
    ]

    def mean_test_rmse(depth: int) -> float:
        return fmean(
            errors.test_rmse_c for errors in results if errors.max_depth == depth
        )

    best_depth = min(depths, key=mean_test_rmse) if results else None
    return create_small_df(
        spark,
        sorted((*errors, errors.max_depth == best_depth) for errors in results),
        "max_depth int, fold int, n_train bigint, n_test bigint, baseline_rmse_c double, "
        "train_rmse_c double, test_rmse_c double, chosen boolean",
    )

"""Gradient-boosted tree classifier for PII candidate spans, with a calibrated threshold per kind."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import lru_cache

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.llm.documents import coalesce_text
from isotherm.llm.expressions import nested_literal, let
from isotherm.llm.pii_candidates import LOOSE_GENERATORS, find_candidates, features
from isotherm.llm.pii_examples import generate_synthetic_examples
from isotherm.session import materialize, new_scratch_path
from isotherm.sources.files import HadoopFileSystem

_NODES_SCHEMA = (
    "array<struct<feature int, split double, left int, right int, value double>>"
)


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble stored as plain data, for scoring with built-in functions and saving as JSON."""

    #: A leaf's left and right child indices point to the leaf itself.
    nodes: list[dict]
    roots: list[int]
    depth: int
    #: Minimum margin to accept a span of each kind. Kinds without a threshold are never accepted.
    thresholds: dict[str, float]

    def margin(self, feature_values: Column) -> Column:
        """Return the raw score for a feature array: the sum of its leaf values across all trees."""
        nodes = nested_literal(self.nodes, _NODES_SCHEMA)

        def sum_tree_scores(values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = values[node["feature"]] <= node["split"]
                return nodes[F.when(goes_left, node["left"]).otherwise(node["right"])]

            def add_tree_score(acc: Column, root: Column) -> Column:
                levels = F.sequence(F.lit(1), F.lit(self.depth))
                return acc + F.aggregate(levels, nodes[root], descend)["value"]

            return F.aggregate(
                nested_literal(self.roots, "array<int>"), F.lit(0.0), add_tree_score
            )

        return let(feature_values, sum_tree_scores)

    def accepts(self, candidate: Column) -> Column:
        """Return whether a candidate is classified as PII."""
        threshold = nested_literal(self.thresholds, "map<string,double>")[
            candidate["kind"]
        ]
        return self.margin(features(candidate)) >= threshold

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file. It holds only numbers and kinds, never training text."""
        HadoopFileSystem(spark).write_json(path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpanModel:
        """Load a model written by :meth:`save`."""
        return cls(**HadoopFileSystem(spark).read_json(path))


def _export_trees(
    spark: SparkSession, gbt_model: GBTClassificationModel
) -> tuple[list, list]:
    path = new_scratch_path(spark, "span-trees")
    gbt_model.save(path)
    node_rows = (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    node_rows.sort(key=lambda node: (node.treeID, node.id))
    index_by_id = {(n.treeID, n.id): i for i, n in enumerate(node_rows)}
    weights = gbt_model.treeWeights
    nodes = [
        {
            "feature": max(node.split.featureIndex, 0),
            "split": sum(node.split.leftCategoriesOrThreshold),
            "left": index_by_id.get((node.treeID, node.leftChild), node_index),
            "right": index_by_id.get((node.treeID, node.rightChild), node_index),
            "value": node.prediction * weights[node.treeID],
        }
        for node_index, node in enumerate(node_rows)
    ]
    return nodes, [index_by_id[tree_id, 0] for tree_id in range(len(weights))]


def calibrate_thresholds(scored: DataFrame, min_probability: float) -> dict[str, float]:
    """Return the margin at which each kind's PII probability reaches ``min_probability``.

    ``scored`` contains held-out ``kind, margin, label`` rows. Each threshold is the one that
    isotonic regression of labels on margins would give, placed midway between the lowest accepted
    margin and the highest rejected margin.
    """
    margin_window = Window.partitionBy("kind").orderBy(F.desc("margin"))
    next_margin = F.coalesce(F.lead("margin").over(margin_window), "margin")
    cutoffs = (
        scored.groupBy("kind", "margin")
        .agg(F.sum(F.col("label") - min_probability).alias("gain"))
        .select(
            "kind",
            F.sum("gain").over(margin_window).alias("total"),
            ((F.col("margin") + next_margin) / 2).alias("cut"),
        )
    )
    thresholds = (
        cutoffs.filter(F.col("total") > 0)
        .groupBy("kind")
        .agg(F.max(F.struct("total", "cut")).cut)
    )
    return dict(sorted(thresholds.collect()))


def train_span_model(
    examples: DataFrame,
    max_examples: int = 100_000,
    min_probability: float = 0.5,
    n_trees: int = 12,
    depth: int = 7,
) -> SpanModel:
    """Train on 75% of the annotated ``text, spans`` rows and calibrate thresholds on the rest.

    ``spans`` is an array of ``kind, start, end``; a candidate is labelled positive if it matches
    one exactly. At most ``max_examples`` texts are used, sampled by hash. With no training data,
    the returned model accepts no spans.
    """
    hashed = examples.select(
        coalesce_text().alias("text"), "spans", F.xxhash64("text").alias("lot")
    )
    candidates = F.explode(find_candidates(F.col("text"), LOOSE_GENERATORS)).alias(
        "candidate"
    )
    candidate = F.col("candidate")

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span["start"] == candidate["start"]) & (
            span["end"] == candidate["end"]
        )
        return same_offsets & (span["kind"] == candidate["kind"])

    labelled = (
        hashed.orderBy("lot").limit(max_examples).select("lot", "spans", candidates)
    )
    labelled = labelled.select(
        "candidate.kind",
        features(candidate).alias("values"),
        F.when(F.exists("spans", matches_candidate), 1.0).otherwise(0.0).alias("label"),
        (F.col("lot") % 4 == 0).alias("held_out"),
    )
    labelled = materialize(labelled, "span-examples")
    training = labelled.filter(~F.col("held_out")).withColumn(
        "features", array_to_vector("values")
    )
    if training.isEmpty():
        return SpanModel([], [], depth, {})
    gbt_model = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.5, seed=42
    ).fit(training)
    trees = (*_export_trees(examples.sparkSession, gbt_model), depth)
    margin = SpanModel(*trees, {}).margin(F.col("values"))
    held_out = labelled.filter("held_out").withColumn("margin", margin)
    return SpanModel(*trees, calibrate_thresholds(held_out, min_probability))


@lru_cache(maxsize=1)
def default_span_model(spark: SparkSession) -> SpanModel:
    """Return the default model, trained once per session on :func:`generate_synthetic_examples`."""
    return train_span_model(generate_synthetic_examples(spark))

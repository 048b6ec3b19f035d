"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labeling functions vote on every document. Expectation-maximisation (EM) estimates each
function's accuracy from vote agreement (Dawid and Skene, 1979). The resulting soft labels train a
linear classifier on hashed features, which also covers texts where functions abstain or disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.llm.documents import DOCUMENT_KEY, with_document_key, coalesce_text
from isotherm.llm.quality_signals import (
    BAD,
    GOOD,
    LABELING_FUNCTIONS,
    N_FEATURES,
    TextProfile,
    extract_hashed_features,
    votes,
)
from isotherm.llm.runtime import Batches, map_batches, prepare_workers
from isotherm.session import materialize
from isotherm.sources.files import HadoopFileSystem

# The prior strength as a pseudo-count of documents, then (prior, min, max) for each estimate.
# A labeling function checks for one defect, so it passes nearly all good texts but catches only
# some bad ones. The bounds prevent label switching when the corpus contains only one class.
_PRIOR_DOCUMENTS = 20
_SHARE_GOOD = (0.7, 0.05, 0.95)
_ACCURACY_ON_GOOD = (0.99, 0.9, 0.999)
_ACCURACY_ON_BAD = (0.4, 0.2, 0.9)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labeling function's per-class accuracy, excluding abstentions."""

    share_good: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each vote pattern."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior = np.log(self.share_good / (1 - self.share_good))
        return _sigmoid(
            prior + (patterns == GOOD) @ good_weights - (patterns == BAD) @ bad_weights
        )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run EM on vote patterns, weighted by document count, until the posteriors converge."""

    def estimate_rate(successes, trials, prior: float, lower: float, upper: float):
        smoothed = (successes + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)
        return np.clip(smoothed, lower, upper)

    good_votes = patterns == GOOD
    bad_votes = patterns == BAD
    n_good = n_bad = np.zeros(len(counts))
    while True:
        model = LabelModel(
            float(
                estimate_rate(n_good.sum(), n_good.sum() + n_bad.sum(), *_SHARE_GOOD)
            ),
            estimate_rate(
                n_good @ good_votes,
                n_good @ (good_votes | bad_votes),
                *_ACCURACY_ON_GOOD,
            ),
            estimate_rate(
                n_bad @ bad_votes, n_bad @ (good_votes | bad_votes), *_ACCURACY_ON_BAD
            ),
        )
        prev_n_good = n_good
        n_good = counts * model.posterior(patterns)
        n_bad = counts - n_good
        if np.abs(n_good - prev_n_good).sum() <= 1e-9 * counts.sum():
            return model


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over hashed features, with the label model used to train it."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, profile: TextProfile) -> float:
        """Return the probability that a text is good, or zero if it has no words."""
        indices, values = extract_hashed_features(profile)
        log_odds = self.weights[indices] @ values + self.intercept
        return float(_sigmoid(log_odds)) if profile.n_words else 0.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, with each labeling function's estimated accuracy."""
        names = [lf.name for lf in LABELING_FUNCTIONS]
        payload = {
            "share_good": self.labels.share_good,
            "accuracy_on_good": dict(zip(names, self.labels.accuracy_on_good.tolist())),
            "accuracy_on_bad": dict(zip(names, self.labels.accuracy_on_bad.tolist())),
            "intercept": self.intercept,
            "weights": self.weights.tolist(),
        }
        HadoopFileSystem(spark).write_json(path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`, so that later data is scored consistently."""
        payload = HadoopFileSystem(spark).read_json(path)
        accuracies = (
            np.array([*payload[f"accuracy_on_{label}"].values()])
            for label in ("good", "bad")
        )
        label_model = LabelModel(payload["share_good"], *accuracies)
        return cls(label_model, np.array(payload["weights"]), payload["intercept"])


def _profile_batch(batch):
    return map(TextProfile, batch["text"].to_pylist())


def _count_vote_patterns(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns (at most 3 ** 11) and their document counts."""

    def compute_votes(batches: Batches):
        for batch in batches:
            yield [[votes(profile) for profile in _profile_batch(batch)]]

    rows = (
        map_batches(texts, compute_votes, "votes array<tinyint>")
        .groupBy("votes")
        .count()
        .collect()
    )
    table = np.array(sorted([*pattern, count] for pattern, count in rows), np.int64)
    table = table.reshape(-1, len(LABELING_FUNCTIONS) + 1)
    return table[:, :-1], table[:, -1]


def _build_soft_label_examples(texts: DataFrame, label_model: LabelModel) -> DataFrame:
    """Emit a positive and a negative example per non-blank text, weighted by the posterior."""

    def build_example(profile: TextProfile) -> tuple[float, tuple]:
        indices, values = extract_hashed_features(profile)
        unique_indices, inverse = np.unique(indices, return_inverse=True)
        sparse_vector = (0, N_FEATURES, unique_indices, np.bincount(inverse, values))
        return label_model.posterior(np.array(votes(profile))), sparse_vector

    def featurize(batches: Batches):
        for batch in batches:
            yield list(
                zip(
                    *(
                        build_example(profile)
                        for profile in _profile_batch(batch)
                        if profile.n_words
                    )
                )
            )

    schema = StructType().add("good", "double").add("features", VectorUDT())
    # Smooth the labels so that even a single-class corpus has a finite optimum.
    p_good = 0.001 + 0.998 * F.col("good")
    weighted_labels = F.posexplode(F.array(1 - p_good, p_good)).alias("label", "weight")
    return materialize(map_batches(texts, featurize, schema), "examples").select(
        "features", weighted_labels
    )


def train_quality_model(
    documents: DataFrame, max_training_rows: int = 20_000
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on a sample.

    The sample is hash-based, deduplicated and capped at ``max_training_rows`` rows. If it contains
    no words, the classifier scores every non-blank text as 0.5.
    """
    texts = with_document_key(documents).withColumn(
        "lot", F.xxhash64(*DOCUMENT_KEY) / 2.0**64 + 0.5
    )
    patterns, counts = _count_vote_patterns(texts.select("text"))
    label_model = fit_label_model(patterns, counts)
    sample = texts.filter(F.col("lot") * int(counts.sum()) <= max_training_rows)
    sample = materialize(sample.select("lot", "text").distinct(), "quality-sample")
    hash_cutoff = (
        sample.orderBy("lot").limit(max_training_rows).agg(F.max("lot")).first()[0]
    )
    examples = _build_soft_label_examples(
        sample.filter(F.col("lot") <= hash_cutoff), label_model
    )
    if examples.isEmpty():
        return QualityModel(label_model, np.zeros(N_FEATURES), 0.0)
    # The L1 penalty drops rare words, which would otherwise overfit the sample.
    estimator = LogisticRegression(
        weightCol="weight", regParam=3e-3, elasticNetParam=0.9, maxIter=40
    )
    classifier = estimator.fit(examples)
    return QualityModel(
        label_model, classifier.coefficients.toArray(), classifier.intercept
    )


def _score(documents: DataFrame, model: QualityModel | None) -> Column:
    """Build the score column. Scoring sends only ``text`` to Python and needs no shuffle."""
    model = model or train_quality_model(documents)
    prepare_workers(documents.sparkSession)

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.score(TextProfile(text)) for text in texts.to_pylist()], pa.float64()
        )

    return F.arrow_udf(score_texts, "double")(coalesce_text())


def compute_quality_scores(
    documents: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id, score, kept`` for every row, training on the input if ``model`` is None.

    Null, empty and blank texts score zero, and ``min_score`` is inclusive. Scores depend only on
    the text, so duplicate and null ids pass through. Other columns are ignored, and empty input
    produces empty output.
    """
    scored = documents.select("doc_id", _score(documents, model).alias("score"))
    return scored.withColumn("kept", F.col("score") >= min_score)


def drop_low_quality(
    documents: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`compute_quality_scores` keeps, with all columns unchanged."""
    return documents.filter(_score(documents, model) >= min_score)

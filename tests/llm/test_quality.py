from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from isotherm.llm import queries
from isotherm.llm.documents import read_corpus_table
from isotherm.llm.quality import (
    drop_low_quality,
    fit_label_model,
    compute_quality_scores,
    train_quality_model,
)
from tests.llm.corpus import collect_multiset, edge_case_rows, generate_prose, table
from tests.support import get_physical_plan


def assert_agrees_with_labels(scores_df, labels_df):
    retention_rate = F.avg(F.col("kept").cast("int"))
    rates = dict(
        scores_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(retention_rate)
        .collect()
    )
    assert rates[1] > 0.99 and rates[0] < 0.1


def test_em_recovers_known_accuracies():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.92, 0.97, 0.95, 0.93])
    accuracy_on_bad = np.array([0.3, 0.85, 0.6, 0.8, 0.7])
    is_good = rng.random((60_000, 1)) < 0.6
    is_correct = rng.random((60_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((60_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.share_good, 0.6, atol=0.02)
    np.testing.assert_allclose(model.accuracy_on_good, accuracy_on_good, atol=0.02)
    np.testing.assert_allclose(model.accuracy_on_bad, accuracy_on_bad, atol=0.02)


def test_report_agrees_with_held_out_labels(spark, small_dir):
    labels_df = read_corpus_table(spark, small_dir, "labels")
    report_df = queries.document_quality(spark, small_dir)
    assert get_physical_plan(report_df).count("scores(") == 1
    assert_agrees_with_labels(report_df, labels_df)


def test_model_trained_on_sample_generalizes_to_held_out_documents(spark, medium_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_dir, n) for n in ("documents", "labels")
    )
    model = train_quality_model(docs_df.join(labels_df, "doc_id", "left_anti"), 450)
    assert_agrees_with_labels(compute_quality_scores(docs_df, model), labels_df)


def test_retains_all_documents_in_clean_corpus(spark):
    docs_df = table(spark, [(i, generate_prose(i, 1 + i * i // 9)) for i in range(60)])
    assert collect_multiset(compute_quality_scores(docs_df), "kept") == {(True,): 60}


def test_handles_edge_case_rows(spark):
    # The low-quality documents are synthetic.
    low_quality_rows = [
        (40 + i, generate_prose(i, 80).replace(" ", "### ")) for i in range(5)
    ] + [(9, "spam " * 90)]
    docs_df = table(spark, edge_case_rows() + low_quality_rows)
    filtered_df = drop_low_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    retained_rows = collect_multiset(filtered_df, "doc_id", "text")
    clean_rows = Counter(
        row for row in edge_case_rows() if row[0] in (6, 7, 9, None) and row[1]
    )
    assert (
        clean_rows
        <= retained_rows
        <= Counter(row for row in edge_case_rows() if (row[1] or "").strip())
    )


def test_handles_empty_input_and_blank_text(spark):
    assert compute_quality_scores(table(spark, [])).collect() == []
    blank_scores_df = compute_quality_scores(table(spark, [(1, None), (2, " ")]))
    assert collect_multiset(blank_scores_df, "score", "kept") == {(0.0, False): 2}

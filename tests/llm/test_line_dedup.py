import random
from collections import Counter, defaultdict

import pytest

from isotherm.llm import queries, queries_sql
from isotherm.llm.line_dedup import build_keep_bitmaps, remove_shared_lines
from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    run_corpus_sql,
    edge_case_rows,
    order_of,
    table,
)
from tests.support import assert_same_rows


def brute_force(rows, min_documents, keep_first=False):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    occurrences = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line_number, line in enumerate(lines):
            occurrences[normalize(line)].add((order_of(doc_id), line_number))
    shared_lines = {
        k: min(p) for k, p in occurrences.items() if k and len(dict(p)) >= min_documents
    }
    result = Counter()
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for line_number, line in enumerate(lines)
            if normalize(line) not in shared_lines
            or (
                keep_first
                and shared_lines[normalize(line)] == (order_of(doc_id), line_number)
            )
        ]
        result[
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        ] += 1
    return result


def test_report_matches_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, queries_sql.SHARED_LINE_REMOVAL)
    assert_same_rows(queries.shared_line_removal(spark, medium_dir), expected)


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("batches", ["spark", "tiny_batches"])
def test_deduplicates_across_partition_and_batch_boundaries(
    spark, request, batches, keep_first, no_broadcast
):
    request.getfixturevalue(batches)
    rng = random.Random(1)
    lines = ["hot", " HOT\r", "", "  ", "É", "é", *(f"line {i}" for i in range(60))]
    weights = [20, 20, 3, 3, *[1] * 62]
    rows = [
        (i, "\n".join(rng.choices(lines, weights, k=rng.randrange(12))))
        for i in range(70)
    ]
    result = remove_shared_lines(table(spark, rows), 4, keep_first)
    assert collect_multiset(result) == brute_force(rows, 4, keep_first)


def test_threshold_counts_distinct_documents_not_occurrences(spark, tiny_batches):
    rows = [(i, "nine\n" * 5 + "ten\nten\nown") for i in range(9)] + [(9, "TEN")]
    assert sorted(
        build_keep_bitmaps(table(spark, rows)).select("doc", "keep_runs").collect()
    ) == [
        *((i, [5, 2]) for i in range(9)),
        (9, [0, 1]),
    ]


@pytest.mark.parametrize("min_documents", [2, 3])
def test_handles_edge_cases(spark, min_documents):
    rows = edge_case_rows() + [(30, "one\nx\n" * 20_000)]
    result = remove_shared_lines(table(spark, rows), min_documents)
    assert collect_multiset(result) == brute_force(rows, min_documents)


def test_empty_input(spark):
    assert remove_shared_lines(table(spark, [])).collect() == []

import random
from collections import Counter

import pytest

from isotherm.llm import queries, queries_sql, substring_dedup
from isotherm.llm.substring_dedup import (
    DeBruijnConfig,
    remove_repeated_spans,
    find_repeated_spans,
)
from tests.llm.corpus import (
    collect_multiset,
    run_corpus_sql,
    edge_case_rows,
    order_of,
    table,
    split_words,
)
from tests.support import assert_same_rows


def brute_force(rows, window_size):
    tokenized_docs = sorted(
        ((i, split_words(text)) for i, text in rows), key=lambda row: order_of(row[0])
    )
    first_doc_by_ngram, result = {}, Counter()
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    " ".join(words[start : start + window_size]), doc_id
                )
                != doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        remaining_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), remaining_text] += 1
    return result


def generate_small_vocab_rows(n_rows, vocabulary):
    """Generate rows from a small vocabulary so the de Bruijn graph has many branches, merges and cycles."""
    rng = random.Random(2)
    rows = [
        (i, " ".join(rng.choices(vocabulary, k=rng.randrange(40))))
        for i in range(n_rows)
    ]
    return rows + [
        (90, "a " * 30),
        (91, "a " * 9),
        (92, "a b " * 20),
        (93, rows[1][1] + " a b"),
    ]


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_report_matches_reference_sql(spark, small_dir):
    expected = run_corpus_sql(small_dir, queries_sql.REPEATED_SPAN_REMOVAL)
    assert_same_rows(queries.repeated_span_removal(spark, small_dir), expected)


def test_handles_branches_cycles_and_block_boundaries(spark, no_broadcast):
    rows = generate_small_vocab_rows(60, "abc")
    result_df = remove_repeated_spans(
        table(spark, rows), DeBruijnConfig(window=7, block_windows=8)
    )
    assert collect_multiset(result_df) == brute_force(rows, 7)


def test_edge_hash_collisions_cause_no_false_positives_or_negatives(spark):
    rows = [(i, numbered_words(i // 2 * 20, i // 2 * 20 + 8)) for i in range(80)]
    result_df = remove_repeated_spans(
        table(spark, rows), DeBruijnConfig(window=4, hash_bits=12)
    )
    assert collect_multiset(result_df) == brute_force(rows, 4)


def test_raises_when_hash_collisions_exhaust_all_seeds(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_MAX_SEEDS", 1)
    with pytest.raises(RuntimeError, match="collided"):
        find_repeated_spans(
            table(spark, generate_small_vocab_rows(9, "ab")),
            DeBruijnConfig(window=4, hash_bits=2),
        )


def test_repeated_passage_yields_single_span_with_source_location(spark):
    rows = [
        (1, numbered_words(0, 300)),
        (2, f"x y {numbered_words(100, 250)} z"),
        (3, numbered_words(120, 170)),
    ]
    rows += [(4, numbered_words(0, 49))]
    spans_df = find_repeated_spans(table(spark, rows))
    assert collect_multiset(
        spans_df, "doc", "start", "source_doc", "source_start", "n_words"
    ) == Counter([(2, 2, 1, 100, 150), (3, 0, 1, 120, 50)])


def test_handles_edge_case_rows(spark):
    assert collect_multiset(
        remove_repeated_spans(table(spark, edge_case_rows()))
    ) == brute_force(edge_case_rows(), 50)


def test_handles_empty_input(spark):
    assert remove_repeated_spans(table(spark, [])).collect() == []

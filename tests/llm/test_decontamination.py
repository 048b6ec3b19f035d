import random
import re
from collections import Counter
from itertools import combinations

import pytest

from isotherm.llm import decontamination, queries
from isotherm.llm.decontamination import (
    detect_contamination,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.corpus import (
    collect_multiset,
    edge_case_rows,
    generate_prose,
    read_stored_rows,
    table,
)


def items(spark, rows):
    return table(spark, rows, "item_id long, text string")


def word_ngrams(text):
    words = re.findall(r"\w+", text.lower())
    return [tuple(words[start : start + 13]) for start in range(len(words) - 12)]


def test_report_flags_exactly_the_documents_with_benchmark_ngrams(spark, medium_dir):
    benchmark = read_stored_rows(medium_dir, "benchmark", ["text"])
    benchmark_ngrams = {ngram for (text,) in benchmark for ngram in word_ngrams(text)}
    expected = [
        (i, not benchmark_ngrams.isdisjoint(word_ngrams(text)))
        for i, text in read_stored_rows(medium_dir)
    ]
    report = queries.benchmark_contamination(spark, medium_dir)
    assert collect_multiset(report, "doc_id", "contaminated") == Counter(expected)
    assert any(flagged for _, flagged in expected)


def test_matches_with_two_substitutions_but_not_three(spark):
    item = [f"w{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if i in positions else w for i, w in enumerate(item))
        for positions in substitutions
    ]
    result = detect_contamination(
        table(spark, enumerate(texts)), items(spark, [(1, " ".join(item))])
    )
    expected = Counter(
        (i, len(positions) == 2) for i, positions in enumerate(substitutions)
    )
    assert collect_multiset(result, "doc_id", "contaminated") == expected


def find_closest_items(documents, benchmark, max_substitutions=2):
    """Find the best benchmark match for each document window by brute-force comparison."""
    expected = Counter()
    for doc_id, text in documents:
        words = text.split()
        for start in range(len(words)):
            doc_window = words[start : start + 13]
            matches = []
            for item_id, item in benchmark:
                item_words = item.split()
                if (
                    7 <= len(item_words) < 13
                    and doc_window[: len(item_words)] == item_words
                ):
                    matches.append((-len(item_words), 0, item_id))
                for item_window in word_ngrams(item) if len(doc_window) == 13 else ():
                    if (
                        distance := sum(map(str.__ne__, doc_window, item_window))
                    ) <= max_substitutions:
                        matches.append((-13, distance, item_id))
            if matches:
                neg_length, distance, item_id = min(matches)
                expected[doc_id, item_id, start, -neg_length, distance] = 1
    return expected


@pytest.mark.parametrize(
    "filter_words, max_partners, max_substitutions",
    [(1, 16, 2), (1 << 22, 1, 2), (1 << 22, 0, 1)],
)
def test_overlaps_match_brute_force_with_saturated_filter_or_hot_seeds(
    spark, monkeypatch, no_broadcast, filter_words, max_partners, max_substitutions
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", filter_words)
    rng = random.Random(5)
    texts = [(i, " ".join(rng.choices("ab", k=rng.randint(5, 30)))) for i in range(90)]
    benchmark, documents = texts[:25], texts[25:]
    expected = find_closest_items(documents, benchmark, max_substitutions)
    tables = table(spark, documents), items(spark, benchmark)
    result = find_overlaps(*tables, max_substitutions, max_partners)
    assert collect_multiset(result.drop("text_hash")) == expected
    assert len(expected) > 20 and len({n_words for *_, n_words, _ in expected}) > 1


def test_shared_instruction_does_not_cause_join_explosion(spark, monkeypatch):
    instruction = " ".join(f"w{i}" for i in range(14))
    pair_counts = []
    original_closest = decontamination._closest

    def spy_closest(pairs, *args):
        pair_counts.append(pairs.count())
        return original_closest(pairs, *args)

    monkeypatch.setattr(decontamination, "_closest", spy_closest)
    benchmark = [(i, f"{instruction} a{i} b{i} c{i} d{i}") for i in range(300)]
    documents = [(i, f"{instruction} x{i} y{i} z{i}") for i in range(299)] + benchmark[
        -1:
    ]
    result = detect_contamination(table(spark, documents), items(spark, benchmark))
    assert collect_multiset(result) == Counter(
        [*((i, True, 1, 16) for i in range(299)), (299, True, 2, 18)]
    )
    assert pair_counts[0] < 30 * len(documents)


def test_short_items_require_full_match_and_minimum_length(spark):
    benchmark = items(
        spark, [(1, "a b c d e f g h"), (2, "yes it is"), (3, None), (4, "")]
    )
    rows = [
        (1, "So: A, b;\nC d-e ｆ “g” h!"),
        (2, "a b c d e f g x"),
        (3, "b c d e f g h"),
    ]
    rows += [(4, "yes it is"), (5, "a b c d"), (6, "e f g h")]
    result = detect_contamination(table(spark, rows), benchmark).filter("contaminated")
    assert collect_multiset(result) == Counter([(1, True, 1, 8)])


def test_handles_edge_cases(spark):
    documents = table(spark, edge_case_rows())
    suffix = " ".join(generate_prose("long", 30_000).split()[-20:])
    benchmark = items(
        spark, [(None, generate_prose("shared", 18)), (7, suffix), (7, suffix)]
    )
    result = detect_contamination(documents, benchmark)
    contaminated_rows = [(6, 1, 20), (7, 1, 20), (None, 1, 18), *[(9, 1, 18)] * 3]
    assert collect_multiset(
        result.filter("contaminated"), "doc_id", "n_items", "overlap_words"
    ) == Counter(contaminated_rows)
    assert result.count() == len(edge_case_rows())
    decontaminated = drop_contaminated(documents, benchmark)
    assert decontaminated.columns == documents.columns
    assert collect_multiset(decontaminated, "doc_id") == collect_multiset(
        documents, "doc_id"
    ) - Counter(row[:1] for row in contaminated_rows)


def test_empty_documents_or_benchmark(spark):
    assert (
        detect_contamination(
            table(spark, []), items(spark, [(1, generate_prose(1, 20))])
        ).collect()
        == []
    )
    result = detect_contamination(
        table(spark, [(1, generate_prose(1, 20))]), items(spark, [])
    )
    assert result.collect() == [(1, False, 0, 0)]

import re
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from isotherm.llm import queries, queries_sql
from isotherm.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    collect_multiset,
    run_corpus_sql,
    edge_case_rows,
    order_of,
    generate_prose,
    table,
)
from tests.support import assert_same_rows, get_physical_plan


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: order_of(row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def test_report_matches_sql_and_uses_no_python_udfs(spark, medium_dir):
    report = queries.exact_duplicate_groups(spark, medium_dir)
    assert_same_rows(
        report, run_corpus_sql(medium_dir, queries_sql.EXACT_DUPLICATE_GROUPS)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report))


def test_handles_edge_cases_and_skewed_group(spark, no_broadcast):
    rows = edge_case_rows() + [
        (100 + i, "hot" + " " * (i % 5 + 1) + "text") for i in range(300)
    ]
    rows += [(20, " one"), (21, "one "), (22, "One")]
    assert collect_multiset(
        find_exact_duplicates(table(spark, rows)).drop("text_hash")
    ) == brute_force(rows)


def test_hash_collisions_and_reordered_chunks_do_not_cause_false_duplicates(spark):
    rows = [(i, " ".join(f"{i % 50:06b}")) for i in range(80)]
    result = find_exact_duplicates(table(spark, rows), chunk_words=2, hash_bits=1)
    assert collect_multiset(result.drop("text_hash")) == brute_force(rows)


def test_chunk_boundaries_are_content_defined(spark):
    text = generate_prose(1, 2000)
    documents = table(spark, [(1, text), (2, f"Three more words {text}")])
    (original,), (shifted,) = documents.select(
        content_defined_chunks(F.col("text"), 32)
    ).collect()
    assert "".join(original) == text and len(original) > 20
    assert original[1:] == shifted[1 - len(original) :]


def test_drop_duplicates_keeps_one_complete_row_per_group(spark):
    documents = table(spark, edge_case_rows())
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_multiset(deduplicated) <= collect_multiset(documents)
    assert collect_multiset(deduplicated, "doc_id") == Counter(
        row[:1] for row in brute_force(edge_case_rows()) if row[3]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []

import pytest
from pyspark.sql import functions as F

from isotherm.llm.line_dedup import remove_shared_lines
from isotherm.llm.pii import redact_personal_data
from isotherm.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpus import collect_multiset, edge_case_rows, table


@pytest.mark.parametrize(
    "rewrite, own",
    [
        (remove_shared_lines, ["doc_id", "n_lines", "n_dropped", "text"]),
        (remove_repeated_spans, ["doc_id", "n_words", "n_removed", "text"]),
        (redact_personal_data, ["doc_id", "spans", "text"]),
    ],
)
def test_preserves_passthrough_columns_without_overriding_output_columns(
    spark, rewrite, own
):
    rows = [
        (*row, index)
        for index, row in enumerate(edge_case_rows())
        if row[0] not in (6, 7)
    ]
    documents = table(spark, rows, "doc_id long, text string, carried int")
    documents = documents.withColumn("tags", F.array("carried"))
    result = rewrite(documents, carry=documents.columns)
    assert result.columns == own + [
        name for name in documents.columns if name not in own
    ]
    compared_columns = [
        "doc_id",
        "carried",
        F.col("tags")[0],
        "doc",
        "text_hash",
        "`a.b`",
    ]
    assert collect_multiset(result, *compared_columns) == collect_multiset(
        documents, *compared_columns
    )

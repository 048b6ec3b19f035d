import corpus_pipeline
from isotherm.llm.documents import SCHEMAS
from isotherm.session import materialize, create_small_df
from tests.llm.corpus import collect_multiset, edge_case_rows, generate_prose, table


def write_data_dir(spark, path, documents, benchmark):
    rows = [(doc_id, text, None, None, None) for doc_id, text in documents]
    for name, table_rows in (("documents", rows), ("benchmark", benchmark)):
        create_small_df(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_each_stage_drops_its_target_row_with_edge_cases_present(spark, tmp_path):
    # The low-quality, duplicate and benchmark-contaminated documents are synthetic.
    original = generate_prose("original", 3000)
    question = generate_prose("question", 30)
    bad_rows = [
        (201, generate_prose("junk", 200).upper().replace(" ", "!! ")),
        (202, original.replace(" ", "\t", 3)),
        (203, f"{original} End."),
        (204, f"{generate_prose('leak', 90)} {question}"),
    ]
    clean_rows = [
        (100, original),
        *((101 + i, generate_prose(i, 150)) for i in range(20)),
    ]
    data_dir = write_data_dir(spark, tmp_path, [], [(1, question)])
    docs_df = table(spark, clean_rows + bad_rows + edge_case_rows())
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), (expected_dropped_id, _) in zip(filters, bad_rows, strict=True):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes and collect_multiset(
            docs_df
        ) <= collect_multiset(input_df)
        dropped_ids = {
            doc_id
            for (doc_id,) in collect_multiset(input_df, "doc_id")
            - collect_multiset(docs_df, "doc_id")
        }
        assert dropped_ids & set(range(100, 300)) == {expected_dropped_id}, name
    assert collect_multiset(
        pack(spark, docs_df, data_dir).filter("start = 0"), "doc_id"
    ) == collect_multiset(docs_df, "doc_id")


def test_packed_output_excludes_low_quality_and_duplicate_documents(spark, small_dir):
    packed_df = corpus_pipeline.run(spark, small_dir).filter("start = 0")
    docs_df = packed_df.join(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id"
    )
    assert (
        max(collect_multiset(docs_df, "text").values()) == 1 and docs_df.count() > 140
    )
    labelled_df = packed_df.join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    )
    assert set(collect_multiset(labelled_df, "quality")) == {(1,)}


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )

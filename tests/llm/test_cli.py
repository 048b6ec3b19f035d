import pytest

from isotherm.llm import cli
from isotherm.llm.quality import QualityModel
from isotherm.llm.queries import SHARD_TOKENIZER
from isotherm.llm.tokens import resolve_tokenizer_path
from isotherm.session import create_small_df
from tests.llm.corpus import collect_multiset, generate_prose

# The email address is synthetic.
TEXT = generate_prose(1, 20)
OTHER = "Write to someone@example.com today."
SCHEMA = "doc_id long, item_id long, conv_id long, turn long, role string, text string"


@pytest.mark.parametrize(
    "command, measure, expected",
    [
        ("quality", "count(*)", 3),
        ("exact-dedup", "sum(doc_id)", 4),
        ("near-dedup --max-distance 1", "sum(doc_id)", 4),
        ("line-dedup --min-documents 2", "sum(n_dropped)", 2),
        ("substring-dedup --window 5", "sum(n_removed)", 20),
        ("decontaminate --benchmark {input}", "sum(doc_id)", 3),
        ("redact", "max_by(text, doc_id)", "Write to [EMAIL] today."),
        ("format-chat", "max(size(turns))", 3),
        ("pack --tokenizer {tokenizer} --window 500", "sum(length(ids))", 2000),
        ("shards --tokenizer {tokenizer}", "sum(size(doc_ids))", 3),
    ],
)
def test_command_writes_output_and_refuses_to_overwrite(
    spark, tmp_path, command, measure, expected
):
    input_path = f"{tmp_path}/in"
    output_path = f"{tmp_path}/out"
    rows = [(n, n, 1, n, "user", text) for n, text in enumerate((TEXT, TEXT, OTHER), 1)]
    create_small_df(spark, rows, SCHEMA).write.parquet(input_path)
    command = command.format(
        input=input_path, tokenizer=resolve_tokenizer_path(SHARD_TOKENIZER)
    )
    arguments = [*command.split(), "--input", input_path, "--output", output_path]
    cli.main(arguments, spark)
    result = spark.read.parquet(
        f"{output_path}/shards" if arguments[0] == "shards" else output_path
    )
    assert result.selectExpr(measure).first()[0] == expected
    with pytest.raises(FileExistsError):
        cli.main(arguments, spark)


def run(spark, command, df, output_path):
    df.write.parquet(f"{output_path}-input")
    cli.main(
        [
            *command.split(),
            "--input",
            f"{output_path}-input",
            "--output",
            str(output_path),
        ],
        spark,
    )
    return str(output_path)


def test_saved_quality_model_filters_new_documents(spark, tmp_path):
    def create_documents(ids):
        # Every fourth document is synthetic low-quality text.
        rows = [
            (i, generate_prose(i, 80).replace(" ", " " if i % 4 else "### "))
            for i in ids
        ]
        return create_small_df(spark, rows, "doc_id long, text string")

    model_path = run(
        spark, "train-quality", create_documents(range(40)), tmp_path / "model.json"
    )
    output_path = run(
        spark,
        f"quality --model {model_path}",
        create_documents([100, 101, 104, 108]),
        tmp_path / "out",
    )
    assert collect_multiset(spark.read.parquet(output_path), "doc_id") == {(101,): 1}
    QualityModel.load(spark, model_path).save(spark, f"{tmp_path}/again.json")
    assert (tmp_path / "again.json").read_text() == (
        tmp_path / "model.json"
    ).read_text()


def test_saved_redaction_model_follows_training_annotations(spark, tmp_path):
    # These synthetic annotations contradict the default model by labeling order numbers as PII.
    rows = [(f"order {4155550000 + i}", [("account", 6, 16)]) for i in range(40)]
    rows += [(f"call {4155550000 + i}", []) for i in range(40)]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    model_path = run(
        spark,
        "train-redaction",
        create_small_df(spark, rows, schema),
        tmp_path / "model.json",
    )
    text = "order 4155559999; call 4155558888"
    documents = create_small_df(spark, [(1, 1, 1, 1, "user", text)], SCHEMA)
    output_path = run(
        spark, f"redact --model {model_path} --carry role", documents, tmp_path / "out"
    )
    actual = collect_multiset(spark.read.parquet(output_path), "text", "role")
    assert actual == {("order [ACCOUNT]; call 4155558888", "user"): 1}

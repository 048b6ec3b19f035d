"""Apply one corpus operator to a Parquet table, and write its output to a new path."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from isotherm.llm.chat import format_conversations
from isotherm.llm.decontamination import drop_contaminated
from isotherm.llm.exact_dedup import drop_exact_duplicates
from isotherm.llm.line_dedup import remove_shared_lines
from isotherm.llm.packing import assemble_sequences, pack_documents
from isotherm.llm.pii import redact_personal_data
from isotherm.llm.pii_model import SpanModel, train_span_model
from isotherm.llm.quality import QualityModel, drop_low_quality, train_quality_model
from isotherm.llm.simhash import drop_near_duplicates
from isotherm.llm.substring_dedup import DeBruijnConfig, remove_repeated_spans
from isotherm.llm.token_shards import write_token_shards
from isotherm.session import build_session
from isotherm.sources.files import HadoopFileSystem


def _decontaminate(documents: DataFrame, benchmark: str) -> DataFrame:
    return drop_contaminated(documents, documents.sparkSession.read.parquet(benchmark))


def _remove_spans(documents: DataFrame, window: int, carry: Sequence[str]) -> DataFrame:
    return remove_repeated_spans(documents, DeBruijnConfig(window), carry)


def _filter_quality(
    documents: DataFrame, model: str | None, min_score: float
) -> DataFrame:
    quality_model = QualityModel.load(documents.sparkSession, model) if model else None
    return drop_low_quality(documents, quality_model, min_score)


def _redact(documents: DataFrame, model: str | None, carry: Sequence[str]) -> DataFrame:
    span_model = SpanModel.load(documents.sparkSession, model) if model else None
    return redact_personal_data(documents, span_model, carry)


def _pack(
    documents: DataFrame, tokenizer: str, window: int, end_id: int, pad_id: int
) -> DataFrame:
    return assemble_sequences(
        pack_documents(documents, tokenizer, window, end_id), window, pad_id
    )


def _write_shards(
    documents: DataFrame, output: str, tokenizer: str, end_id: int
) -> None:
    write_token_shards(documents, tokenizer, output, end_id)


def _make_transform_command(operator: Callable[..., DataFrame]) -> Callable[..., None]:
    return lambda df, output, **options: operator(df, **options).write.parquet(output)


def _make_train_command(
    train: Callable[..., QualityModel | SpanModel],
) -> Callable[..., None]:
    return lambda df, output, **options: train(df, **options).save(
        df.sparkSession, output
    )


_PATH_OPTION = {"required": True, "metavar": "PATH"}
_MODEL_OPTION = {
    "metavar": "PATH",
    "help": "a saved model; without it, one is trained first",
}
_CARRY_OPTION = {
    "nargs": "+",
    "default": (),
    "metavar": "COLUMN",
    "help": "columns to pass on unchanged",
}

# Command name -> (handler, help text, options). Each option is a numeric default or argparse kwargs.
_COMMANDS = {
    "train-quality": (
        _make_train_command(train_quality_model),
        "save a quality model learned from unlabelled documents",
        {"max_training_rows": 20_000},
    ),
    "quality": (
        _make_transform_command(_filter_quality),
        "drop junk",
        {"model": _MODEL_OPTION, "min_score": 0.5},
    ),
    "exact-dedup": (
        _make_transform_command(drop_exact_duplicates),
        "drop exact copies",
        {},
    ),
    "near-dedup": (
        _make_transform_command(drop_near_duplicates),
        "drop near copies",
        {"shingle_words": 3, "max_distance": 3},
    ),
    "line-dedup": (
        _make_transform_command(remove_shared_lines),
        "cut shared lines",
        {"min_documents": 10, "carry": _CARRY_OPTION},
    ),
    "substring-dedup": (
        _make_transform_command(_remove_spans),
        "cut repeated passages",
        {"window": 50, "carry": _CARRY_OPTION},
    ),
    "decontaminate": (
        _make_transform_command(_decontaminate),
        "drop benchmark leaks",
        {"benchmark": _PATH_OPTION},
    ),
    "train-redaction": (
        _make_train_command(train_span_model),
        "save a personal-data model learned from annotated text",
        {"max_examples": 100_000, "min_probability": 0.5},
    ),
    "redact": (
        _make_transform_command(_redact),
        "replace personal data with tags",
        {"model": _MODEL_OPTION, "carry": _CARRY_OPTION},
    ),
    "format-chat": (
        _make_transform_command(format_conversations),
        "render turns with a loss mask",
        {},
    ),
    "pack": (
        _make_transform_command(_pack),
        "write padded training sequences",
        {"tokenizer": _PATH_OPTION, "window": 2048, "end_id": 1, "pad_id": 0},
    ),
    "shards": (
        _write_shards,
        "write compressed token ids",
        {"tokenizer": _PATH_OPTION, "end_id": 0},
    ),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m isotherm.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, summary, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option, spec in {
            "input": _PATH_OPTION,
            "output": _PATH_OPTION,
            **options,
        }.items():
            if not isinstance(spec, dict):
                spec = {"type": type(spec), "default": spec, "help": f"({spec})"}
            subparser.add_argument(f"--{option.replace('_', '-')}", **spec)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    options = vars(build_parser().parse_args(argv))
    spark = spark or build_session()
    HadoopFileSystem(spark).require_absent(options["output"])
    options.pop("run")(spark.read.parquet(options.pop("input")), **options)

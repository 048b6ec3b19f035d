"""Predefined reports over the text tables in a data directory.

Each report applies one operator to a whole table. Texts and token ids are reported as digests, so
that two runs can be compared without storing their full output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    packing,
    pii,
    quality,
    simhash,
    substring_dedup,
    token_shards,
)
from isotherm.llm.documents import read_corpus_table
from isotherm.llm.pii_candidates import STRICT_GENERATORS
from isotherm.llm.tokens import resolve_tokenizer_path
from isotherm.session import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
SHARD_TOKENIZER = "byte_bpe_50k.json"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _replace_text_with_digest(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two changed words."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.detect_contamination(
        _read_documents(spark, data_dir), benchmark
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk after packing into 2,048-token sequences."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    return packing.pack_documents(
        _read_documents(spark, data_dir), tokenizer_path
    ).drop("ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of those marked ``certain``."""
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii.redact_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(generator.kind).alias(f"n_{generator.kind}")
            for generator in STRICT_GENERATORS
        ),
        F.sha2(pii.format_spans(certain_spans), 256).alias("base_sha256"),
        pii.format_spans(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being good prose, learned by weak supervision."""
    return quality.compute_quality_scores(_read_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text and report which one each group keeps."""
    return exact_dedup.find_exact_duplicates(_read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing lines that occur in ten or more documents."""
    return _replace_text_with_digest(
        line_dedup.remove_shared_lines(_read_documents(spark, data_dir))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and component id, linking pairs within Hamming distance 3."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id")


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and report checksums."""
    path = new_scratch_path(spark, "token-shards")
    tokenizer_path = resolve_tokenizer_path(SHARD_TOKENIZER)
    token_shards.write_token_shards(
        _read_documents(spark, data_dir), tokenizer_path, path
    )
    tokenized = token_shards.read_token_shards(spark, path)
    return tokenized.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word spans that occur in an earlier document."""
    return _replace_text_with_digest(
        substring_dedup.remove_repeated_spans(_read_documents(spark, data_dir))
    )

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. The first four
only filter rows and leave all columns unchanged, regardless of column names or null values. Every
stage processes the full text of each document and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.llm.decontamination import drop_contaminated
from isotherm.llm.documents import read_corpus_table
from isotherm.llm.exact_dedup import drop_exact_duplicates
from isotherm.llm.packing import pack_documents
from isotherm.llm.quality import drop_low_quality
from isotherm.llm.queries import PACKING_TOKENIZER
from isotherm.llm.simhash import drop_near_duplicates
from isotherm.llm.tokens import resolve_tokenizer_path
from isotherm.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those rejected by a quality classifier trained on ``docs``."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ID per cluster.

    Clusters are connected components of texts whose SimHashes differ by at most three bits.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a passage with the benchmark in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. A null text yields only the EOS token."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

"""Grammar-compressed storage for a tokenized corpus, supporting full scans and random access.

The output directory contains two Parquet tables. ``shards`` has one row per group of consecutive
whole documents, with its Re-Pair grammar (:mod:`isotherm.llm.grammar`). Token offsets start at zero
in each partition; ``parts``, which is written last, stores each partition's offset in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.arrays import lengths_to_offsets
from isotherm.llm.documents import DOCUMENT_KEY, with_document_key
from isotherm.llm.grammar import Grammar, compress
from isotherm.llm.runtime import Batches, map_batches
from isotherm.llm.tokens import ENCODER_BATCH_BYTES, broadcast_tokenizer, worker_encoder
from isotherm.session import get_shuffle_partitions, create_small_df
from isotherm.sources.files import HadoopFileSystem

_GRAMMAR_COLUMNS = [
    "symbol_bytes",
    "terminals",
    "rules",
    "lengths",
    "sequence",
    "marks",
]
_SHARDS_SCHEMA = (
    "part int, first_token long, end_token long, doc_ids array<long>, doc_tokens array<long>, "
    "symbol_bytes int, terminals binary, rules binary, lengths binary, sequence binary, "
    "marks binary"
)
_PARTS_SCHEMA = "part int, part_start long, part_end long"
_MAX_PARTS = 1_000_000
# Readers load a whole row group at once, and Parquet defaults assume rows far smaller than a shard.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def _tokenize_into_shards(
    batches: Batches, tokenizer_json: str, end_id: int, shard_tokens: int
):
    """Yield lists of ``(part, doc_id, ids)``, flushing once a list reaches ``shard_tokens``."""
    shard_docs, n_tokens = [], 0
    for batch in batches:
        ids, offsets = worker_encoder(tokenizer_json).encode(batch["text"], end_id)
        key_columns = (batch[name].to_pylist() for name in ("part", "doc_id"))
        for document in zip(*key_columns, np.split(ids, offsets[1:-1])):
            shard_docs.append(document)
            n_tokens += len(document[-1])
            if n_tokens >= shard_tokens:
                yield shard_docs
                shard_docs, n_tokens = [], 0
    if shard_docs:
        yield shard_docs


def write_token_shards(
    documents: DataFrame,
    tokenizer_path: str,
    path: str,
    end_id: int = 0,
    shard_tokens: int = 1 << 20,
) -> None:
    """Write each document's token ids and ``end_id`` to a new directory, sorted by document id.

    Null or empty text is encoded as just ``end_id``. Documents are never split, so a shard can
    exceed ``shard_tokens``. Rows with duplicate ids are all written in a deterministic order, and
    null ids sort last. Other columns are ignored. Empty input produces a readable, empty dataset.
    """
    spark = documents.sparkSession
    HadoopFileSystem(spark).require_absent(path)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)

    def encode_shards(batches: Batches):
        offset = 0
        for shard_docs in _tokenize_into_shards(
            batches, tokenizer_broadcast.value, end_id, shard_tokens
        ):
            partition_ids, doc_ids, token_arrays = zip(*shard_docs)
            ids = np.concatenate(token_arrays)
            header = [
                partition_ids[0],
                offset,
                offset + len(ids),
                doc_ids,
                [*map(len, token_arrays)],
            ]
            yield [[value] for value in (*header, *compress(ids).to_fields())]
            offset += len(ids)

    # Use the input partition id as the last range key so that a hot key can span partitions.
    keyed_docs = with_document_key(documents).withColumn("part", F.spark_partition_id())
    partitioned_docs = keyed_docs.repartitionByRange(
        min(get_shuffle_partitions(spark), _MAX_PARTS), *DOCUMENT_KEY, "part"
    )
    sorted_docs = partitioned_docs.sortWithinPartitions(*DOCUMENT_KEY).withColumn(
        "part", F.spark_partition_id()
    )
    shards = map_batches(
        sorted_docs, encode_shards, _SHARDS_SCHEMA, ENCODER_BATCH_BYTES
    )
    shards.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(f"{path}/shards")
    sizes = sorted(
        _read_shards(spark, path).groupBy("part").agg(F.max("end_token")).collect()
    )
    offsets = lengths_to_offsets(np.array([size for _, size in sizes])).tolist()
    parts = zip((part for part, _ in sizes), offsets, offsets[1:])
    create_small_df(spark, parts, _PARTS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")


def _deserialize_shards(batches: Batches) -> Iterator[tuple[dict, int, Grammar]]:
    """Yield each shard's row, starting token offset in the corpus, and grammar."""
    for batch in batches:
        for shard in batch.to_pylist():
            grammar = Grammar.from_fields(*(shard[name] for name in _GRAMMAR_COLUMNS))
            yield shard, shard["part_start"] + shard["first_token"], grammar


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document; ``ids`` are little-endian 32-bit ints."""

    def decode_documents(batches: Batches):
        for shard, shard_offset, grammar in _deserialize_shards(batches):
            offsets = lengths_to_offsets(np.array(shard["doc_tokens"]))
            token_arrays = np.split(grammar.decode(0, offsets[-1]), offsets[1:-1])
            ids = [tokens.tobytes() for tokens in token_arrays]
            yield [
                shard["doc_ids"],
                shard_offset + offsets[:-1],
                shard["doc_tokens"],
                ids,
            ]

    shards = _read_shards(spark, path).join(
        F.broadcast(_read_parts(spark, path)), "part"
    )
    return map_batches(
        shards, decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)`` as one ``start, ids`` row per overlapping shard.

    Files from other partitions are skipped, and only the symbols covering the range are expanded.
    """

    def decode_range(batches: Batches):
        for shard, shard_offset, grammar in _deserialize_shards(batches):
            low = max(start, shard_offset)
            high = min(stop, shard["part_start"] + shard["end_token"])
            yield [
                [low],
                [grammar.decode(low - shard_offset, high - shard_offset).tobytes()],
            ]

    parts = _read_parts(spark, path).filter(
        (F.col("part_start") < stop) & (F.col("part_end") > start)
    )
    min_part, max_part = parts.agg(F.min("part"), F.max("part")).first()
    shards = _read_shards(spark, path).filter(F.col("part").between(min_part, max_part))
    shard_start, shard_end = (
        F.col("part_start") + F.col(name) for name in ("first_token", "end_token")
    )
    overlaps = F.greatest(shard_start, F.lit(start)) < F.least(shard_end, F.lit(stop))
    overlapping_shards = shards.join(F.broadcast(parts), "part").filter(overlaps)
    return map_batches(overlapping_shards, decode_range, "start long, ids binary")

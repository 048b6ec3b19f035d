"""Exact deduplication by content-defined chunking, using only built-in Spark functions.

Chunk boundaries depend on the content, so identical passages produce identical chunks. Each
distinct chunk is shuffled once to check for hash collisions. After that, a document is
represented only by its recipe: the ordered list of its chunk ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.documents import coalesce_id, with_document_key, select_kept_documents
from isotherm.llm.expressions import let
from isotherm.llm.runtime import join_lookup
from isotherm.operators.joins import skew_safe_join
from isotherm.session import materialize

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# Duplicate rows are counted per input partition (origin) to keep each count bounded.
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "text_sha256", "origin"]


def content_defined_chunks(text: Column, chunk_words: int) -> Column:
    """Split single-line text after each word pair whose hash is divisible by ``chunk_words``."""

    def mark_boundaries(words: Column) -> Column:
        def mark_if_boundary(word: Column, index: Column) -> Column:
            is_boundary = F.xxhash64(F.get(words, index - 1), word) % chunk_words == 0
            return F.when(is_boundary, F.concat(word, F.lit("\n"))).otherwise(word)

        return F.transform(words, mark_if_boundary)

    return F.split(F.array_join(let(F.split(text, " "), mark_boundaries), " "), "\n")


def _resolve_hash_collisions(chunks_df: DataFrame) -> DataFrame:
    """Return ``chunk_hash, rival, chunk``, where ``rival`` numbers distinct chunks sharing a hash."""
    grouped_df = chunks_df.groupBy("chunk_hash").agg(
        F.collect_set("chunk").alias("texts")
    )
    indexed_chunks = F.posexplode(F.sort_array("texts")).alias("rival", "chunk")
    return grouped_df.filter(F.size("texts") > 1).select("chunk_hash", indexed_chunks)


def build_chunk_recipes(
    documents: DataFrame, chunk_words: int = 256, hash_bits: int = 64
) -> DataFrame:
    """Return ``doc_id, text_hash, text_sha256, origin, recipe, n_rows`` per set of identical rows.

    ``n_rows`` is the number of rows in the set. Two recipes are equal if and only if their texts
    are equal after collapsing each run of ASCII whitespace to one space. This holds for any
    ``hash_bits``, because hash collisions are resolved.
    """
    normalized_df = with_document_key(documents).withColumn(
        "text", F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    indexed_chunks = F.posexplode(
        content_defined_chunks(F.col("text"), chunk_words)
    ).alias("position", "chunk")
    chunks_df = (
        normalized_df.withColumns(
            {"text_sha256": F.sha2("text", 256), "origin": F.spark_partition_id()}
        )
        .select(*_DOCUMENT_COLUMNS, indexed_chunks)
        .withColumn(
            "chunk_hash", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - hash_bits)
        )
    )
    resolved_df = join_lookup(
        chunks_df, _resolve_hash_collisions(chunks_df), ["chunk_hash", "chunk"], "left"
    )
    recipe_entry = F.struct(
        "position", F.concat_ws(".", F.hex("chunk_hash"), "rival").alias("chunk_id")
    )
    return (
        resolved_df.select(*_DOCUMENT_COLUMNS, recipe_entry.alias("step"))
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.array_join(F.sort_array(F.collect_set("step"))["chunk_id"], " ").alias(
                "recipe"
            ),
            F.count_if(F.col("step.position") == 0).alias("n_rows"),
        )
    )


def find_exact_duplicates(
    documents: DataFrame, chunk_words: int = 256, hash_bits: int = 64
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, text_hash`` for every row.

    Texts are duplicates if they match after collapsing runs of ASCII whitespace; null and empty
    texts form one group. Exactly one row per group is kept, with the smallest ``doc_id``, even if
    that id or the entire row is duplicated. A row with a null id is kept only if all ids in its
    group are null, in which case ``keep_id`` is null. Other columns are ignored, and empty input
    produces empty output.
    """
    recipes_df = materialize(
        build_chunk_recipes(documents, chunk_words, hash_bits), "recipes"
    )
    sort_key = F.struct(coalesce_id().alias("doc"), "text_hash", "origin", "doc_id")
    groups_df = recipes_df.groupBy("recipe").agg(
        F.min(sort_key).alias("first"), F.sum("n_rows").alias("group_size")
    )
    duplicate_groups_df = materialize(
        groups_df.filter(F.col("group_size") > 1), "groups"
    )
    joined_df = skew_safe_join(recipes_df, duplicate_groups_df, ["recipe"], "left")
    canonical_key = F.coalesce("first", sort_key)
    return joined_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).select(
        "doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        ((sort_key == canonical_key) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, preserving all columns."""
    return select_kept_documents(documents, find_exact_duplicates(documents))

"""Corpus table schemas, the document key, and helpers for filtering by that key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.runtime import join_lookup
from isotherm.session import materialize
from isotherm.sources.warehouse import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

#: Non-null composite key that distinguishes rows with the same id but different text.
DOCUMENT_KEY = ["doc", "text_hash"]
NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def coalesce_id(name: str = "doc_id") -> Column:
    """Return a null-safe id for joins and ordering, mapping null to the maximum long value."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NULL_ID_SENTINEL))


def coalesce_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _key_columns() -> list[Column]:
    return [coalesce_id().alias("doc"), F.xxhash64(coalesce_text()).alias("text_hash")]


def with_document_key(
    documents: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``doc_id``, the :data:`DOCUMENT_KEY` columns and a non-null ``text``.

    Any ``passthrough_columns`` are appended in a ``carried`` struct to avoid name collisions.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in passthrough_columns]
    extra_columns = (
        [F.struct(*quoted_names).alias("carried")] if passthrough_columns else []
    )
    return documents.select(
        doc_id, *_key_columns(), coalesce_text().alias("text"), *extra_columns
    )


def select_with_passthrough(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus non-conflicting passthrough columns from :func:`with_document_key`."""
    selected_df = df.select(*columns)
    if "carried" not in df.columns:
        return selected_df
    selected_names = {name.lower() for name in selected_df.columns}
    passthrough_names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in selected_names
    ]
    return df.select(
        *columns, *(F.col("carried")[name].alias(name) for name in passthrough_names)
    )


def _join_on_document_key(
    documents: DataFrame, keys_df: DataFrame, how: str
) -> DataFrame:
    # Nest the input columns in a struct so that their names cannot collide with the join key.
    keyed_df = documents.select(*_key_columns(), F.struct("*").alias("row"))
    return join_lookup(
        keyed_df,
        keys_df.select(coalesce_id().alias("doc"), "text_hash"),
        DOCUMENT_KEY,
        how,
    )


def exclude_documents(documents: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id, text_hash`` is in ``rejected_df``, preserving all columns."""
    return _join_on_document_key(documents, rejected_df, "left_anti").select("row.*")


def select_kept_documents(documents: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents flagged ``kept``, deduplicated by id and text, preserving all columns.

    ``decisions_df`` must have ``doc_id, text_hash, kept`` for every input row.
    """
    counts_df = decisions_df.groupBy("doc_id", "text_hash").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    rejected_or_duplicate_df = materialize(
        counts_df.filter(~F.col("kept") | (F.col("n_rows") > 1)), "exceptions"
    )
    duplicates_df = _join_on_document_key(
        documents, rejected_or_duplicate_df.filter("kept"), "left_semi"
    )
    deduplicated_df = duplicates_df.groupBy(*DOCUMENT_KEY).agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return exclude_documents(documents, rejected_or_duplicate_df).union(
        deduplicated_df.select("row.*")
    )

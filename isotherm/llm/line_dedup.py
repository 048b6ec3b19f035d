"""Line-level deduplication across documents, by sorting line hashes instead of text.

The hashes are range-partitioned and sorted by document and position, so even the most frequent
line is spread over many tasks. A single pass over the sorted rows marks first occurrences and
flags lines to drop. The flags are joined back to the documents as run-length encoded keep bitmaps.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from isotherm.llm.arrays import run_start_mask, concat_ranges
from isotherm.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    select_with_passthrough,
)
from isotherm.llm.expressions import let
from isotherm.llm.runtime import Batches, join_lookup, map_batches, get_utf8_texts
from isotherm.operators.joins import skew_safe_join
from isotherm.session import materialize, get_shuffle_partitions

_HASH_COLUMNS = ["high", "low"]
_LINE_KEY = [*DOCUMENT_KEY, "line"]
_OCCURRENCE_SCHEMA = "high long, low long, doc long, text_hash long, line int"


def _hash_lines(batches: Batches):
    """Yield the 128-bit hash, document key and line index of every non-blank line."""
    for batch in batches:
        texts = get_utf8_texts(batch)
        n_lines = np.array([text.count(b"\n") + 1 for text in texts])
        normalized_lines = [
            line.strip() for text in texts for line in text.lower().split(b"\n")
        ]
        non_blank = np.fromiter(map(bool, normalized_lines), bool)
        hash_halves = np.frombuffer(
            b"".join(map(xxh3_128_digest, filter(None, normalized_lines))), "<i8"
        )
        row_indices = np.repeat(np.arange(len(batch)), n_lines)[non_blank]
        line_indices = concat_ranges(np.zeros_like(n_lines), n_lines)[non_blank]
        yield [
            hash_halves[::2],
            hash_halves[1::2],
            *batch.select(DOCUMENT_KEY).take(row_indices).columns,
            line_indices,
        ]


def _flag_sorted_duplicates(batches: Batches, min_documents: int, keep_first: bool):
    """Yield occurrences to drop, plus ``undecided`` ones whose hash run may span batches."""
    previous_key = None
    for batch in batches:
        high, low, doc = (batch[name].to_numpy() for name in (*_HASH_COLUMNS, "doc"))
        first_overall = run_start_mask(high, low)
        first_in_doc = run_start_mask(high, low, doc)
        first_in_doc[0] = (high[0], low[0], doc[0]) != previous_key
        previous_key = (high[-1], low[-1], doc[-1])
        run_ids = np.cumsum(first_overall) - 1
        drop_mask = np.bincount(run_ids, first_in_doc)[run_ids] >= min_documents
        if keep_first:
            drop_mask &= ~first_overall
        boundary_mask = (run_ids == 0) | (run_ids == run_ids[-1])
        output_indices = np.flatnonzero(drop_mask | boundary_mask)
        yield [
            *batch.take(output_indices).columns,
            first_in_doc[output_indices],
            boundary_mask[output_indices],
        ]


def _resolve_boundary_runs(
    boundary_rows: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return occurrences to drop from runs at batch or partition boundaries (at most two per batch)."""
    hash_stats = boundary_rows.groupBy(*_HASH_COLUMNS).agg(
        F.count_if("first_in_doc").alias("n_documents"),
        F.min(F.struct(*_LINE_KEY)).alias("first"),
    )
    frequent_hashes = materialize(
        hash_stats.filter(F.col("n_documents") >= min_documents), "frequent-lines"
    )
    duplicates = skew_safe_join(boundary_rows, frequent_hashes, _HASH_COLUMNS)
    return (
        duplicates.filter(F.struct(*_LINE_KEY) != F.col("first"))
        if keep_first
        else duplicates
    )


def _run_length_encode(drop_indices: Column) -> Column:
    next_indices = F.transform(drop_indices, lambda index: index + 1)
    boundaries = F.concat(
        F.array_except(drop_indices, next_indices),
        F.array_except(next_indices, drop_indices),
    )
    return let(
        F.sort_array(boundaries),
        lambda run_ends: F.transform(
            run_ends, lambda end, i: end - F.coalesce(F.get(run_ends, i - 1), F.lit(0))
        ),
    )


def build_keep_bitmaps(
    documents: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return the document key and ``keep_runs`` for each document with lines to drop.

    ``keep_runs`` is a run-length encoded bitmap over the document's lines: alternating counts of
    kept and dropped lines, starting with kept. Lines after the last run are kept.
    """
    texts = with_document_key(documents).select(*DOCUMENT_KEY, "text")
    occurrences = materialize(
        map_batches(texts, _hash_lines, _OCCURRENCE_SCHEMA), "line-hashes"
    )
    # A document's occurrences of a line share a partition, so partial document counts sum exactly.
    partitioned = occurrences.repartitionByRange(
        get_shuffle_partitions(documents.sparkSession), *_HASH_COLUMNS, "doc"
    )
    flagged = map_batches(
        partitioned.sortWithinPartitions(*_HASH_COLUMNS, *_LINE_KEY),
        partial(
            _flag_sorted_duplicates, min_documents=min_documents, keep_first=keep_first
        ),
        f"{_OCCURRENCE_SCHEMA}, first_in_doc boolean, undecided boolean",
    )
    flagged = materialize(flagged, "judged-lines")
    boundary_duplicates = _resolve_boundary_runs(
        flagged.filter("undecided"), min_documents, keep_first
    )
    duplicates = (
        flagged.filter(~F.col("undecided"))
        .select(*_LINE_KEY)
        .union(boundary_duplicates.select(*_LINE_KEY))
    )
    per_document = duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("line").alias("lines")
    )
    return per_document.select(
        *DOCUMENT_KEY, _run_length_encode(F.col("lines")).alias("keep_runs")
    )


def _apply_keep_bitmap(lines: Column, keep_runs: Column) -> Column:
    bitmap = F.flatten(
        F.transform(keep_runs, lambda n, i: F.array_repeat(i % 2 == 0, n))
    )
    return let(
        bitmap,
        lambda bits: F.filter(
            lines, lambda _, i: F.coalesce(F.get(bits, i), F.lit(True))
        ),
    )


def remove_shared_lines(
    documents: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove boilerplate lines and return ``doc_id, n_lines, n_dropped, text`` for every row.

    Line comparison ignores ASCII case and surrounding ASCII whitespace. A line that occurs in at
    least ``min_documents`` distinct document IDs is removed from all of them; ``keep_first``
    preserves its first occurrence in the corpus. Blank lines are always kept, and null or empty
    text counts as one blank line.

    Rows with the same ID, including null, count as one document but each produce an output row.
    Other columns are dropped, except those in ``carry`` whose names do not conflict. Empty input
    returns an empty DataFrame.
    """
    bitmaps = build_keep_bitmaps(documents, min_documents, keep_first)
    cleaned = (
        join_lookup(with_document_key(documents, carry), bitmaps, DOCUMENT_KEY, "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("kept", _apply_keep_bitmap(F.col("lines"), F.col("keep_runs")))
    )
    return select_with_passthrough(
        cleaned,
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.concat_ws("\n", "kept").alias("text"),
    )

"""Cross-document substring deduplication using a compacted De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1.

1. Identical windows have the same minimizer, so only windows whose minimizer appears in multiple
   documents can be duplicates. All other windows are pruned before being expanded into rows.
2. Edges that appear in multiple documents are joined to their successors. Each non-branching path
   is compacted into a unitig, which every occurrence traverses in full.
3. Unitigs are joined back on their first edge, and those that are also adjacent in the source
   document are merged into spans.
4. Each span is verified against the words at its source position.

Positions are zero-based word offsets. Documents are processed in blocks of windows, so row and
group sizes after the first step do not grow with document length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.llm.arrays import (
    run_start_mask,
    flatten_lists,
    concat_ranges,
    hash_windows,
    hash_words,
)
from isotherm.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    select_with_passthrough,
)
from isotherm.llm.runtime import Batches, join_lookup, map_batches, get_utf8_texts
from isotherm.operators.joins import spread
from isotherm.session import materialize, releasing_shuffles

_MAX_SEEDS = 16
_PLACE = [*DOCUMENT_KEY, "start"]
_SOURCE = ["source_doc", "source_hash", "source_start"]
_BLOCK = [*DOCUMENT_KEY, "block"]


@dataclass(frozen=True)
class DeBruijnConfig:
    """Window size in words, plus two tuning parameters that do not affect what is removed."""

    window: int = 50
    block_windows: int = 2048
    hash_bits: int = 64

    def block(self, position_col: str) -> Column:
        """Return the block index of the window starting at ``position_col``."""
        return F.floor(F.col(position_col) / self.block_windows).cast("int")


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _explode_arrays(batch, row_arrays: list[tuple[np.ndarray, ...]]) -> list:
    """Flatten per-row arrays into columns, preceded by each source row's document key."""
    row_indices = np.repeat(
        np.arange(len(batch)), [len(arrays[0]) for arrays in row_arrays]
    )
    return [
        *batch.select(DOCUMENT_KEY).take(row_indices).columns,
        *map(np.concatenate, zip(*row_arrays)),
    ]


def _find_minimizer_runs(batches: Batches, graph: DeBruijnConfig):
    """Yield runs of consecutive windows with the same minimizer (smallest n-gram hash)."""
    ngram_size = (graph.window * 2 + 4) // 5

    def find_runs(text: bytes) -> tuple[np.ndarray, ...]:
        hashes = hash_windows(hash_words(text.split()), "1" * ngram_size)
        minimizers = _sliding_minimum(hashes, graph.window - ngram_size + 1).view(
            np.int64
        )
        is_start = run_start_mask(minimizers)
        is_start[:: graph.block_windows] = True
        starts = np.flatnonzero(is_start)
        return starts, np.diff(starts, append=len(minimizers)), minimizers[starts]

    for batch in batches:
        yield _explode_arrays(
            batch, [find_runs(text) for text in get_utf8_texts(batch)]
        )


def _extract_passages(batches: Batches, graph: DeBruijnConfig):
    """Yield each block's text from first to last candidate window, with a candidate bitmap."""
    for batch in batches:
        passages = []
        columns = (batch[name].to_pylist() for name in (*DOCUMENT_KEY, "runs"))
        for text, doc, text_hash, runs in zip(get_utf8_texts(batch), *columns):
            words = text.split()
            windows = concat_ranges(*np.array(sorted(runs)).T)
            split_indices = np.flatnonzero(
                run_start_mask(windows // graph.block_windows)
            )[1:]
            for starts in np.split(windows, split_indices):
                offset = starts[0]
                block = starts[0] // graph.block_windows
                passage = b" ".join(words[offset : starts[-1] + graph.window])
                bitmap = np.packbits(np.bincount(starts - offset) > 0).tobytes()
                passages.append((doc, text_hash, block, offset, bitmap, passage))
        yield list(zip(*passages))


def _find_candidate_passages(texts: DataFrame, graph: DeBruijnConfig) -> DataFrame:
    schema = "doc long, text_hash long, start int, n_windows int, minimizer long"
    runs = materialize(
        map_batches(texts, partial(_find_minimizer_runs, graph=graph), schema), "runs"
    )
    minimizers = runs.groupBy("minimizer").agg(
        (F.min("doc") < F.max("doc")).alias("shared")
    )
    candidates = (
        join_lookup(
            runs,
            minimizers.filter("shared").select("minimizer"),
            ["minimizer"],
            "left_semi",
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.array("start", "n_windows")).alias("runs"))
    )
    passages = map_batches(
        join_lookup(texts, candidates, DOCUMENT_KEY),
        partial(_extract_passages, graph=graph),
        "doc long, text_hash long, block int, first int, chosen binary, text binary",
    )
    return spread(passages.distinct(), *_BLOCK)


def _build_edges(passages: DataFrame, graph: DeBruijnConfig, seed: int) -> DataFrame:
    """Return each candidate window's position, ``edge`` hash and ``next`` edge (0 if none)."""

    def hash_edges(text: bytes, offset: int, bitmap: bytes) -> tuple[np.ndarray, ...]:
        hashes = hash_windows(hash_words(text.split()), "1" * graph.window, seed)
        hashes = np.maximum(hashes >> np.uint64(64 - graph.hash_bits), 1).view(np.int64)
        is_candidate = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(hashes))
        indices = np.flatnonzero(is_candidate)
        return (
            offset + indices,
            hashes[indices],
            np.append(hashes * is_candidate, 0)[indices + 1],
        )

    def process_batches(batches: Batches):
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("first", "chosen"))
            yield _explode_arrays(
                batch, [*map(hash_edges, get_utf8_texts(batch), *columns)]
            )

    return map_batches(
        passages,
        process_batches,
        "doc long, text_hash long, start int, edge long, next long",
    )


def _find_repeated_edges(edges: DataFrame) -> DataFrame:
    """Return edges shared across documents, with their first position and ``next`` if constant."""
    return (
        edges.groupBy("edge")
        .agg(
            F.min(F.struct(*_PLACE)).alias("source"),
            F.max("doc").alias("last_doc"),
            F.count("*").alias("n_places"),
            F.when(
                F.min("next") == F.max("next"), F.nullif(F.min("next"), F.lit(0))
            ).alias("next"),
        )
        .filter(F.col("source.doc") < F.col("last_doc"))
        .select("edge", "next", "n_places", "source.*")
        .toDF("edge", "next", "n_places", *_SOURCE)
    )


def _build_unitigs(repeated_edges: DataFrame, graph: DeBruijnConfig) -> DataFrame:
    """Return the first ``edge``, source and ``n_windows`` of each maximal non-branching path."""
    # There is no branch if an edge always has the same successor and both occur equally often.
    successors = repeated_edges.filter(F.col("next").isNotNull()).select(
        F.col("next").alias("edge"), "n_places", F.lit(True).alias("follows")
    )
    linked_edges = repeated_edges.join(successors, ["edge", "n_places"], "left")
    # A path's edges are contiguous in the source document, so no graph traversal is needed.
    source_block_key = ["source_doc", "source_hash", "block"]
    running_window = Window.partitionBy(*source_block_key).orderBy("source_start")
    is_head = F.col("follows").isNull()
    return (
        linked_edges.withColumn("block", graph.block("source_start"))
        .withColumn(
            "head", F.max(F.when(is_head, F.col("source_start"))).over(running_window)
        )
        .groupBy(*source_block_key, F.col("head").alias("source_start"))
        .agg(
            F.max(F.when(is_head, F.col("edge"))).alias("edge"),
            F.count("*").alias("n_windows"),
        )
        .drop("block")
    )


def _find_candidate_spans(
    edges: DataFrame, unitigs: DataFrame, graph: DeBruijnConfig
) -> DataFrame:
    """Return position, source and ``n_words`` for each unitig run seen in an earlier document."""
    matches = join_lookup(edges.drop("next"), unitigs, ["edge"]).filter(
        F.col("source_doc") < F.col("doc")
    )
    alignment_key = ["source_doc", "source_hash", "source_block", "shift"]
    running_window = Window.partitionBy(*_BLOCK, *alignment_key).orderBy("start")
    # Gaps and islands: the running count of skipped windows is constant within a contiguous run.
    n_skipped = (
        F.col("start") + F.col("n_windows") - F.sum("n_windows").over(running_window)
    )
    return (
        matches.withColumn("block", graph.block("start"))
        .withColumn("source_block", graph.block("source_start"))
        .withColumn("shift", F.col("start") - F.col("source_start"))
        .withColumn("skipped", n_skipped)
        .groupBy(*_BLOCK, *alignment_key, "skipped")
        .agg(
            F.min("start").alias("start"),
            F.min("source_start").alias("source_start"),
            (F.sum("n_windows") + graph.window - 1).cast("int").alias("n_words"),
        )
        .select(*_PLACE, *_SOURCE, "n_words")
    )


def _digest_words(batches: Batches):
    for batch in batches:
        bounds = batch["stretches"].flatten()
        n_spans = batch["stretches"].value_lengths()
        starts, lengths = flatten_lists(bounds)[0].reshape(-1, 2).T
        row_indices = np.repeat(np.arange(len(batch)), n_spans)
        local_starts = starts - batch["first"].to_numpy()[row_indices]
        words = [text.split() for text in get_utf8_texts(batch)]
        spans = zip(
            row_indices.tolist(),
            local_starts.tolist(),
            (local_starts + lengths).tolist(),
        )
        digests = [
            sha256(b" ".join(words[row][start:end])).digest()
            for row, start, end in spans
        ]
        yield [
            *batch.select(DOCUMENT_KEY).take(row_indices).columns,
            starts,
            lengths,
            digests,
        ]


def _verify_spans(
    spans: DataFrame, passages: DataFrame, graph: DeBruijnConfig
) -> DataFrame:
    """Add a ``verified`` flag by comparing the SHA-256 digests of each span and its source."""
    span_key = [*_PLACE, "n_words"]
    source_key = [*_SOURCE, "n_words"]
    passage_spans = (
        spans.select(*span_key)
        .union(spans.select(*source_key))
        .groupBy(*DOCUMENT_KEY, graph.block("start").alias("block"))
        .agg(F.collect_set(F.array("start", "n_words")).alias("stretches"))
        .join(passages, _BLOCK)
    )
    schema = "doc long, text_hash long, start int, n_words int, digest binary"
    digests = materialize(map_batches(passage_spans, _digest_words, schema), "digests")
    joined = spans.join(digests, span_key).join(
        digests.toDF(*source_key, "source_digest"), source_key
    )
    return joined.select(
        *spans.columns, F.expr("digest = source_digest").alias("verified")
    )


def find_repeated_spans(
    documents: DataFrame, graph: DeBruijnConfig = DeBruijnConfig()
) -> DataFrame:
    """Find spans that duplicate text from an earlier document.

    Returns ``doc, text_hash, start, source_doc, source_hash, source_start, n_words`` per span.
    Spans may overlap, and cover exactly the windows that also occur in a document with a lower id.
    A failed verification indicates an edge hash collision. The span's document and its source are
    then retried with a new seed, so collisions cannot cause missed duplicates.
    """
    verified_spans = []
    with releasing_shuffles(documents.sparkSession):
        texts = with_document_key(documents).drop("doc_id")
        passages = materialize(_find_candidate_passages(texts, graph), "passages")
        for seed in range(_MAX_SEEDS):
            edges = _build_edges(passages, graph, seed)
            unitigs = _build_unitigs(
                materialize(_find_repeated_edges(edges), "edges"), graph
            )
            spans = materialize(_find_candidate_spans(edges, unitigs, graph), "spans")
            spans = materialize(_verify_spans(spans, passages, graph), "verified-spans")
            verified_spans.append(spans.filter("verified").drop("verified"))
            failed_spans = spans.filter(~F.col("verified"))
            if failed_spans.isEmpty():
                return reduce(DataFrame.union, verified_spans)
            retry_docs = failed_spans.select(
                F.explode(F.array("doc", "source_doc")).alias("doc")
            )
            passages = join_lookup(
                passages, retry_docs.distinct(), ["doc"], "left_semi"
            )
    raise RuntimeError(
        f"edges of {graph.hash_bits} bits collided under {_MAX_SEEDS} seeds"
    )


def _remove_spans(batches: Batches):
    def remove_from_text(
        text: bytes, spans: list[list[int]] | None
    ) -> tuple[int, int, bytes]:
        words = text.split()
        retained_words = []
        cursor = 0
        for start, n_words in sorted(spans or ()):
            retained_words += words[cursor:start]
            cursor = max(cursor, start + n_words)
        retained_words += words[cursor:]
        return len(words), len(words) - len(retained_words), b" ".join(retained_words)

    for batch in batches:
        results = map(
            remove_from_text, get_utf8_texts(batch), batch["spans"].to_pylist()
        )
        yield [*zip(*results), *batch.drop_columns(["text", "spans"]).columns]


def remove_repeated_spans(
    documents: DataFrame,
    graph: DeBruijnConfig = DeBruijnConfig(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove duplicate spans and return ``doc_id, n_words, n_removed, text`` for every row.

    Text is split on ASCII whitespace, and the retained words are joined with single spaces. A word
    is removed if it is in a window that also occurs in an input document with a lower id.
    Duplicates within a document or between rows with the same id are therefore retained, and a row
    with a null id can lose words but is never a source. Null and empty texts have no words.

    Other columns are dropped, except those in ``carry`` whose names do not conflict. Empty input
    produces empty output.
    """
    spans = find_repeated_spans(documents, graph).groupBy(*DOCUMENT_KEY)
    spans_by_doc = spans.agg(F.collect_list(F.array("start", "n_words")).alias("spans"))
    joined = join_lookup(
        with_document_key(documents, carry), spans_by_doc, DOCUMENT_KEY, "left"
    ).drop(*DOCUMENT_KEY)
    result_schema = StructType.fromDDL("n_words long, n_removed long, text string")
    deduplicated = map_batches(
        joined,
        _remove_spans,
        StructType([*result_schema, *joined.drop("text", "spans").schema]),
    )
    return select_with_passthrough(deduplicated, "doc_id", *result_schema.names)

"""Detect benchmark contamination in training text using spaced seeds, allowing word substitutions.

A spaced seed hashes the words at the 1s of a mask and ignores those at its 0s (Ma, Tromp and Li,
2002). Documents are joined to benchmark items on their seeds, and the words around each hit are
compared. Three optimizations keep the join small without losing matches:

- A Bloom filter of benchmark seeds discards most non-matching text before it is expanded to rows.
- Windows are deduplicated across documents and across items, so each is searched only once.
- Hot seeds shared by many items, such as those in a common instruction, fall back to higher-weight
  seeds that need only one item each. This bounds the join fan-out per window.
"""

from __future__ import annotations

import re
import unicodedata
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import lengths_to_offsets, hash_windows, hash_words
from isotherm.llm.documents import (
    DOCUMENT_KEY,
    coalesce_id,
    with_document_key,
    coalesce_text,
    exclude_documents,
)
from isotherm.llm.expressions import nested_literal
from isotherm.llm.runtime import (
    Batches,
    join_lookup,
    join_materialized_lookup,
    map_batches,
)
from isotherm.operators.joins import skew_safe_join
from isotherm.session import materialize

WINDOW_WORDS = 13
MAX_SUBSTITUTIONS = 2
#: For any two substitutions in 13 words, one of these masks can be placed so its 1s avoid both.
MASKS = ("1111111", "111010111", "111010000111")

# Window positions hashed by each low-weight seed: every mask at every offset where it fits.
_LIGHT_SEEDS = [
    [shift + pos for pos, bit in enumerate(mask) if bit == "1"]
    for mask in MASKS
    for shift in range(WINDOW_WORDS - len(mask) + 1)
]
# High-weight seeds: the unchanged positions for every combination of substitutions, followed by
# all positions for each short item length.
_HEAVY_SEEDS = [
    positions
    for n_substitutions in range(MAX_SUBSTITUTIONS + 1)
    for positions in combinations(range(WINDOW_WORDS), WINDOW_WORDS - n_substitutions)
] + [
    [*range(n_words)]
    for n_words in range(len(MASKS[0]), WINDOW_WORDS - MAX_SUBSTITUTIONS)
]

_GAP = np.zeros(WINDOW_WORDS, np.uint64)
_WINDOWS = "start int, words array<long>"
_WINDOWS_PER_BATCH = 50_000
_WORD = re.compile(r"[^\W_]+")

_FILTER_MULTIPLIERS = hash_words(
    [b"first", b"second", b"third", b"fourth"]
) | np.uint64(1)
_MAX_FILTER_WORDS = 1 << 22


def _hash_and_pad_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes with a window of zero padding around each text, and the text offsets."""
    normalized = (
        unicodedata.normalize("NFKC", text).casefold()
        for text in batch["text"].to_pylist()
    )
    hashed_texts = [
        hash_words(map(str.encode, _WORD.findall(text))) for text in normalized
    ]
    words = np.concatenate(
        [_GAP, *(part for hashes in hashed_texts for part in (hashes, _GAP))]
    )
    return words, lengths_to_offsets(
        np.array([len(hashes) + len(_GAP) for hashes in hashed_texts])
    ) + len(_GAP)


def _valid_mask_positions(mask: str, words: np.ndarray) -> np.ndarray:
    """Return the offsets at which ``mask`` fits entirely within a single text."""
    return np.flatnonzero((words[: 1 - len(mask)] != 0) & (words[len(mask) - 1 :] != 0))


def _bloom_filter_bits(seeds: np.ndarray, multiplier: np.uint64, n_words: int):
    """Return each seed's 64-bit word index and bit mask in the Bloom filter."""
    hashes = seeds * multiplier
    word_indexes = (hashes >> np.uint64(32)).view(np.int64) & (n_words - 1)
    return word_indexes, np.uint64(1) << (hashes >> np.uint64(58))


def _build_seed_bloom_filter(items_df: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter of item seeds, capped at 32 MB. Overfilling only adds false positives."""
    n_words = min(1 << n_seeds.bit_length(), _MAX_FILTER_WORDS)

    def build_partition_filter(batches: Batches):
        bitset = np.zeros(n_words, np.uint64)
        for words, _ in map(_hash_and_pad_words, batches):
            for mask in MASKS:
                seeds = hash_windows(words, mask)[_valid_mask_positions(mask, words)]
                for multiplier in _FILTER_MULTIPLIERS:
                    np.bitwise_or.at(
                        bitset, *_bloom_filter_bits(seeds, multiplier, n_words)
                    )
        yield [np.flatnonzero(bitset), bitset[bitset != 0].view(np.int64)]

    bits_df = map_batches(
        items_df.select("text"), build_partition_filter, "word long, bits long"
    )
    merged_bits = bits_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitset = np.zeros(n_words, np.int64)
    bitset[merged_bits["word"].to_numpy()] = merged_bits["bits"].to_numpy()
    return bitset.view(np.uint64)


def _extract_candidate_windows(batches: Batches, wanted: Broadcast | None = None):
    """Yield the windows that contain a seed, along with each row's non-text columns.

    If the ``wanted`` Bloom filter is given, only seeds that pass it count. Windows that extend
    past the end of a text are zero-padded.
    """
    for batch in batches:
        words, text_starts = _hash_and_pad_words(batch)
        has_seed = np.zeros(len(words), bool)
        for mask in MASKS:
            seeds = hash_windows(words, mask)
            hits = _valid_mask_positions(mask, words)
            for multiplier in _FILTER_MULTIPLIERS if wanted else ():
                slots, bits = _bloom_filter_bits(
                    seeds[hits], multiplier, len(wanted.value)
                )
                hits = hits[wanted.value[slots] & bits != 0]
            for shift in range(WINDOW_WORDS - len(mask) + 1):
                has_seed[hits - shift] = True
        windows = sliding_window_view(words.view(np.int64), WINDOW_WORDS)
        candidates = np.flatnonzero(has_seed & (words != 0))
        for window_starts in np.array_split(
            candidates, len(candidates) // _WINDOWS_PER_BATCH + 1
        ):
            row_indexes = np.searchsorted(text_starts, window_starts, "right") - 1
            offsets = np.arange(len(window_starts) + 1) * WINDOW_WORDS
            yield [
                *batch.drop_columns("text").take(row_indexes).columns,
                window_starts - text_starts[row_indexes],
                pa.ListArray.from_arrays(offsets, windows[window_starts].ravel()),
            ]


def _assign_stable_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique id column and materialize it so that ids stay stable after executor loss."""
    return materialize(
        rows.withColumn(name, F.monotonically_increasing_id()), f"{name}s"
    )


def _build_targets(items_df: DataFrame) -> DataFrame:
    """Return ``target, words, n_words, item_id`` for each distinct window or short item."""
    windows_df = map_batches(
        items_df, _extract_candidate_windows, f"item_id long, {_WINDOWS}"
    )
    distinct_df = (
        windows_df.withColumn("n_words", F.size(F.array_remove("words", 0)))
        .filter((F.col("n_words") == WINDOW_WORDS) | (F.col("start") == 0))
        .groupBy("words", "n_words")
        .agg(F.min("item_id").alias("item_id"))
    )
    return _assign_stable_ids(distinct_df, "target")


def _explode_seeds(windows_df: DataFrame, seeds: list, *columns: str) -> DataFrame:
    """Explode each window into one row per ``seed`` hash, keeping ``columns``."""

    def hash_seed(positions: Column, seed_index: Column) -> Column:
        return F.xxhash64(
            seed_index, F.transform(positions, lambda pos: F.col("words")[pos])
        )

    hashes = F.transform(nested_literal(seeds, "array<array<int>>"), hash_seed)
    return windows_df.select(*columns, F.explode(hashes).alias("seed"))


def _join_on_seeds(probes: DataFrame, index_df: DataFrame, seeds: list) -> DataFrame:
    """Join probes to a ``seed, target`` index and return the distinct ``probe, target`` pairs."""
    materialized_df = materialize(index_df.select("seed", "target"), "seed-index")
    joined_df = skew_safe_join(
        _explode_seeds(probes, seeds, "probe"), materialized_df, ["seed"]
    )
    return materialize(joined_df.select("probe", "target").distinct(), "hits")


def _find_candidate_pairs(
    probes: DataFrame, targets: DataFrame, max_targets_per_seed: int
) -> DataFrame:
    """Return a bounded number of ``probe, target`` pairs per probe, including its best match."""
    index_df = _explode_seeds(targets, _LIGHT_SEEDS, "target")
    hot_seeds_df = (
        index_df.groupBy("seed").count().filter(F.col("count") > max_targets_per_seed)
    )
    hot_seeds_df = materialize(hot_seeds_df.select("seed"), "crowded-seeds")
    # Keep one index row per hot seed, with a null target, to flag the probes that contain it.
    cold_index_df = join_materialized_lookup(
        index_df, hot_seeds_df, ["seed"], "left_anti"
    )
    hits_df = _join_on_seeds(
        probes,
        cold_index_df.unionByName(hot_seeds_df, allowMissingColumns=True),
        _LIGHT_SEEDS,
    )
    hot_probes_df = hits_df.filter(F.col("target").isNull())
    if hot_probes_df.isEmpty():
        return hits_df
    hot_targets_df = join_materialized_lookup(
        index_df, hot_seeds_df, ["seed"], "left_semi"
    )
    hot_targets_df = targets.join(hot_targets_df, "target", "left_semi")
    # Items sharing the seed that skips exactly the substituted words match equally well, so only
    # the one with the smallest id is needed.
    heavy_index_df = (
        _explode_seeds(hot_targets_df, _HEAVY_SEEDS, "target", "n_words", "item_id")
        .groupBy("seed", "n_words")
        .agg(F.min_by("target", coalesce_id("item_id")).alias("target"))
    )
    heavy_hits_df = _join_on_seeds(
        probes.join(hot_probes_df, "probe", "left_semi"), heavy_index_df, _HEAVY_SEEDS
    )
    return hits_df.dropna().union(heavy_hits_df)


def _closest(
    pairs: DataFrame, probes: DataFrame, targets: DataFrame, max_substitutions: int
) -> DataFrame:
    """Return ``words, item_id, n_words, n_substitutions`` for each probe's best match, if any."""
    mismatches = F.zip_with(
        "words",
        "item_words",
        lambda doc_word, item_word: (item_word != 0) & (doc_word != item_word),
    )
    both_full_length = (F.col("n_words") == WINDOW_WORDS) & ~F.array_contains(
        "words", 0
    )
    sort_key = F.struct(-F.col("n_words"), "n_substitutions", coalesce_id("item_id"))
    return (
        join_materialized_lookup(
            pairs, targets.withColumnRenamed("words", "item_words"), ["target"]
        )
        .join(probes, "probe")
        .withColumn("n_substitutions", F.size(F.array_remove(mismatches, False)))
        .filter(
            F.col("n_substitutions")
            <= F.when(both_full_length, max_substitutions).otherwise(0)
        )
        .groupBy("probe", "words")
        .agg(
            F.min_by(F.struct("item_id", "n_words", "n_substitutions"), sort_key).alias(
                "best"
            )
        )
        .select("words", "best.*")
    )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    max_substitutions: int = MAX_SUBSTITUTIONS,
    max_targets_per_seed: int = 16,
) -> DataFrame:
    """Return ``doc_id, text_hash, item_id, start, n_words, n_substitutions`` per matching window.

    Finds every 13-word document window that matches 13 words of a benchmark item
    (``item_id, text``) with at most ``max_substitutions`` substitutions. Case, punctuation and
    whitespace are ignored. Items of 7 to 12 words must match exactly and in full. Shorter, empty
    and null items are not evidence of contamination and never match. Windows from duplicate
    documents are reported once.

    Each window is attributed to its best-matching item: most words, then fewest substitutions,
    then smallest id. Seeds shared by more than ``max_targets_per_seed`` benchmark windows fall
    back to higher-weight seeds, which affects performance but never the result.
    """
    if not 0 <= max_substitutions <= MAX_SUBSTITUTIONS:
        raise ValueError(f"the masks allow 0 to {MAX_SUBSTITUTIONS} substitutions")
    items_df = benchmark.select(
        F.col("item_id").cast("long"), coalesce_text().alias("text")
    )
    targets = _build_targets(items_df)
    seed_filter = _build_seed_bloom_filter(items_df, len(MASKS) * targets.count())
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(seed_filter)
    candidates_df = map_batches(
        with_document_key(documents).drop("doc"),
        partial(_extract_candidate_windows, wanted=broadcast_filter),
        f"doc_id long, text_hash long, {_WINDOWS}",
    )
    candidates_df = materialize(candidates_df, "suspect-windows")
    probes = _assign_stable_ids(candidates_df.select("words").distinct(), "probe")
    pairs = _find_candidate_pairs(probes, targets, max_targets_per_seed)
    matches_df = materialize(
        _closest(pairs, probes, targets, max_substitutions), "leaked-windows"
    )
    return skew_safe_join(candidates_df, matches_df, ["words"]).select(
        "doc_id", "text_hash", "item_id", "start", "n_words", "n_substitutions"
    )


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    max_substitutions: int = MAX_SUBSTITUTIONS,
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, overlap_words`` per row, using :func:`find_overlaps`.

    ``n_items`` counts the items that are the best match for at least one of the document's
    windows. Null and empty texts are never contaminated, and an empty benchmark matches nothing.
    Rows with duplicate or null ids are each evaluated on their own text; items with a null id
    count as one item. Other columns are ignored, and empty input produces empty output.
    """
    word_position = F.explode(
        F.sequence("start", F.col("start") + F.col("n_words") - 1)
    ).alias("word")
    overlap_counts_df = (
        find_overlaps(documents, benchmark, max_substitutions)
        .select(
            coalesce_id().alias("doc"),
            "text_hash",
            coalesce_id("item_id").alias("item"),
            word_position,
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.count_distinct("item").alias("n_items"),
            F.count_distinct("word").alias("n_words"),
        )
    )
    return join_lookup(
        with_document_key(documents).drop("text"),
        overlap_counts_df,
        DOCUMENT_KEY,
        "left",
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("n_words", F.lit(0)).alias("overlap_words"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that :func:`detect_contamination` flags, preserving all columns."""
    contaminated_df = (
        find_overlaps(documents, benchmark).select("doc_id", "text_hash").distinct()
    )
    return exclude_documents(documents, contaminated_df)

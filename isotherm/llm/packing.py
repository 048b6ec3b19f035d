"""Pack documents into training sequences with little padding.

Documents longer than one sequence are split into pieces. The packing plan is computed from the
histogram of piece lengths (:mod:`isotherm.llm.packing_plan`). Each piece is then assigned to a
sequence by its length rank, so only the histogram is collected to the driver, and token IDs are
shuffled only if the caller reads them.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.arrays import concat_ranges
from isotherm.llm.documents import DOCUMENT_KEY, with_document_key
from isotherm.llm.packing_plan import Plan, plan_sequences, find_high_padding_lengths
from isotherm.llm.runtime import Batches, map_batches
from isotherm.llm.tokens import ENCODER_BATCH_BYTES, broadcast_tokenizer, worker_encoder
from isotherm.operators.ordering import with_rank_position
from isotherm.session import materialize, create_small_df

_PIECE_SCHEMA = (
    "doc_id long, doc long, text_hash long, start long, length long, doc_tokens long"
)
_SLOT_SCHEMA = (
    "bins long, n_pieces long, first_sequence long, per_sequence long, first_rank long"
)


def _tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, window: int, eos_id: int
) -> DataFrame:
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Batches):
        for batch in batches:
            token_ids, doc_offsets = worker_encoder(tokenizer_broadcast.value).encode(
                batch["text"], eos_id
            )
            doc_tokens = np.diff(doc_offsets)
            n_pieces = -(-doc_tokens // window)
            row_indices = np.repeat(np.arange(len(batch)), n_pieces)
            starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * window
            pieces = np.split(token_ids, (doc_offsets[row_indices] + starts)[1:])
            yield [
                *batch.drop_columns("text").take(row_indices).columns,
                starts,
                [len(piece) for piece in pieces],
                doc_tokens[row_indices],
                [piece.tobytes() for piece in pieces],
            ]

    return map_batches(
        with_document_key(documents),
        tokenize_batches,
        f"{_PIECE_SCHEMA}, ids binary",
        ENCODER_BATCH_BYTES,
    )


def _resplit_pieces(pieces: DataFrame) -> DataFrame:
    """Split each piece in two at a hash-derived offset to spread out the length distribution."""
    length, piece_id = F.col("length"), F.col("piece")
    split_at = F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), length)
    halves = [
        (F.lit(0).cast("long"), split_at, piece_id),
        (split_at, length - split_at, F.bitwise_not(piece_id)),
    ]
    field_names = ("skipped", "length", "piece")
    half_structs = F.array(
        *(F.struct(*(x.alias(n) for x, n in zip(half, field_names))) for half in halves)
    )
    offset = F.col("half.skipped")
    length = F.col("half.length")
    updated_columns = {
        "start": F.col("start") + offset,
        "length": length,
        "ids": F.substring(
            "ids", (4 * offset + 1).cast("int"), (4 * length).cast("int")
        ),
        "piece": F.col("half.piece"),
    }
    exploded = pieces.withColumn("half", F.explode(half_structs)).filter(length > 0)
    return exploded.withColumns(updated_columns).drop("half")


def _build_packing_plan(pieces: DataFrame, n_bins: int, depth: int) -> Plan:
    histogram = np.zeros(n_bins + 1, np.int64)
    for bins, count in pieces.groupBy("bins").count().collect():
        histogram[bins] = count
    return plan_sequences(histogram, depth)


def _slots(plan: Plan) -> list[tuple[int, ...]]:
    """Convert the plan to slots that map rank ranges of same-length pieces to sequence ID ranges."""
    first_sequences = accumulate((repeats for _, repeats in plan), initial=0)
    runs = sorted(
        (bins, count * repeats, first_sequence, count)
        for (pattern, repeats), first_sequence in zip(plan, first_sequences)
        for bins, count in Counter(pattern).items()
    )
    first_ranks = accumulate((n_pieces for _, n_pieces, *_ in runs), initial=1)
    return [(*run, first_rank) for run, first_rank in zip(runs, first_ranks)]


def _assign_to_sequences(pieces: DataFrame, plan: Plan) -> DataFrame:
    """Assign each piece to a sequence and return ``piece, sequence_id, offset``."""
    # Safe to broadcast: the plan has only a few slots per bin, regardless of the number of pieces.
    slots = create_small_df(pieces.sparkSession, _slots(plan), _SLOT_SCHEMA)
    binned = pieces.select("piece", "length", "bins", *DOCUMENT_KEY, "start")
    ranked = with_rank_position(
        binned, [F.col(name) for name in ("bins", *DOCUMENT_KEY, "start")]
    )
    index_in_slot = F.col("position") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.floor(
        index_in_slot / F.col("per_sequence")
    )
    window_spec = Window.partitionBy("sequence_id").orderBy(F.desc("position"))
    offset = F.sum("length").over(window_spec) - F.col("length")
    return (
        ranked.join(F.broadcast(slots), "bins")
        .filter((index_in_slot >= 0) & (index_in_slot < F.col("n_pieces")))
        .withColumn("sequence_id", sequence_id)
        .select("piece", "sequence_id", offset.alias("offset"))
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    eos_id: int = 1,
    max_bins: int = 256,
    depth: int = 3,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize documents, split them into pieces and pack the pieces into sequences.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids`` per piece.
    Each input row is encoded as its token IDs followed by ``eos_id``; ``ids`` holds one piece of
    them as little-endian 32-bit integers. Sequences are numbered from 0, hold at most ``window``
    tokens and have no gaps.

    For planning, lengths are rounded up to a multiple of ``window / max_bins``, and the solver
    considers patterns of up to ``depth`` pieces. Some lengths may have no complementary lengths to
    pack with, for example when many rows are duplicates. If they push the padding fraction above
    ``max_padding``, their pieces are split once more.

    Null or empty text is encoded as ``eos_id`` alone, and very long text fills whole sequences.
    Every row is packed, including duplicates and rows with a null ID; pieces of equal length are
    assigned in ID order. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    n_bins = min(window, max_bins)
    derived_columns = {
        "ids_crc32": F.crc32("ids"),
        "bins": F.ceil(F.col("length") * n_bins / window),
    }
    pieces = _tokenize_and_split(documents, tokenizer_path, window, eos_id).withColumns(
        derived_columns
    )
    pieces = materialize(
        pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces"
    )
    plan = _build_packing_plan(pieces, n_bins, depth)
    if high_padding_lengths := find_high_padding_lengths(plan, n_bins, max_padding):
        needs_split = F.col("bins").isin(high_padding_lengths)
        halves = materialize(
            _resplit_pieces(pieces.filter(needs_split)).withColumns(derived_columns),
            "halves",
        )
        pieces = pieces.filter(~needs_split).unionByName(halves)
        plan = _build_packing_plan(pieces, n_bins, depth)
    packed = pieces.join(
        _assign_to_sequences(pieces, plan).hint("shuffle_hash"), "piece"
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    packed: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble packed pieces into training rows of ``sequence_id, n_tokens, doc_ids, offsets, ids``.

    ``offsets`` are the piece boundaries for an attention mask. ``ids`` is padded to ``window``
    tokens, unless the token count is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            token_ids,
            (4 * padded_length).cast("int"),
            F.lit(pad_id.to_bytes(4, "little")),
        ).alias("ids"),
    )

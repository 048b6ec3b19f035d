import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm import queries
from isotherm.llm.packing import assemble_sequences, pack_documents
from isotherm.llm.packing_plan import (
    enumerate_patterns,
    non_negative_least_squares,
    plan_sequences,
)
from isotherm.llm.queries import PACKING_TOKENIZER
from isotherm.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    edge_case_rows,
    reference_token_ids,
    generate_prose,
    read_stored_rows,
    table,
)


def validate_sequence_lengths(chunks, rows, max_length):
    """Assert that each token is in exactly one chunk and sequences have no gaps; return their lengths."""
    unmatched = defaultdict(list)
    for chunk in chunks:
        unmatched[chunk.doc_id, chunk.doc_tokens, chunk.start].append(chunk[2:4])
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(PACKING_TOKENIZER, [row[1] for row in rows], 1)
    ):
        remaining = np.array(ids, "<u4")
        while len(remaining):
            candidates = unmatched[doc_id, len(ids), len(ids) - len(remaining)]
            length, crc = next(
                chunk
                for chunk in candidates
                if zlib.crc32(remaining[: chunk[0]]) == chunk[1]
            )
            assert 0 < length <= len(remaining)
            candidates.remove((length, crc))
            remaining = remaining[length:]
    assert not any(unmatched.values())
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= max_length
    )
    return list(sequence_lengths.values())


def test_report_packs_all_tokens_with_under_one_percent_padding(spark, medium_dir):
    chunks = queries.packed_pieces(spark, medium_dir).collect()
    assert (
        np.mean(validate_sequence_lengths(chunks, read_stored_rows(medium_dir), 2048))
        > 0.99 * 2048
    )
    assert all(chunk.start % 2048 == 0 for chunk in chunks)


def test_splits_duplicate_documents_too_long_to_pack_together(spark):
    rows = [(doc_id, generate_prose(1, 380)) for doc_id in range(600)]
    chunks = pack_documents(
        table(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER)
    ).collect()
    assert 1024 < chunks[0].doc_tokens < 1400 and len(chunks) <= 2 * len(rows)
    assert np.mean(validate_sequence_lengths(chunks, rows, 2048)) > 0.98 * 2048


def test_packs_edge_case_rows_when_bins_do_not_divide_sequence_length(spark):
    rows = edge_case_rows() + [(50, "the same length")] * 200
    packed_df = pack_documents(
        table(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER), 100, max_bins=32
    )
    validate_sequence_lengths(packed_df.collect(), rows, 100)


def test_sequences_concatenate_chunks_and_pad_unless_length_is_power_of_two(spark):
    rows = [(1, "a " * 12), (2, "b " * 4), (3, "c c")]
    packed_df = pack_documents(
        table(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER), 16
    )
    ids = dict(
        zip((1, 2, 3), reference_token_ids(PACKING_TOKENIZER, dict(rows).values(), 1))
    )
    lengths = Counter()
    for row in assemble_sequences(packed_df, 32, pad_id=9).collect():
        content_ids = [token for doc_id in row.doc_ids for token in ids[doc_id]]
        stored_ids = np.frombuffer(row.ids, "<u4").tolist()
        assert stored_ids == content_ids + [9] * (len(stored_ids) - len(content_ids))
        lengths[row.n_tokens] = len(stored_ids)
    assert lengths == {16: 16, 5: 32}


def test_enumerates_each_pattern_up_to_max_depth_once():
    candidates = (
        c for n in (1, 2, 3) for c in combinations_with_replacement(range(12, 0, -1), n)
    )
    assert sorted(enumerate_patterns(12, 3, 12)) == sorted(
        c for c in candidates if sum(c) == 12
    )


@pytest.mark.parametrize("shape", [(20, 8), (8, 40)])
def test_nnls_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(1)
    matrix = rng.random(shape)
    target = rng.random(shape[0])
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() == 0
        and neg_gradient.max() < 1e-8
        and abs(neg_gradient @ solution) < 1e-8
    )


def test_plan_uses_fewer_sequences_than_greedy_packing():
    # Longest-first packing would pair the length-4 chunks and need 1,167 sequences.
    histogram = np.bincount([4] * 1000 + [3] * 2000, minlength=11)
    assert plan_sequences(histogram) == [((4, 3, 3), 1000)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_assigns_each_chunk_once_with_bounded_pattern_count(counts):
    plan = plan_sequences(np.array([0, *counts]))
    assigned_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern) <= len(counts)
        for length in pattern:
            assigned_counts[length] += repeats
    assert assigned_counts == Counter(dict(enumerate(counts, 1))) and len(
        plan
    ) <= 4 * len(counts)


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            table(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        ).collect()
        == []
    )

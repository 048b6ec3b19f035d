import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm import queries
from isotherm.llm.grammar import Grammar, compress
from isotherm.llm.queries import SHARD_TOKENIZER
from isotherm.llm.token_shards import (
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from isotherm.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    edge_case_rows,
    order_of,
    reference_token_ids,
    read_stored_rows,
    table,
)


def round_trip_grammar(ids):
    return Grammar.from_fields(*compress(np.array(ids, "<u4")).to_fields())


def test_round_trip_report_matches_tokenizer_output(spark, medium_dir):
    doc_ids, texts = zip(*sorted(read_stored_rows(medium_dir)))
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, reference_token_ids(SHARD_TOKENIZER, texts, 0)):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        sorted(queries.token_shard_round_trip(spark, medium_dir).collect()) == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 90)),
        min_size=1,
    ),
    st.data(),
)
def test_grammar_decodes_arbitrary_token_ranges(repeated_phrases, data):
    ids = [token for phrase, count in repeated_phrases for token in phrase * count]
    grammar = round_trip_grammar(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.decode(0, len(ids)).tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize(
    "n_distinct, symbol_bytes", [(1, 2), (900, 2), (49_000, 2), (70_000, 4)]
)
def test_compresses_repeats_into_nested_rules_across_vocabulary_sizes(
    n_distinct, symbol_bytes
):
    ids = np.resize(
        np.random.default_rng(1).permutation(n_distinct) * 3, max(8 * n_distinct, 999)
    )
    grammar = round_trip_grammar(ids)
    assert grammar.sequence.itemsize == symbol_bytes
    assert len(grammar.sequence) < 0.8 * len(ids) and grammar.lengths.max() > 2
    end = len(ids)
    for start, stop in [(0, end), (end // 2, end // 2 + 5), (end - 1, end), (1, 1)]:
        assert np.array_equal(grammar.decode(start, stop), ids[start:stop])


def test_edge_case_rows_round_trip_with_full_and_range_reads(
    spark, tmp_path, tiny_batches
):
    rows = edge_case_rows()
    path = str(tmp_path / "tokens")
    write_token_shards(
        table(spark, rows),
        resolve_tokenizer_path(SHARD_TOKENIZER),
        path,
        shard_tokens=500,
    )
    stored_rows = read_token_shards(spark, path).orderBy("start").collect()
    reference_ids = reference_token_ids(SHARD_TOKENIZER, [text for _, text in rows], 0)
    expected = [
        (row[0], np.array(ids, "<u4").tobytes())
        for row, ids in zip(rows, reference_ids)
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == Counter(
        expected
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=order_of
    )
    assert [row.start for row in stored_rows] == [
        0,
        *(row.start + row.n_tokens for row in stored_rows[:-1]),
    ]
    corpus_bytes = b"".join(row.ids for row in stored_rows)
    for start, stop in [(0, 1), (70_000, 70_010), (100, 10**6), (5, 5), (10**7, 10**8)]:
        range_rows = sorted(read_token_range(spark, path, start, stop).collect())
        assert (
            b"".join(row.ids for row in range_rows)
            == corpus_bytes[4 * start : 4 * stop]
        )


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    args = (
        table(spark, []),
        resolve_tokenizer_path(SHARD_TOKENIZER),
        str(tmp_path / "tokens"),
    )
    write_token_shards(*args)
    assert read_token_shards(spark, args[-1]).collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(*args)

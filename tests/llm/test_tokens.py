import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from isotherm.llm.queries import PACKING_TOKENIZER, SHARD_TOKENIZER
from isotherm.llm.tokens import Encoder, resolve_tokenizer_path

FRAGMENTS = [*" \n\t\r.,'!aZ9é́Σ \x1c\x00𝒳", "'s", "  ", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)


@cache
def pair(name, prefix_space=False):
    config = json.loads(Path(resolve_tokenizer_path(name)).read_text())
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    reference_tokenizer.encode_special_tokens = True
    return Encoder(json.dumps(config), max_known_bytes=2000), reference_tokenizer


@pytest.mark.parametrize(
    "tokenizer", [(PACKING_TOKENIZER,), (SHARD_TOKENIZER,), (SHARD_TOKENIZER, True)]
)
@settings(max_examples=300, deadline=None, database=None)
@given(texts=TEXTS)
def test_ids_match_full_text_tokenization(tokenizer, texts):
    encoder, reference_tokenizer = pair(*tokenizer)
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], 7)
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_word_splitting_is_enabled_only_for_compatible_tokenizers():
    assert pair(PACKING_TOKENIZER)[0].cuts_words and pair(SHARD_TOKENIZER)[0].cuts_words
    assert not pair(SHARD_TOKENIZER, True)[0].cuts_words


def assert_matches_reference_ids(encoder, reference_tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts), 7)
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_simple_words_skip_pre_tokenization_and_are_cached(monkeypatch):
    encoder = Encoder(Path(resolve_tokenizer_path(SHARD_TOKENIZER)).read_text())
    texts = [" the café\nopens at 9:30", " Σοφία и x86_64"]
    monkeypatch.setattr(
        encoder, "_tokenize", lambda _: pytest.fail("words were split by rule")
    )
    assert_matches_reference_ids(encoder, pair(SHARD_TOKENIZER)[1], texts)
    assert encoder._short.find(encoder._cut(pa.array(texts))[0]).all()


def test_character_pairs_match_reference_ids():
    chars = [*map(chr, range(128)), *"ª×÷ÀßéÿĀſΑΣώЀяџ’”…日"]
    texts = [f"x {a}{b}\n{a}{b} th{a}{b}s {a}{a}{b}{b}" for a in chars for b in chars]
    assert_matches_reference_ids(*pair(SHARD_TOKENIZER), texts)


@pytest.mark.parametrize("merge", [("q", "7"), ("q", "Ġ"), ("Ċ", "q"), ("7", "!")])
def test_bpe_merges_never_cross_pre_tokenizer_boundaries(merge):
    # Synthetic vocabulary with one token that its own pre-tokenizer makes unreachable.
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "".join(merge)]
    reference_tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, [merge])
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert_matches_reference_ids(
        Encoder(reference_tokenizer.to_str()),
        reference_tokenizer,
        [" aq b q7\nqa 7! c"],
    )


@pytest.mark.parametrize("max_known_bytes", [0, 300, 1 << 20])
def test_cache_distinguishes_words_differing_by_one_byte(max_known_bytes):
    reference_tokenizer = pair(SHARD_TOKENIZER)[1]
    encoder = Encoder(reference_tokenizer.to_str(), max_known_bytes)
    words = [
        "a" * n + suffix
        for n in range(20)
        for suffix in ("", "b", "q", "\0", "\0\0", "\x0f")
    ]
    for texts in (words, words[::-1]):
        assert_matches_reference_ids(encoder, reference_tokenizer, texts)

"""Batch tokenization with a word-level cache.

A tokenizer spends most of its time on repeated words. Texts are split at word boundaries that
tokens cannot span, and the token ids of cached words are looked up in bulk.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from isotherm.llm.arrays import lengths_to_offsets

#: Cached long words are rehashed for every batch; large batches amortize that cost.
ENCODER_BATCH_BYTES = 8 << 20

_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 512
_WORDS_PER_RUN = 8
_WORDS_PER_SEARCH = 1 << 13
_MAX_SHORT_WORD_BYTES = 15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# A space or newline, then visible ASCII (except apostrophes) or Latin, Greek or Cyrillic letters.
_PLAIN_WORD_PATTERN = r"^[ \n][!-&(-~À-ÖØ-öø-ſΑ-ΡΣ-ώЀ-џ]+$"
# If splitting this text into words changes its token ids, fall back to tokenizing whole texts.
_PROBE_TEXT = "It's 4.5 km, in the  End.\n\nNew York , they're...\tcafé Σ, 日本語 of the x  y.\nz. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file (a few MB), since executors may lack a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a large string or large binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts over the byte offsets of UTF-8 text, including the end offset.

    A word starts at a space or newline after a visible one- or two-byte character, or at a comma
    or period after an ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    after_visible = (previous > ord(" ")) & (previous <= ord("~"))
    after_visible[1:] |= (previous[:-1] >= 0xC3) & (previous[:-1] <= 0xDF)
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_start[1:-1] |= after_letter & ((current == ord(",")) | (current == ord(".")))
    return is_start


def _build_byte_to_char_table() -> np.ndarray:
    """Build the byte-to-character mapping used by byte-level vocabularies."""
    chars = np.arange(256, dtype="<u2")
    needs_remap = (
        (chars <= 0x20) | ((chars >= 0x7F) & (chars <= 0xA0)) | (chars == 0xAD)
    )
    chars[needs_remap] = 256 + np.arange(needs_remap.sum())
    return chars


class _PlainWordTokenizer:
    """Byte-level BPE fast path that skips pre-tokenization, which costs several times the merges.

    In plain words the pre-tokenizer splits only between letters, digits, symbols and whitespace.
    A split affects token ids only if some token contains the byte pair around it, so words with
    such a pair are excluded.
    """

    def __init__(self, tokenizer: Tokenizer, vocabulary: dict[str, int]) -> None:
        self._tokenizer = Tokenizer(tokenizer.model)
        self._chars = _build_byte_to_char_table()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        code_points = np.frombuffer(
            " ".join(vocabulary).encode("utf-32-le"), "<u4"
        ).clip(max=511)
        pair_in_vocab = np.zeros((512, 512), bool)
        pair_in_vocab[code_points[:-1], code_points[1:]] = True
        byte_classes = np.zeros(256, int)
        for class_id, (low, high) in zip(
            [1, 1, 1, 2, 3], [b"AZ", b"az", b"\x80\xff", b"09", b"\0 "]
        ):
            byte_classes[low : high + 1] = class_id
        self._needs_split = pair_in_vocab[np.ix_(self._chars, self._chars)] & (
            byte_classes[:, None] != byte_classes
        )
        self._needs_split[ord(" ")] = False

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> _PlainWordTokenizer | None:
        """Return a fast path if byte-level merges are position-independent, otherwise ``None``."""
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        is_supported = (
            (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
            and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
            and not any(map(model.get, unsupported_options))
            and all(token["special"] for token in config["added_tokens"])
            and all(chr(char) in model["vocab"] for char in _build_byte_to_char_table())
        )
        return cls(tokenizer, model["vocab"]) if is_supported else None

    def takes(self, words: pa.Array) -> np.ndarray:
        """Return a mask of words the fast path encodes exactly, individually or concatenated."""
        data, offsets = _get_bytes_and_offsets(words)
        needs_split = np.zeros(len(data), bool)
        needs_split[:-1] = self._needs_split[data[:-1], data[1:]]
        last_indices = offsets[1:] - 1
        needs_split[last_indices] = self._needs_split[:, list(b" \n")].any(axis=1)[
            data[last_indices]
        ]
        is_plain = np.array(
            pc.match_substring_regex(words.cast(pa.large_string()), _PLAIN_WORD_PATTERN)
        )
        is_plain[np.searchsorted(last_indices, np.flatnonzero(needs_split))] = False
        return is_plain

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each word."""
        data, offsets = _get_bytes_and_offsets(words)
        text = self._chars.take(data).tobytes().decode("utf-16-le")
        run_offsets = [*offsets[:-1:_WORDS_PER_RUN].tolist(), len(text)]
        runs = [text[start:end] for start, end in pairwise(run_offsets)]
        ids = []
        for encoding in self._tokenizer.encode_batch_fast(
            runs, add_special_tokens=False
        ):
            ids += encoding.ids
        ids = np.array(ids, "<u4")
        return _to_binary_array(
            ids,
            4 * np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets),
        )


class _ShortWordCache:
    """Hash table that caches token ids across batches for words of up to 15 bytes.

    A word's bytes and length are packed into two 64-bit keys, so matches are exact. Frequent words
    tend to appear early, so entries are never evicted; colliding words are tokenized once per batch.
    """

    def __init__(self, max_bytes: int) -> None:
        self._bits = max((max_bytes // 12).bit_length() - 1, 1)
        self._table = np.zeros(1 << self._bits, np.int32)
        self._room = max_bytes - self._table.nbytes
        # Empty slots point to sentinel entry 0, whose keys match no word.
        self._keys = np.zeros((1, 2), np.uint64)
        self.ids = pa.array([b""], pa.large_binary())

    def _hashed(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's slot and two keys. A long word's keys never match a short word's."""
        data, offsets = _get_bytes_and_offsets(words)
        padded = np.concatenate([data, np.zeros(16, np.uint8)])
        uint64_view = np.ndarray(len(data) + 8, "<u8", padded, strides=1)
        starts = offsets[:-1]
        lengths = np.minimum(np.diff(offsets), _MAX_SHORT_WORD_BYTES + 1)
        head = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        tail = uint64_view[starts + 8] & _LOW_BYTE_MASKS.take(lengths - 8, mode="clip")
        tail |= lengths.view(np.uint64) << 56
        hashes = (head ^ head >> 29) + tail * np.uint64(0xBF58476D1CE4E5B9)
        slots = hashes * np.uint64(0x9E3779B97F4A7C15) >> 64 - self._bits
        return slots.view(np.int64), head, tail

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in ``ids``, or 0 on a cache miss."""
        indices = np.empty(len(words), np.int32)
        for start in range(0, len(words), _WORDS_PER_SEARCH):
            slots, head, tail = self._hashed(words.slice(start, _WORDS_PER_SEARCH))
            entries = self._table[slots]
            cached_head, cached_tail = self._keys.take(entries, axis=0).T
            indices[start : start + len(entries)] = entries * (
                (cached_head == head) & (cached_tail == tail)
            )
        return indices

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache distinct short words that hash to an empty slot, up to the size limit."""
        slots, *keys = self._hashed(words)
        first_indices = np.sort(np.unique(slots, return_index=True)[1])
        new_indices = first_indices[self._table[slots[first_indices]] == 0]
        cumulative_bytes = lengths_to_offsets(
            pc.binary_length(ids).to_numpy()[new_indices] + 24
        )
        new_indices = new_indices[cumulative_bytes[1:] <= self._room]
        if len(new_indices):
            self._room -= cumulative_bytes[len(new_indices)]
            self._table[slots[new_indices]] = len(self.ids) + np.arange(
                len(new_indices)
            )
            self._keys = np.concatenate(
                [self._keys, np.stack(keys, axis=1)[new_indices]]
            )
            self.ids = pa.concat_arrays([self.ids, ids.take(new_indices)])


def _tokenize_by_mask(
    words: pa.Array, mask: np.ndarray, true_fn: Callable, false_fn: Callable
) -> pa.Array:
    """Tokenize words with ``true_fn`` where ``mask`` is true and ``false_fn`` elsewhere."""
    ids = true_fn(words.filter(mask)), false_fn(words.filter(~mask))
    indices = np.where(mask, np.cumsum(mask), len(ids[0]) + np.cumsum(~mask)) - 1
    return pa.concat_arrays(ids).take(indices)


def _tokenize_in_chunks(tokenize: Callable, words: pa.Array) -> pa.Array:
    chunks = (
        words.slice(start, _WORDS_PER_CALL)
        for start in range(0, len(words), _WORDS_PER_CALL)
    )
    return pa.concat_arrays([words[:0], *map(tokenize, chunks)])


class Encoder:
    """Tokenizer with a bounded word cache. Special token strings are encoded as ordinary text."""

    def __init__(
        self, definition: str, max_known_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain = _PlainWordTokenizer.of(self._tokenizer)
        self._max_long_bytes = max_known_bytes // 4
        self._short = _ShortWordCache(max_known_bytes - self._max_long_bytes)
        self._words = self._ids = pa.array([], pa.large_binary())
        self.cuts_words = True
        probe, _ = self._cut(pa.array([_PROBE_TEXT]))
        per_word_ids = [
            self._tokenize(probe[index : index + 1]) for index in range(len(probe))
        ]
        self.cuts_words = self._tokenize(probe).equals(pa.concat_arrays(per_word_ids))

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words and return it with each text's offset."""
        data, offsets = _get_bytes_and_offsets(texts.cast(pa.large_string()))
        is_boundary = _find_word_starts(data) & self.cuts_words
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return _to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return token ids per word, concatenating words where possible to reduce call overhead."""
        data, offsets = _get_bytes_and_offsets(words)
        can_concat = _find_word_starts(data)[offsets] & self.cuts_words
        ids, token_ends, n_chars = [], [], 0
        for text in (
            _to_binary_array(data, offsets[~can_concat])
            .cast(pa.large_string())
            .to_pylist()
        ):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            token_ends += [n_chars + end for _, end in encoding.offsets]
            n_chars += len(text)
        word_ends = lengths_to_offsets(
            pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        )
        return _to_binary_array(
            np.array(ids, "<u4"), 4 * np.searchsorted(token_ends, word_ends, "right")
        )

    def _tokenize_new(self, words: pa.Array) -> pa.Array:
        fallback = partial(_tokenize_in_chunks, self._tokenize)
        if self._plain is None:
            return fallback(words)
        return _tokenize_by_mask(
            words,
            self._plain.takes(words),
            partial(_tokenize_in_chunks, self._plain),
            fallback,
        )

    def _learn_short(self, words: pa.Array) -> pa.Array:
        ids = self._tokenize_new(words)
        self._short.add(words, ids)
        return ids

    def _look_up_long(self, words: pa.Array) -> pa.Array:
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = self._tokenize_new(encoded.dictionary[n_cached:])
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        ids = self._ids.take(encoded.indices[n_cached:])
        # Evict the newest entries first, since frequent words tend to appear early.
        while self._words.nbytes + self._ids.nbytes > self._max_long_bytes:
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return ids

    def _look_up(self, words: pa.Array) -> pa.Array:
        indices = self._short.find(words)
        cached_ids = self._short.ids
        cache_misses = np.flatnonzero(indices == 0)
        encoded = words.take(cache_misses).dictionary_encode()
        is_short = (
            pc.binary_length(encoded.dictionary).to_numpy() <= _MAX_SHORT_WORD_BYTES
        )
        miss_ids = _tokenize_by_mask(
            encoded.dictionary, is_short, self._learn_short, self._look_up_long
        )
        indices[cache_misses] = len(cached_ids) + encoded.indices.to_numpy()
        return pa.concat_arrays([cached_ids, miss_ids]).take(indices)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        words, text_offsets = self._cut(texts)
        id_bytes, id_offsets = _get_bytes_and_offsets(self._look_up(words))
        offsets = id_offsets[text_offsets] // 4
        return np.insert(
            id_bytes.view("<u4"), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the encoder shared by all tasks in this Python worker.

    Tokenizer parallelism is disabled by default because each task has only one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)

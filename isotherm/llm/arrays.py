"""NumPy helpers for word hashing and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


def hash_words(words: Iterable[str | bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


@lru_cache(maxsize=64)
def _weights(mask: str, seed: int) -> np.ndarray:
    hashes = hash_words(
        f"{seed} {mask} {position}".encode() for position in range(len(mask))
    )
    return (hashes | np.uint64(1)) * np.array([int(bit) for bit in mask], np.uint64)


def hash_windows(hashes: np.ndarray, mask: str, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``len(mask)`` words, ignoring positions where the mask is 0."""
    if len(hashes) < len(mask):
        return hashes[:0]
    return np.correlate(hashes, _weights(mask, seed))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def flatten_lists(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()

"""Re-Pair grammar compression for a shard of token ids (Larsson and Moffat, 2000).

Frequent symbol pairs are iteratively replaced with new symbols. Each pass replaces all frequent
pairs at once; when two overlap, the more frequent pair takes precedence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from isotherm.llm.arrays import run_start_mask, lengths_to_offsets

# Storing a rule costs as much as four symbols, and each use saves one.
_MIN_PAIR_COUNT = 6
_MIN_GAIN = 0.01
_INDEX_INTERVAL = 256
_TABLE_BITS = 18
_MAX_RULES_PER_PASS = 1 << 15
# Small enough for each batch to fit in the CPU cache.
_PAIRS_PER_SEARCH = 1 << 14
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Symbol ``s`` represents the token id ``terminals[s]`` if ``s < len(terminals)``. Otherwise it
    is a rule that expands to a pair of earlier symbols.
    """

    terminals: np.ndarray
    rules: np.ndarray
    #: Number of token ids each rule expands to.
    lengths: np.ndarray
    sequence: np.ndarray
    #: Seek index: the token offset of every 256th symbol in the sequence.
    marks: np.ndarray

    def to_fields(self) -> list:
        """Serialize to the symbol width in bytes and the five arrays as little-endian bytes."""
        arrays = (self.terminals, self.rules, self.lengths, self.sequence, self.marks)
        dtypes = _field_types(self.sequence.itemsize)
        return [
            self.sequence.itemsize,
            *(arr.astype(dtype).tobytes() for arr, dtype in zip(arrays, dtypes)),
        ]

    @classmethod
    def from_fields(cls, symbol_bytes: int, *arrays: bytes) -> Grammar:
        """Deserialize a grammar from the output of :meth:`to_fields`."""
        terminals, rules, *rest = map(np.frombuffer, arrays, _field_types(symbol_bytes))
        return cls(terminals, rules.reshape(-1, 2), *rest)

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        n_terminals = len(self.terminals)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        left_symbols, right_symbols = self.rules.T.astype(np.int64, order="C")
        first, last = np.searchsorted(self.marks, [start, stop], "right")
        symbols = self.sequence[
            (first - 1) * _INDEX_INTERVAL : last * _INDEX_INTERVAL
        ].astype(np.int64)
        offsets = lengths_to_offsets(lengths[symbols])[:-1] + (
            self.marks[first - 1] - start
        )
        ids = np.empty(stop - start, np.int64)
        while len(symbols) and len(ids):
            # Symbols are ordered by offset, so out-of-range ones can be trimmed from both ends.
            low, high = np.searchsorted(offsets, [0, len(ids)])
            if low and offsets[low - 1] + lengths[symbols[low - 1]] > 0:
                low -= 1
            symbols = symbols[low:high]
            offsets = offsets[low:high]
            # Rule symbols written here are later overwritten by the first id of their expansion.
            ids[np.maximum(offsets, 0)] = symbols
            rule_positions = np.flatnonzero(symbols >= n_terminals)
            rule_ids = symbols[rule_positions] - n_terminals
            offsets = np.repeat(offsets[rule_positions], 2)
            symbols = np.stack(
                [left_symbols[rule_ids], right_symbols[rule_ids]], axis=1
            ).ravel()
            offsets[1::2] += lengths[symbols[::2]]
        return self.terminals[ids]


def _field_types(symbol_bytes: int) -> tuple[str, ...]:
    return ("<u4", f"<u{symbol_bytes}", "<u4", f"<u{symbol_bytes}", "<i8")


def _rank_pairs(sequence: np.ndarray, n_ranks: int) -> np.ndarray:
    """Rank each adjacent pair by ascending frequency, starting at 1. Rare pairs get rank 0."""
    pair_bits = 16 * sequence.itemsize
    pair_dtype = np.dtype(f"u{pair_bits // 8}").type
    pairs = (
        sequence[:-1].astype(pair_dtype) << pair_dtype(pair_bits // 2) | sequence[1:]
    )
    sorted_pairs = np.sort(pairs)
    # The sorted array matches its shifted copy only for pairs with at least the minimum count.
    shifted_pairs = sorted_pairs[_MIN_PAIR_COUNT - 1 :]
    frequent_pairs = shifted_pairs[shifted_pairs == sorted_pairs[: len(shifted_pairs)]]
    run_starts = np.flatnonzero(run_start_mask(frequent_pairs))
    counts = np.diff(run_starts, append=len(frequent_pairs))
    top_pairs = frequent_pairs[run_starts[np.argsort(counts, kind="stable")[-n_ranks:]]]

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        hashes = keys * pair_dtype(_GOLDEN_RATIO >> (64 - pair_bits))
        return (hashes >> pair_dtype(pair_bits - _TABLE_BITS)).astype(np.int64)

    # On a hash collision, the less frequent pair is deferred to the next pass.
    hash_table = np.zeros(1 << _TABLE_BITS, np.uint16)
    np.maximum.at(
        hash_table,
        hash_to_slots(top_pairs),
        np.arange(1, len(top_pairs) + 1, dtype=np.uint16),
    )
    ranks = np.empty(len(pairs), np.uint16)
    pairs_by_rank = np.insert(top_pairs, 0, 0)
    for start in range(0, len(pairs), _PAIRS_PER_SEARCH):
        batch = pairs[start : start + _PAIRS_PER_SEARCH]
        slot_ranks = hash_table.take(hash_to_slots(batch), mode="wrap")
        ranks[start : start + len(batch)] = slot_ranks * (
            pairs_by_rank.take(slot_ranks, mode="wrap") == batch
        )
    return ranks


def _select_non_overlapping_pairs(ranks: np.ndarray) -> np.ndarray:
    """Return non-overlapping pair positions: local rank maxima, or every other pair in a run."""
    priorities = np.zeros(len(ranks) + 2, np.int32)
    priorities[1:-1] = ranks
    priorities *= 2
    priorities[1::2] += 1
    current = priorities[1:-1]
    positions = np.flatnonzero(
        (current > priorities[:-2]) & (current > priorities[2:]) & (ranks > 0)
    )
    selected_ranks = ranks[positions]
    return positions[
        np.bincount(selected_ranks).take(selected_ranks) >= _MIN_PAIR_COUNT
    ]


def compress(token_ids: np.ndarray) -> Grammar:
    """Compress token ids into a grammar, until a pass saves under 1% or symbol ids run out."""
    is_used = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_used).astype("<u4")
    dtype = np.uint16 if len(terminals) <= 3 << 14 else np.uint32
    sequence = (np.cumsum(is_used) - 1).astype(dtype).take(token_ids, mode="wrap")
    rules = np.zeros((0, 2), dtype)
    lengths = np.ones(len(terminals), np.int64)
    while max_new_rules := (np.iinfo(dtype).max + 1 - len(lengths)) // 2:
        ranks = _rank_pairs(sequence, min(max_new_rules, _MAX_RULES_PER_PASS))
        positions = _select_non_overlapping_pairs(ranks)
        selected_ranks = ranks[positions].astype(np.int64)
        position_by_rank = np.full(_MAX_RULES_PER_PASS + 1, -1)
        position_by_rank[selected_ranks] = positions
        new_rules = sequence[
            position_by_rank[position_by_rank >= 0, None] + np.arange(2)
        ]
        sequence[positions] = (
            len(lengths) - 1 + np.cumsum(position_by_rank >= 0)
        ).astype(dtype)[selected_ranks]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[1:][positions] = False
        sequence = sequence.take(np.flatnonzero(keep_mask), mode="wrap")
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
        if len(positions) <= _MIN_GAIN * len(sequence):
            break
    seek_index = lengths_to_offsets(lengths[sequence])[::_INDEX_INTERVAL]
    return Grammar(terminals, rules, lengths[len(terminals) :], sequence, seek_index)

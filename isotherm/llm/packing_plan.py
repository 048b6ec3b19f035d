"""Compute a sequence packing plan from a histogram of piece lengths (Krell et al., 2021).

Lengths are measured in bins: ``histogram[n]`` is the number of pieces that occupy ``n`` bins. The
planning cost does not grow with the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]
Plan = list[tuple[Pattern, int]]


def enumerate_patterns(capacity: int, depth: int, max_length: int) -> Iterator[Pattern]:
    """Yield every non-increasing tuple of lengths that sums to ``capacity``.

    Each tuple has at most ``depth`` lengths, none greater than ``max_length``.
    """
    if capacity == 0:
        yield ()
    elif depth:
        for first in range(min(capacity, max_length), (capacity - 1) // depth, -1):
            for rest in enumerate_patterns(capacity - first, depth - 1, first):
                yield (first, *rest)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises ``|matrix @ x - target|`` (Lawson-Hanson active set method)."""
    passive_set = np.zeros(0, np.int64)
    coefs = np.zeros(0)
    residual = target
    while (neg_gradient := residual @ matrix).max() > 1e-9 * np.abs(target).max():
        passive_set = np.append(passive_set, neg_gradient.argmax())
        coefs = np.append(coefs, 0.0)
        while True:
            columns = matrix[:, passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            infeasible = np.flatnonzero(unconstrained < 0)
            if not len(infeasible):
                break
            # Step towards the unconstrained optimum until the first coefficient reaches zero,
            # then remove that variable from the passive set.
            step_sizes = coefs[infeasible] / (
                coefs[infeasible] - unconstrained[infeasible]
            )
            coefs = coefs + step_sizes.min() * (unconstrained - coefs)
            blocking_index = infeasible[step_sizes.argmin()]
            passive_set = np.delete(passive_set, blocking_index)
            coefs = np.delete(coefs, blocking_index)
        coefs = unconstrained
        previous_residual = residual
        residual = target - columns @ unconstrained
        if residual @ residual >= previous_residual @ previous_residual:
            break
    solution = np.zeros(matrix.shape[1])
    solution[passive_set] = coefs
    return solution


def _apply_pattern(remaining: np.ndarray, pattern: Pattern, max_repeats: float) -> int:
    """Subtract a pattern from ``remaining`` in place, up to ``max_repeats`` times; return the count."""
    required = np.bincount(pattern, minlength=len(remaining))
    repeats = int(
        min(max_repeats, (remaining[required > 0] // required[required > 0]).min())
    )
    remaining -= repeats * required
    return repeats


def _build_greedy_pattern(remaining: np.ndarray) -> Pattern:
    """Fill one sequence greedily, always with the longest piece that still fits."""
    pattern, capacity = [], len(remaining) - 1
    for length in np.flatnonzero(remaining)[::-1].tolist():
        count = min(int(remaining[length]), capacity // length)
        pattern += [length] * count
        capacity -= length * count
    return tuple(pattern)


def plan_sequences(histogram: np.ndarray, depth: int = 3) -> Plan:
    """Return packing patterns and repeat counts that together use every piece exactly once.

    The last index of the histogram is the sequence capacity. Repeat counts for the patterns that
    fill it exactly are fitted to the histogram and rounded; remaining pieces are packed greedily.
    """
    n_bins = len(histogram) - 1
    patterns = list(enumerate_patterns(n_bins, depth, n_bins))
    matrix = np.array(
        [np.bincount(pattern, minlength=n_bins + 1) for pattern in patterns], float
    )
    # Down-weight short pieces: if left unassigned, the greedy pass can fit them almost anywhere.
    weights = np.sqrt(np.arange(n_bins + 1) / n_bins)
    fitted_repeats = np.rint(
        non_negative_least_squares((matrix * weights).T, histogram * weights)
    )
    remaining = histogram.astype(np.int64)
    pattern_order = np.argsort(-fitted_repeats, kind="stable")[
        : np.count_nonzero(fitted_repeats)
    ]
    plan = [
        (patterns[i], _apply_pattern(remaining, patterns[i], fitted_repeats[i]))
        for i in pattern_order
    ]
    while pattern := _build_greedy_pattern(remaining):
        plan.append((pattern, _apply_pattern(remaining, pattern, np.inf)))
    return [(pattern, repeats) for pattern, repeats in plan if repeats]


def find_high_padding_lengths(plan: Plan, n_bins: int, max_padding: float) -> list[int]:
    """Return the smallest set of lengths whose sequences account for all padding over budget.

    The budget is the ``max_padding`` fraction of total capacity, plus one full sequence.
    """
    padding_by_length = Counter()
    for pattern, repeats in plan:
        padding_by_length[pattern[0]] += (n_bins - sum(pattern)) * repeats
    padding_budget = n_bins * (1 + max_padding * sum(repeats for _, repeats in plan))
    lengths = []
    while padding_by_length.total() > padding_budget:
        lengths.append(max(padding_by_length, key=padding_by_length.get))
        del padding_by_length[lengths[-1]]
    return lengths

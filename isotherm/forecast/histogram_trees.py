"""Histogram-based regression trees for training data that is too large to cache.

Each reading is stored once as its label and binned features, a few bytes of Parquet. Training one
level of all trees then takes one scan, which aggregates the labels by node, feature and bin. All
readings are used, but task and driver memory is bounded by the size of the trees.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.forecast import bundles
from isotherm.forecast.bundles import (
    BLOCK,
    encode_blocks,
    factorize_dates,
    decode_blocks,
)
from isotherm.forecast.history import FEATURES, reading_features
from isotherm.session import batching_by_rows, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BITS = 5
_BINS = 2**_BITS
_CELL_BITS = _BITS * len(FEATURES)
_READINGS_PER_RUN = 8000
# Maximum number of grid boxes in the lookup table that replaces the top levels of a tree.
_MAX_BOXES = 2**16
# Spark does not split a file that fits one task, so one extra large file would double scan time.
_SMALL_FILES = {**bundles.SMALL_ROW_GROUPS, "maxRecordsPerFile": "2048"}
# A level with more nodes than this takes several scans.
_NODES_PER_SCAN = 8192
# Relative tolerance that keeps floating-point summation order from deciding a split.
_ROUNDING = 1e-9
_DRAW_BITS = 16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


@dataclass(eq=False)
class Branch:
    """A regression tree node. Feature values at or below ``threshold`` go to the left child."""

    tree: int
    n_trees: int
    """Number of trees in the forest."""
    node_id: int = 1
    children: tuple[Branch, ...] = ()
    feature: int = 0
    last_left_bin: int = 0
    threshold: float = 0.0
    sums: np.ndarray | None = None
    """Reading count, followed by the bootstrap-weighted count, label sum and sum of squares."""

    def walk(self) -> Iterator[Branch]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()


def _value_counts(history: DataFrame) -> DataFrame:
    if bundles.is_bundled(history):
        return bundles.value_counts(history)
    grouping_sets = [["obs_date"], ["obs_hour"], ["lat", "lon"]]
    return history.groupingSets(grouping_sets, *chain(*grouping_sets)).agg(
        F.count("*").alias("n")
    )


def bin_edges(history: DataFrame) -> list[list[float]]:
    """Return the thresholds that divide each feature into at most 32 quantile bins."""
    value_counts = (
        _value_counts(history)
        .select(
            "n", F.posexplode(F.array(*reading_features())).alias("feature", "value")
        )
        .dropna()
        .groupBy("feature", "value")
        .agg(F.sum("n").alias("n"))
    )
    feature_window = Window.partitionBy("feature")
    running_window = feature_window.orderBy("value")
    quantile = (F.sum("n").over(running_window) - F.col("n") / 2) / F.sum("n").over(
        feature_window
    )
    exact_bin = F.when(
        F.count("*").over(feature_window) <= _BINS, F.row_number().over(running_window)
    )
    bins = (
        value_counts.withColumn("bin", exact_bin.otherwise(F.ceil(quantile * _BINS)))
        .groupBy("feature", "bin")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    edges = [[] for _ in FEATURES]
    for lower_bin, upper_bin in pairwise(sorted(bins.collect())):
        if lower_bin.feature == upper_bin.feature:
            edges[lower_bin.feature].append((lower_bin.high + upper_bin.low) / 2)
    return edges


def _binned(history: DataFrame, edges: list[list[float]]) -> DataFrame:
    """Encode readings as binary blocks of ``cells`` (bit-packed bin indices) and ``labels``.

    Blocks avoid the per-row cost of serializing to Python, which exceeds that of the scan logic.
    """

    def pack_bins(features: Iterable[np.ndarray], offset: int = 0) -> np.ndarray:
        feature_bins = (
            (i, np.searchsorted(edges[i], x)) for i, x in enumerate(features, offset)
        )
        return sum(bins.astype("<i4") << _BITS * i for i, bins in feature_bins)

    def encode_batch(cells: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(0, len(cells), BLOCK)
        columns = [encode_blocks(cells, offsets), encode_blocks(labels, offsets)]
        return pa.record_batch(columns, ["cells", "labels"])

    def pack_readings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            *features, labels = (column.to_numpy() for column in batch.columns)
            yield encode_batch(pack_bins(features), labels.astype("<f8"))

    def pack_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            date_features, date_indices = factorize_dates(batch)
            cells = _lookup(pack_bins(date_features), date_indices)
            cells += pack_bins(
                [decode_blocks(batch["hours"], "<i4")], FEATURES.index("hour")
            )
            sizes, *position = (batch[name].to_numpy() for name in ("n", "lat", "lon"))
            cells += pack_bins(position, FEATURES.index("lat")).repeat(sizes)
            yield encode_batch(cells, decode_blocks(batch["labels"], "<f8"))

    schema = "cells binary, labels binary"
    if bundles.is_bundled(history):
        return history.mapInArrow(pack_bundles, schema)
    return history.select(*reading_features(), "temp_c").mapInArrow(
        pack_readings, schema
    )


def _unpack_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cells and labels in chunks that fit in the CPU cache."""
    for batch in filter(len, batches):
        cells = decode_blocks(batch["cells"], "<i4")
        labels = decode_blocks(batch["labels"], "<f8")
        for start in range(0, len(cells), _READINGS_PER_RUN):
            chunk = slice(start, start + _READINGS_PER_RUN)
            yield cells[chunk].astype(np.int64), labels[chunk]


def _lookup(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``table[places]`` for valid indices. Wrap mode is twice as fast as bounds checking."""
    return table.take(places, mode="wrap")


class _TreeRouter:
    """A tree compiled into lookup tables that route cells to the given leaves."""

    def __init__(self, root: Branch, leaves: Sequence[Branch]) -> None:
        levels = [[root]]
        while next_level := [child for node in levels[-1] for child in node.children]:
            levels.append(next_level)
        index = {node: i for i, node in enumerate(chain(*levels))}
        # Each step encodes the left child index. Adding a bin above the split carries into that
        # index, selecting the right child.
        self.masks = np.zeros(len(index), np.int64)
        self.steps = np.arange(len(index)) << _CELL_BITS
        for node, i in index.items():
            if node.children:
                shift = node.feature * _BITS
                right_index = index[node.children[1]]
                self.masks[i] = _BINS - 1 << shift
                self.steps[i] = (right_index << _CELL_BITS) - (
                    node.last_left_bin + 1 << shift
                )
        self.places = np.full(len(index), len(leaves))
        self.places[[index[leaf] for leaf in leaves]] = range(len(leaves))

        box_starts, n_top_levels = np.tile(np.arange(_BINS) == 0, (len(FEATURES), 1)), 0
        for level in levels[:-1]:
            refined_starts = box_starts.copy()
            for node in level:
                refined_starts[node.feature, node.last_left_bin + 1] |= bool(
                    node.children
                )
            if refined_starts.sum(axis=1).prod() > _MAX_BOXES:
                break
            box_starts, n_top_levels = refined_starts, n_top_levels + 1
        strides = np.cumprod([1, *box_starts.sum(axis=1)[:-1]])
        offsets = (box_starts.cumsum(axis=1) - 1) * strides[:, None]
        self.box_terms = [
            np.add.outer(b, a).ravel() for a, b in zip(offsets[::2], offsets[1::2])
        ]
        lower_bounds = (
            np.flatnonzero(mask) << _BITS * i for i, mask in enumerate(box_starts)
        )
        corners = sum(np.ix_(*lower_bounds)).ravel("F")
        self.top = self._descend(corners, np.zeros_like(corners), n_top_levels).astype(
            np.int32
        )
        self.depth = len(levels) - 1 - n_top_levels

    def _descend(
        self, cells: np.ndarray, node_indices: np.ndarray, n_levels: int
    ) -> np.ndarray:
        for _ in range(n_levels):
            step = _lookup(self.masks, node_indices)
            step &= cells
            step += _lookup(self.steps, node_indices)
            step >>= _CELL_BITS
            node_indices = step
        return node_indices

    def __call__(self, cells: np.ndarray) -> np.ndarray:
        """Return each cell's index in ``leaves``, or ``len(leaves)`` if it reaches another leaf."""
        box_indices = _lookup(self.box_terms[0], cells & _BINS**2 - 1)
        for pair_index, offsets in enumerate(self.box_terms[1:], 1):
            box_indices += _lookup(
                offsets, cells >> 2 * _BITS * pair_index & _BINS**2 - 1
            )
        node_indices = _lookup(self.top, box_indices).astype(np.int64)
        return _lookup(self.places, self._descend(cells, node_indices, self.depth))


def _splitmix64(bits: np.ndarray) -> np.ndarray:
    """Hash unsigned integers with the SplitMix64 finalizer."""
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31


def _bootstrap_batches(
    batches: Iterable[pa.RecordBatch], members: Sequence[tuple[int, int]], seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the member index, cells, labels and weights per chunk and ``(tree, n_trees)`` member.

    A single tree uses unit weights. Forests use Poisson bootstrap weights derived from a hash of
    cell and label, so they are deterministic across scans, row orderings and task retries.
    """
    poisson_table = _POISSON_CDF.searchsorted(
        np.arange(2**_DRAW_BITS) / 2**_DRAW_BITS
    ).astype(np.uint8)
    sizes = {n_trees for _, n_trees in members} - {1}
    salts = {
        n: np.random.SeedSequence(seed).generate_state(n + 1, np.uint64) | 1
        for n in sizes
    }
    for cells, labels in _unpack_batches(batches):
        cell_bits, label_bits = cells.view(np.uint64), labels.view(np.uint64)
        hashes = {
            n: _splitmix64(_splitmix64(cell_bits + salts[n][-1]) ^ label_bits)
            for n in sizes
        }
        for index, (tree, n_trees) in enumerate(members):
            if n_trees == 1:
                yield index, cells, labels, np.ones(len(cells))
                continue
            draws = (hashes[n_trees] * salts[n_trees][tree]) >> (64 - _DRAW_BITS)
            yield index, cells, labels, _lookup(
                poisson_table, draws.view(np.int64)
            ).astype(float)


def _to_sparse_batch(
    sums: Sequence[np.ndarray], names: Sequence[str]
) -> pa.RecordBatch:
    (slots,) = sums[0].nonzero()
    return pa.record_batch(
        [slots, *(values[slots] for values in sums)], ["slot", *names]
    )


def _merge_partial_sums(partial_sums: DataFrame, n_slots: int) -> np.ndarray:
    """Merge per-task sums into a dense array with one row for each column after ``slot``."""
    names = partial_sums.columns[1:]
    merged = (
        partial_sums.groupBy("slot")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    totals = np.zeros((len(names), n_slots))
    totals[:, merged["slot"].to_numpy()] = [merged[name].to_numpy() for name in names]
    return totals


def _histograms(
    binned: DataFrame,
    roots: list[Branch],
    candidates: dict[Branch, np.ndarray],
    seed: int,
) -> Iterator[tuple[Branch, np.ndarray]]:
    """Yield each leaf in ``candidates`` with weighted counts and label sums by feature and bin."""
    tree_leaves = {
        root: [node for node in root.walk() if node in candidates] for root in roots
    }
    tree_leaves = {root: leaves for root, leaves in tree_leaves.items() if leaves}
    members = [(root.tree, root.n_trees) for root in tree_leaves]
    routers = [_TreeRouter(root, leaves) for root, leaves in tree_leaves.items()]
    # Indexed by tree, candidate feature and leaf, with an extra slot for readings in other leaves.
    features = (
        np.transpose([candidates[leaf] for leaf in leaves])
        for leaves in tree_leaves.values()
    )
    shifts = [np.pad(indices * _BITS, ((0, 0), (0, 1))).copy() for indices in features]
    offsets = np.cumsum([0, *(shift.size * _BINS for shift in shifts)])

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Pack the count and sum into a complex number to accumulate both in one operation.
        sums = np.zeros(offsets[-1], complex)
        for tree, cells, labels, weights in _bootstrap_batches(batches, members, seed):
            leaf_indices = routers[tree](cells)
            terms = np.empty(len(cells), complex)
            terms.real, terms.imag = weights, weights * labels
            leaf_offsets = leaf_indices << _BITS
            for index, shift in enumerate(shifts[tree]):
                slots = cells >> _lookup(shift, leaf_indices)
                slots &= _BINS - 1
                slots += leaf_offsets
                np.add.at(
                    sums[offsets[tree] + index * len(shift) * _BINS :], slots, terms
                )
        yield _to_sparse_batch([sums.real, sums.imag], ["weight", "total"])

    partial_sums = binned.mapInArrow(
        aggregate_partition, "slot bigint, weight double, total double"
    )
    totals = np.split(
        _merge_partial_sums(partial_sums, offsets[-1]), offsets[1:-1], axis=1
    )
    for leaves, shift, sums in zip(tree_leaves.values(), shifts, totals):
        yield from zip(leaves, np.moveaxis(sums.reshape(2, *shift.shape, _BINS), 2, 0))


def _select_candidate_features(leaf: Branch, seed: int) -> np.ndarray:
    """Select all features for a single tree, or a random third per node for a forest."""
    if leaf.n_trees == 1:
        return np.arange(len(FEATURES))
    shuffled = np.random.default_rng([seed, leaf.tree, leaf.node_id]).permutation(
        len(FEATURES)
    )
    return np.sort(shuffled[: math.ceil(len(FEATURES) / 3)])


def _split_leaf(
    leaf: Branch, candidates: np.ndarray, sums: np.ndarray, edges: list[list[float]]
) -> None:
    """Apply the split that reduces squared error most, if any does. Ties go to the first split."""
    left = sums.cumsum(axis=2)
    right = left[:, :, -1:] - left
    with np.errstate(all="ignore"):
        left_mean = left[1] / left[0]
        right_mean = right[1] / right[0]
        mean_diff = np.abs(left_mean - right_mean)
        is_valid = (
            (left[0] > 0) & (right[0] > 0) & (mean_diff > _ROUNDING * np.abs(left_mean))
        )
        score = np.where(is_valid, np.sqrt(left[0] * right[0]) * mean_diff, 0)
    if is_valid.any():
        best, leaf.last_left_bin = divmod(
            np.argmax(score >= score.max() * (1 - _ROUNDING)), _BINS
        )
        leaf.feature = int(candidates[best])
        leaf.threshold = edges[leaf.feature][leaf.last_left_bin]
        child_ids = (2 * leaf.node_id + side for side in (0, 1))
        leaf.children = tuple(
            Branch(leaf.tree, leaf.n_trees, node_id) for node_id in child_ids
        )


def _measure(binned: DataFrame, roots: list[Branch], seed: int) -> None:
    """Populate ``sums`` on every node."""
    nodes = [node for root in roots for node in root.walk()]
    leaves = [node for node in nodes if not node.children]
    tree_leaves = [
        [node for node in root.walk() if not node.children] for root in roots
    ]
    members = [(root.tree, root.n_trees) for root in roots]
    n_slots = len(leaves)
    routers = list(map(_TreeRouter, roots, tree_leaves))
    offsets = np.cumsum([0, *map(len, tree_leaves)])

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, n_slots))
        for tree, cells, labels, weights in _bootstrap_batches(batches, members, seed):
            leaf_indices = routers[tree](cells)
            weighted_labels = weights * labels
            for acc, terms in zip(
                sums, (1.0, weights, weighted_labels, weighted_labels * labels)
            ):
                np.add.at(acc[offsets[tree] :], leaf_indices, terms)
        yield _to_sparse_batch(sums, ["n", "weight", "total", "squares"])

    schema = "slot bigint, n double, weight double, total double, squares double"
    for leaf, sums in zip(
        leaves,
        _merge_partial_sums(binned.mapInArrow(aggregate_partition, schema), n_slots).T,
    ):
        leaf.sums = sums
    for node in reversed(nodes):
        if node.children:
            node.sums = sum(child.sums for child in node.children)


def grow_forests(
    history: DataFrame, sizes: Sequence[int], max_depth: int, seed: int
) -> list[list[Branch]]:
    """Train a random forest of each size on materialized readings or bundles and return the roots.

    Size 1 is a plain regression tree. The forests share bins and scans, but each is the same as
    if it were trained separately.
    """
    edges, seed = bin_edges(history), seed % 2**64
    with batching_by_rows(history.sparkSession):
        binned = materialize(_binned(history, edges), "binned", _SMALL_FILES)
    while True:
        forests = [
            [Branch(tree, n_trees) for tree in range(n_trees)] for n_trees in sizes
        ]
        level = roots = list(chain(*forests))
        for _ in range(max_depth):
            for start in range(0, len(level), _NODES_PER_SCAN):
                leaves = level[start : start + _NODES_PER_SCAN]
                candidates = {
                    leaf: _select_candidate_features(leaf, seed) for leaf in leaves
                }
                for leaf, sums in _histograms(binned, roots, candidates, seed):
                    _split_leaf(leaf, candidates[leaf], sums, edges)
            level = [child for node in level for child in node.children]
        _measure(binned, roots, seed)
        if not roots[0].sums[0]:
            raise ValueError("there are no readings to learn from")
        if all(root.sums[1] for root in roots):
            return forests
        # Duplicates share a bootstrap weight, so a tree's sample can be empty when there are very
        # few distinct readings. Retry with the next seed.
        seed += 1

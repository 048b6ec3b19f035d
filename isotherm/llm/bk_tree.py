"""Batched, vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

Trees are stored contiguously in flat arrays, each with its root first. The edge between a node
and its parent is labelled with their Hamming distance.
"""

from __future__ import annotations

import numpy as np

from isotherm.llm.arrays import lengths_to_offsets, concat_ranges

_N_EDGE_LABELS = 65


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_trees(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each node's parent index, relative to its tree's root. A root is its own parent."""
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    while len(pending):
        parent_idx = parents[pending]
        edges = parent_idx * _N_EDGE_LABELS + _hamming_distance(
            fingerprints[pending], fingerprints[parent_idx]
        )
        _, first_idx, inverse_idx = np.unique(
            edges, return_index=True, return_inverse=True
        )
        # The first node on each edge becomes the child. Colliding nodes descend into its subtree.
        children = pending[first_idx][inverse_idx]
        is_collision = children != pending
        pending = pending[is_collision]
        parents[pending] = children[is_collision]
    return parents - roots


class BKForest:
    """Search index over the trees from :func:`build_trees`; a node's edges are sorted by label."""

    def __init__(
        self, fingerprints: np.ndarray, sizes: np.ndarray, parents: np.ndarray
    ) -> None:
        self.fingerprints = fingerprints
        self.roots = lengths_to_offsets(sizes)[:-1]
        parents = parents + np.repeat(self.roots, sizes)
        edges = parents * _N_EDGE_LABELS + _hamming_distance(
            fingerprints, fingerprints[parents]
        )
        children = np.flatnonzero(parents != np.arange(len(parents)))
        self.children = children[np.argsort(edges[children])]
        self.edges = edges[self.children]

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> np.ndarray:
        """Find the fingerprints within ``radius`` of each query in that query's tree.

        Returns a ``(2, n_matches)`` array with queries in row 0 and their matches in row 1.
        """
        nodes, matches = self.roots[tree_ids], []
        while len(nodes):
            candidates = self.fingerprints[nodes]
            distance = _hamming_distance(queries, candidates)
            matches.append(
                np.stack([queries[distance <= radius], candidates[distance <= radius]])
            )
            # By the triangle inequality, edges labelled outside distance +/- radius can be pruned.
            min_edge = nodes * _N_EDGE_LABELS + np.maximum(distance - radius, 0)
            max_edge = nodes * _N_EDGE_LABELS + np.minimum(
                distance + radius, _N_EDGE_LABELS - 1
            )
            starts = np.searchsorted(self.edges, min_edge)
            n_edges = np.searchsorted(self.edges, max_edge, "right") - starts
            queries = np.repeat(queries, n_edges)
            nodes = self.children[concat_ranges(starts, n_edges)]
        return np.concatenate(matches, axis=1)

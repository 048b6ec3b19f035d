import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from isotherm.llm import bk_tree, queries
from isotherm.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicates,
    build_shard_masks,
    split_skewed_shards,
)
from isotherm.llm.stars import find_star_components
from isotherm.session import create_small_df
from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    edge_case_rows,
    order_of,
    read_stored_rows,
    table,
    split_words,
)

ALL_BITS = 2**64 - 1


def signed(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_connected_components(fingerprints):
    components = {value: {value} for value in fingerprints}
    for a, b in combinations(components, 2):
        if ((a ^ b) & ALL_BITS).bit_count() <= 3:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(value for _, value in fingerprints)
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in fingerprints if other in components[value]),
                key=order_of,
            ),
        )
        for doc_id, value in fingerprints
    ]


def generate_clustered_fingerprints(n_fingerprints, seed):
    """Generate clusters from four random fingerprints by flipping up to five bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    while len(fingerprints) < n_fingerprints:
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(map(signed, fingerprints)))


def test_report_matches_brute_force(spark, small_dir):
    expected = [
        (i, f"{value:016x}", component_id)
        for i, value, component_id in brute_force(read_stored_rows(small_dir))
    ]
    assert collect_multiset(queries.near_duplicate_groups(spark, small_dir)) == Counter(
        expected
    )


def test_bk_tree_search_returns_exactly_the_members_within_radius():
    trees = [
        generate_clustered_fingerprints(200, 1),
        generate_clustered_fingerprints(1, 2)[:1],
        generate_clustered_fingerprints(90, 1),
    ]
    members = np.concatenate(trees)
    sizes = np.array([*map(len, trees)])
    forest = bk_tree.BKForest(members, sizes, bk_tree.build_trees(members, sizes))
    assert len(set(forest.edges)) == len(members) - len(trees)
    actual = forest.search(members, np.repeat(np.arange(3), sizes), 3)
    pairs = ((a, b) for tree in trees for a in tree for b in tree)
    expected = [(a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= 3]
    assert Counter(zip(*actual.tolist())) == Counter(expected)


@pytest.mark.parametrize("n_shards, n_masks", [(1, 4), (1e6, 10), (1e9, 20)])
def test_any_three_bits_are_excluded_by_at_least_one_mask(n_shards, n_masks):
    masks = build_shard_masks(n_shards, 3)
    assert len(masks) == n_masks
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(bits) == 0 for mask in masks)


def test_skewed_shards_preserve_connected_components(spark, no_broadcast):
    fingerprints = generate_clustered_fingerprints(300, 3)
    fingerprints_df = create_small_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    roots = {
        value: min(members)
        for value, members in find_connected_components(fingerprints).items()
    }
    expected = Counter(pair for pair in roots.items() if pair[0] != pair[1])
    assert (
        collect_multiset(find_fingerprint_components(fingerprints_df, tree_size=8))
        == expected
    )


def test_splits_skewed_shard_without_losing_near_duplicate_pairs(spark):
    # Simulate near-duplicates by varying only a few bits, including the sign bit.
    rng = random.Random(8)
    variable_bits = [1 << bit for bit in range(3, 64, 4)]
    fingerprints = {
        signed(sum(b for b in variable_bits if rng.random() < 0.5)) for _ in range(1500)
    }
    sharded_df = create_small_df(
        spark, [(value, 0) for value in fingerprints], "fingerprint long, shard long"
    )
    rows = split_skewed_shards(sharded_df, max_distance=3, tree_size=8).collect()
    shards_by_fingerprint = defaultdict(set)
    for shard, value, _ in rows:
        shards_by_fingerprint[value].add(shard)
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= 3
    ]
    assert len(edges) > 1000 and all(
        shards_by_fingerprint[a] & shards_by_fingerprint[b] for a, b in edges
    )
    sizes = Counter(row.shard for row in rows)
    assert all(row.n_trees == -(-sizes[row.shard] // 8) <= 8 for row in rows)
    assert sum(size**2 for size in sizes.values()) < len(fingerprints) ** 2 / 5


def test_skips_shard_split_that_would_only_replicate_rows(spark):
    sharded_df = create_small_df(
        spark, [(value, 0) for value in range(64)], "fingerprint long, shard long"
    )
    result_df = split_skewed_shards(sharded_df, max_distance=7, tree_size=2)
    assert collect_multiset(result_df) == Counter((0, value, 32) for value in range(64))


def test_path_graph_converges_to_single_star(spark):
    nodes = random.Random(4).sample(range(30), 30)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    components_df = find_star_components(
        create_small_df(spark, edges, "high long, low long")
    )
    assert collect_multiset(components_df) == Counter(
        (node, 0) for node in range(1, 30)
    )


def test_handles_edge_case_rows(spark):
    docs_df = table(spark, edge_case_rows())
    expected = brute_force(edge_case_rows())
    actual = collect_multiset(
        find_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert actual == Counter(
        (i, signed(value), component_id) for i, value, component_id in expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    components = find_connected_components(value for _, value, _ in expected)
    component_ids = {
        frozenset(components[value]): component_id
        for _, value, component_id in expected
    }
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (component_id,) for component_id in component_ids.values()
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []

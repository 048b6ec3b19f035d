"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-tree search.

Two fingerprints within a small Hamming distance agree on most bit blocks, so they share a shard
for some combination of blocks (Manku, Jain and Das Sarma, 2007). Oversized shards are split again
in the same way, on the bits that vary among their members. Each shard is indexed in one or more
BK-trees, which only its own members probe. Sharding never loses a matching pair.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from isotherm.llm import bk_tree
from isotherm.llm.arrays import flatten_lists, lengths_to_offsets
from isotherm.llm.documents import coalesce_id, with_document_key, select_kept_documents
from isotherm.llm.runtime import (
    Batches,
    join_lookup,
    join_materialized_lookup,
    map_batches,
    get_utf8_texts,
)
from isotherm.llm.stars import find_local_components, find_star_components
from isotherm.operators.joins import skew_safe_join, spread
from isotherm.session import materialize

_HASH_SEED = 42
# Maximum (probe, node) pairs held in memory per search step, regardless of shard density.
_SEARCH_PAIRS = 1 << 20


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's SimHash and return ``doc_id, text_hash, fingerprint``.

    A fingerprint bit is set if it is set in over half of the text's shingle hashes. ASCII case is
    ignored. A text shorter than ``shingle_words`` is one shingle; one with no words hashes to zero.
    """

    def fingerprint_batches(batches: Batches):
        for batch in batches:
            packed = b"".join(
                _compute_simhash(text, shingle_words) for text in get_utf8_texts(batch)
            )
            yield [batch["doc_id"], batch["text_hash"], np.frombuffer(packed, "<i8")]

    return map_batches(
        with_document_key(documents),
        fingerprint_batches,
        "doc_id long, text_hash long, fingerprint long",
    )


def build_shard_masks(n_shards: float, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    More blocks produce more masks, each covering more bits. This picks the fewest blocks whose
    masks can address ``n_shards`` shards, up to three blocks per mask.
    """
    for blocks_per_mask in range(1, min(3, 64 - max_distance) + 1):
        n_blocks = max_distance + blocks_per_mask
        if 2 ** (64 * blocks_per_mask / n_blocks) >= n_shards:
            break
    blocks = [
        sum(1 << bit for bit in range(offset, 64, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, blocks_per_mask)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_bk_trees(batches: Batches):
    for batch in batches:
        members, sizes = flatten_lists(batch["members"])
        parents = bk_tree.build_trees(members, sizes).astype(np.int32)
        yield [
            *batch.columns,
            pa.ListArray.from_arrays(lengths_to_offsets(sizes), parents),
        ]


def _split_bits_round_robin(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across an array of ``n_blocks`` masks."""
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.getbit(bits, pos) == 1
    )
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def build_mask(block: Column) -> Column:
        block_positions = F.filter(
            positions, lambda _, index: index % n_blocks == block
        )
        return F.aggregate(
            block_positions,
            zero,
            lambda acc, pos: acc + F.call_function("shiftleft", one, pos),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_mask)


def split_skewed_shards(
    assignments: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Split shards while that lowers the search cost, and return ``shard, fingerprint, n_trees``.

    Search cost is at worst quadratic in shard size. A split assigns each member to one sub-shard
    per block of the shard's varying bits. Matching members agree on at least one of those blocks.
    """
    size = F.col("size")
    fingerprint = F.col("fingerprint")
    finished_shards = []
    varying_bits = F.bit_or(fingerprint).bitwiseXOR(F.bit_and(fingerprint))
    is_skewed = size > 2 * (max_distance + 1) * tree_size
    subshard_ids = F.transform(
        "masks", lambda mask: F.xxhash64("shard", mask, fingerprint.bitwiseAND(mask))
    )
    split_cost = F.sum(
        F.col("count").cast("double") * F.greatest("count", F.lit(tree_size))
    )
    while True:
        oversized_shards = (
            assignments.groupBy("shard")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter(size > tree_size)
            .select(
                "shard",
                size,
                _split_bits_round_robin(F.col("varying"), max_distance + 1).alias(
                    "masks"
                ),
            )
        )
        oversized_shards = materialize(oversized_shards, "crowded-shards")
        with_sizes = join_materialized_lookup(
            assignments, oversized_shards, ["shard"], "left"
        )
        if oversized_shards.filter(is_skewed).isEmpty():
            break
        candidates = with_sizes.filter(is_skewed).withColumn(
            "part", F.explode(subshard_ids)
        )
        subshard_counts = (
            candidates.groupBy("shard", size, "part").count().groupBy("shard", size)
        )
        shards_to_split = subshard_counts.agg(split_cost.alias("work")).filter(
            F.col("work") < F.pow(size, 2)
        )
        shards_to_split = materialize(shards_to_split.select("shard"), "split-shards")
        finished_shards.append(
            join_materialized_lookup(
                with_sizes, shards_to_split, ["shard"], "left_anti"
            )
        )
        reassigned = join_materialized_lookup(
            candidates, shards_to_split, ["shard"], "left_semi"
        )
        assignments = materialize(
            reassigned.select(fingerprint, F.col("part").alias("shard")), "shards"
        )
    n_trees = F.coalesce(F.ceil(size / tree_size), F.lit(1)).alias("n_trees")
    return reduce(DataFrame.unionByName, finished_shards, with_sizes).select(
        "shard", fingerprint, n_trees
    )


def _build_shard_trees(
    unique_fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Build BK-trees as ``shard, tree, members, parents`` for shards with multiple fingerprints."""
    masks = build_shard_masks(
        16 * unique_fingerprints.count() / tree_size, max_distance
    )
    shard_ids = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    assignments = unique_fingerprints.select(
        "fingerprint", F.explode(F.array(*shard_ids)).alias("shard")
    )
    tree_members = (
        split_skewed_shards(assignments, max_distance, tree_size)
        .groupBy(
            "shard",
            "n_trees",
            F.pmod(F.xxhash64("fingerprint"), "n_trees").alias("tree"),
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter((F.col("n_trees") > 1) | (F.size("members") > 1))
    )
    schema = "shard long, tree long, members array<long>, parents array<int>"
    return map_batches(tree_members.drop("n_trees"), _build_bk_trees, schema)


def _search_trees(batches: Batches, max_distance: int):
    """Yield edges that preserve the matches' connectivity, at most one per fingerprint per batch."""
    for batch in batches:
        members, sizes = flatten_lists(batch["members"])
        forest = bk_tree.BKForest(members, sizes, flatten_lists(batch["parents"])[0])
        probes, n_probes = flatten_lists(batch["probes"])
        tree_ids = np.repeat(np.arange(len(batch)), n_probes)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes[tree_ids]) // _SEARCH_PAIRS)) + 1
        )
        chunks = zip(np.split(probes, split_points), np.split(tree_ids, split_points))
        edges = [
            find_local_components(forest.search(*chunk, max_distance))
            for chunk in chunks
        ]
        yield find_local_components(np.concatenate(edges, axis=1))


def find_fingerprint_components(
    unique_fingerprints: DataFrame, max_distance: int = 3, tree_size: int = 2048
) -> DataFrame:
    """Return ``fingerprint, root`` for each distinct fingerprint connected to a smaller one.

    Each tree holds up to roughly ``tree_size`` fingerprints. Trees are broadcast if their measured
    size allows, and otherwise shuffle-joined to their probes. If :func:`split_skewed_shards` leaves
    a shard with several trees, the members of each tree also probe the preceding trees.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    trees = materialize(
        _build_shard_trees(unique_fingerprints, max_distance, tree_size), "bk-trees"
    )
    target_tree = F.explode(F.sequence(F.lit(0), "tree")).alias("tree")
    probes = trees.select("shard", target_tree, F.col("members").alias("probes"))
    search_inputs = join_materialized_lookup(
        spread(probes, "shard", "tree"), trees, ["shard", "tree"]
    )
    search = partial(_search_trees, max_distance=max_distance)
    edges = map_batches(search_inputs, search, "high long, low long")
    return find_star_components(edges).toDF("fingerprint", "root")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, kept, text_hash`` for every row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, so null, empty
    and blank texts share a component. ``component_id`` is the smallest id in the component, or null
    if all its ids are null. One (id, text) pair per component is marked ``kept``, including any
    exact duplicates of that row. Sharing an id does not by itself connect rows. Other columns are
    ignored, and empty input produces empty output.
    """
    doc_fingerprints = materialize(
        fingerprints(documents, shingle_words), "fingerprints"
    )
    sort_key = F.struct(coalesce_id().alias("doc"), "text_hash", "doc_id")
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )
    roots = find_fingerprint_components(unique_fingerprints, max_distance, tree_size)
    with_roots = unique_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    labels = join_lookup(with_roots.drop("first"), representatives, ["root"]).drop(
        "root"
    )
    return skew_safe_join(
        doc_fingerprints, materialize(labels, "labels"), ["fingerprint"]
    ).select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` component, with all columns unchanged."""
    return select_kept_documents(
        documents, find_near_duplicates(documents, shingle_words, max_distance)
    )

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.session import materialize


def _random_priority(node_col: str, seed: int) -> Column:
    """Return a struct that sorts nodes by seeded hash, breaking ties by node id."""
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("draw"), F.col(node_col).alias("node")
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: itself or a neighbour, whichever has the lowest hash."""
    min_priority = F.least(
        _random_priority("a", seed), _random_priority("b", seed)
    ).alias("lot")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), min_priority)
    return endpoints.groupBy("node").agg(F.min("lot").getField("node").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    leader_cols = ("leader_a", "leader_b")
    contracted = edges.filter(F.col("leader_a") != F.col("leader_b"))
    return contracted.select(
        F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every endpoint of the undirected ``a, b`` edges.

    Each component is labelled with one of its node ids. Every iteration merges neighbours and
    shrinks the graph by a constant factor, so a chain of n nodes takes about log n iterations and
    the total cost is a small multiple of the first iteration's.
    """
    leader_mappings = []
    while not edges.isEmpty():
        leader_mappings.append(
            materialize(_elect_leaders(edges, seed=len(leader_mappings)), "leaders")
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]), "edges")
    # Propagate labels from the last iteration back to the first to limit skew: each join key
    # matches only the nodes assigned directly to that leader rather than a whole component.
    labels = edges.toDF("node", "component")
    for leaders in reversed(leader_mappings):
        labels = leaders.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels

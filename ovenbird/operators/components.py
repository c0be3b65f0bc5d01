"""Connected components of a large graph, as alternating star contractions.

The large-star / small-star algorithm (Kiveris, Lattanzi, Mirrokni, Rastogi
and Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC
2014) converges in O(log^2 n) rounds whatever the graph's diameter, and each
round is two aggregates and two joins.  At the end every node points at the
smallest node of its component.  Each round is checkpointed to the shared
folder so lineage stays short and a lost executor recomputes one round, not
the whole loop.

The smallest neighbours are checkpointed before they are joined back: the join
then shuffles both sides itself, and adaptive execution can split a node that
very many edges share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.session import spread


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _normalise(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller), without loops or repeats."""
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of a node to the node's
    smallest neighbour (itself included)."""
    both = _both_ways(edges)
    mins = spread(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    out = both.where(F.col("v") > F.col("u")).join(mins, "u") \
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalise(out)


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them.
    ``edges`` are (larger, smaller) pairs."""
    mins = spread(edges.groupBy("a").agg(F.min("b").alias("m")))
    out = edges.join(mins, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
        .unionByName(mins.select("a", F.col("m").alias("b")))
    return _normalise(out)


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free checksum of distinct edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: ``node, component`` where
    ``component`` is the component's smallest node.  ``edges`` has columns
    ``a`` and ``b`` (undirected, comparable keys).  Rounds go on until one
    changes nothing."""
    current = spread(_normalise(edges))
    before, now = None, _fingerprint(current)
    while now != before:
        current = spread(small_star(spread(large_star(current))))
        before, now = now, _fingerprint(current)
    # Converged: every edge joins a node to its component's smallest node.
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionByName(centres)


def star_edges(df: DataFrame, node: str, key: str) -> DataFrame:
    """Edges linking every node sharing a non-empty ``key`` to the group's
    smallest node: one edge per member, never all pairs.  A key that very many
    nodes share is split between tasks."""
    members = df.where(F.col(key).isNotNull() & (F.col(key) != "")) \
        .select(F.col(node).alias("_n"), F.col(key).alias("_k"))
    hubs = members.groupBy("_k").agg(F.min("_n").alias("_hub"), F.max("_n").alias("_last"))
    hubs = spread(hubs.where(F.col("_hub") != F.col("_last")).select("_k", "_hub"))
    return (members.join(hubs, "_k").where(F.col("_n") != F.col("_hub"))
            .select(F.col("_n").alias("a"), F.col("_hub").alias("b")))

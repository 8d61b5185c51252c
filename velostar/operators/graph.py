"""Connected components of an edge list, by alternating large-star and small-star rounds.

The rounds (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) converge in O(log^2 n) rounds to stars centred on each component's
smallest node.  Each round is two aggregates and two joins keyed by node, and
the edge list is checkpointed every round so lineage stays short.

In the final stars a component's smallest node is a neighbour of every other
member, so its key is hot.  Joins on a node are therefore salted: the edges of
one node spread over ``SALTS`` keys, and the one-row-per-node side is repeated
for each salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 8


def _with_smallest(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Attach ``m`` of ``smallest (src, m)`` to every edge of that ``src``."""
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("dst"), F.lit(SALTS)).cast("int"))
    repeated = smallest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(repeated, ["src", "salt"]).drop("salt")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood (u included)."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    m = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        _with_smallest(both.where(F.col("dst") > F.col("src")), m)
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    m = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    linked = _with_smallest(oriented, m).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = m.select("src", F.col("m").alias("dst"))
    return linked.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Row count and order-free hash of a duplicate-free edge list: equal digests mean no change."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges (src, dst)`` to the smallest node of its component.

    Returns ``(node, component)`` for nodes that have at least one edge to
    another node.  Node values must be comparable (strings or numbers).
    """
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    before, now = None, _digest(current)
    while now != before and now[0]:
        current = _small_star(_large_star(current)).checkpoint()
        before, now = now, _digest(current)
    # In the final stars every node points at its component's smallest node.
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return members.unionByName(roots.distinct())

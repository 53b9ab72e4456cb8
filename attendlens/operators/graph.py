"""Connected components of large graphs with DataFrame joins and aggregates.

The alternating large-star / small-star method (Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014) rewires edges so
each component becomes a star around its smallest node, in O(log^2 n) rounds.  A round is a
map-side-combined ``min`` per node and a join; no round ever lists all pairs of a group, so a
hub with millions of neighbours costs edges, not squares.  Edges are checkpointed to the
shared checkpoint folder every round to keep lineage short and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.sources.outputs import checkpoint_dir


def _normalised(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u > v, no self loops, no repeats."""
    return (
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        edges.select(F.col("v").alias("a"), F.col("u").alias("b"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour-or-self."""
    n = _both_ways(edges)
    m = n.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return _normalised(n.join(m, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smaller = _both_ways(edges).where(F.col("b") < F.col("a"))
    m = smaller.groupBy("a").agg(F.min("b").alias("m"))
    spokes = smaller.join(m, "a").select(F.col("b").alias("u"), F.col("m").alias("v"))
    centre = m.select(F.col("a").alias("u"), F.col("m").alias("v"))
    return _normalised(spokes.unionByName(centre))


def star_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges`` (u, v: BIGINT).

    ``component`` is the smallest node of the node's connected component.
    """
    checkpoint_dir(edges.sparkSession)
    current = _normalised(edges).checkpoint(eager=True)
    size = current.count()
    while True:
        # Checkpointing each half-round keeps every plan small: a star step refers to its
        # input several times, so unchecked plans grow geometrically round after round.
        widened = _large_star(current).checkpoint(eager=True)
        nxt = _small_star(widened).checkpoint(eager=True)
        nxt_size = nxt.count()
        if nxt_size == size and nxt.join(current, ["u", "v"], "left_anti").isEmpty():
            current = nxt
            break
        current, size = nxt, nxt_size
    # Each component is now a star: every edge joins a node to its component's smallest node.
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return leaves.unionByName(centres)

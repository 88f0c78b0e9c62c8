"""Connected components as Spark joins, by alternating star contraction.

Each round turns the links into stars around the smallest node in reach: first every node passes its
smallest neighbour on to its larger neighbours, then to its smaller ones. Whatever the order of
the ids, chains shrink by a constant factor a round, so the number of rounds grows with the logarithm
of the longest chain. Rounds repeat until only stars are left, and each one is checkpointed to keep the
plan short. No node list is gathered in one place: a round is grouped minimums and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.session import checkpoint_root


def _stars(links: DataFrame) -> DataFrame:
    """One round over links (node, to) with to < node; the result has the same components."""
    both = links.select("node", "to").union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    outward = both.join(least, "node").where(F.col("to") > F.col("node"))
    outward = outward.select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct()
    least = outward.groupBy("node").agg(F.min("to").alias("least"))
    inward = outward.join(least, "node").where(F.col("to") != F.col("least")).select(F.col("to").alias("node"), F.col("least").alias("to"))
    return inward.union(least.select("node", F.col("least").alias("to"))).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether the links are stars: every node has one link at most, and none leads to a node that has one."""
    ends = links.select("node", F.lit(1).alias("own"), F.lit(0).alias("met")).union(links.select("to", F.lit(0), F.lit(1)))
    counts = ends.groupBy("node").agg(F.sum("own").alias("own"), F.max("met").alias("met"))
    return counts.where("own + met > 1 and own > 0").isEmpty()


def link_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has a link.

    ``links``: two columns of one orderable type, a link per row in either direction; repeated
    links, links of a node to itself and NULLs do no harm. Returns ``node`` and ``component`` for
    the nodes linked with another one.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct().checkpoint()
    while not _settled(stars):
        stars = _stars(stars).checkpoint()
    members = stars.select("node", F.col("to").alias("component"))
    return members.union(stars.select("to", "to").distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, where nodes that share a key are linked.

    ``nodes``: one column ``node`` (distinct, non-NULL). ``edges``: ``node`` and ``key``. Returns
    ``node`` and ``component``. Keys with a single node never enter the rounds.
    """
    shared = edges.where(F.col("key").isNotNull() & F.col("node").isNotNull()).groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
    links = edges.join(shared.where("hub < last"), "key").select("node", "hub")
    found = link_components(links)
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))

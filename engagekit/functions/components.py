"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.session import Scratch


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node that has an edge to another node with the smallest
    node of its component: (node, component).

    Alternates two steps on the edge table until it no longer changes.  In
    the first, every node ties its larger neighbours to the smallest node it
    knows; in the second, it ties its smaller neighbours and itself to the
    smallest of them.  Each component ends as a star around its smallest node.
    The number of steps grows with the logarithm of the longest path, and the
    loop has no other end than the finished answer.

    The smallest neighbours are a partial aggregate, stored before they are
    joined back, so adaptive execution can split the join at a node with very
    many edges.  NULL nodes and self-edges are ignored.  Without edges the
    result is empty."""
    scratch = Scratch(edges.sparkSession, "components")

    def tie(pairs: DataFrame, to: DataFrame) -> DataFrame:
        return pairs.join(to, "u").select(F.greatest("v", "to").alias("u"), F.least("v", "to").alias("v"))

    def settled(pairs: DataFrame) -> DataFrame:
        return scratch.keep(pairs.where(F.col("u") != F.col("v")).distinct())

    x, y = F.col(a), F.col(b)
    now = settled(edges.select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).where(x.isNotNull() & y.isNotNull()))
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, old = state, now
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = scratch.keep(both.groupBy("u").agg(F.least("u", F.min("v")).alias("to")))
        large = settled(tie(both.where(F.col("v") > F.col("u")), least))
        scratch.drop(least, old)
        least = scratch.keep(large.groupBy("u").agg(F.min("v").alias("to")))
        own = least.select("u", F.col("to").alias("v"))
        now = settled(tie(large, least).unionByName(own))
        scratch.drop(least, large)
    roots = now.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)

"""Connected components of a graph given as an edge table.

Every round makes two steps. The large-star step links each node's larger
neighbours to its smallest neighbour; the small-star step links its smaller
neighbours, and itself, to the smallest. Both keep what is connected
connected, and the edges end as one star per component whose centre is the
smallest node. The number of rounds grows with the logarithm of the graph's
size, not with the length of its longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.session import reliable_checkpoint


def _star_step(links: DataFrame) -> DataFrame:
    """One large-star step, then one small-star step, over edges (hi, lo) with hi > lo."""
    both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("_least"))
    large = both.join(least, "hi").where(F.col("lo") > F.col("hi")) \
        .select(F.col("lo").alias("hi"), F.col("_least").alias("lo")).repartition("hi").distinct()
    least = large.groupBy("hi").agg(F.min("lo").alias("_least"))
    moved = large.join(least, "hi").where(F.col("lo") != F.col("_least")) \
        .select(F.col("lo").alias("hi"), F.col("_least").alias("lo"))
    return moved.unionByName(least.withColumnRenamed("_least", "lo")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node is either a centre or linked to exactly one."""
    ends = links.select(F.col("hi").alias("node"), F.lit(1).alias("up")).unionByName(
        links.select(F.col("lo").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("low")) \
        .where("up > 1 OR (up = 1 AND low = 0)").isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of `edges`; component is the smallest node reachable.

    Edges are undirected and may repeat. Edges with a null end are ignored. A
    node linked only to itself is its own component.
    """
    a, b = F.col(src), F.col(dst)
    pairs = edges.where(a.isNotNull() & b.isNotNull()) \
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    pairs = reliable_checkpoint(pairs)
    links = pairs.where("hi != lo")
    while not _settled(links):
        links = reliable_checkpoint(_star_step(links))
    centres = pairs.select(F.col("lo").alias("node")).unionByName(pairs.select(F.col("hi").alias("node"))).distinct()
    return centres.join(links.withColumnRenamed("hi", "node"), "node", "left") \
        .select("node", F.coalesce("lo", "node").alias("component"))

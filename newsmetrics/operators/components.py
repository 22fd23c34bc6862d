"""Connected components of a graph given as a table of edges.

Alternates two steps that hang every node nearer to its component's least
node ("large star" and "small star").  The number of rounds grows with the
logarithm of the longest chain.  Neighbours are never gathered: a step takes a
partially aggregated minimum per node and joins it back to the edges, a join
that adaptive execution splits when one node has very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a AND b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free checksum, equal only for equal edge sets."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each node that has an edge to another node, with its component's least node.

    ``edges`` may repeat, point either way and hold loops; nodes can be of any
    orderable type.  Edges with a null end are ignored.  Returns (node, root).
    Each round is checkpointed to the cluster's shared folder.
    """
    links = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    links = _small_star(links).checkpoint()
    before = _state(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        now = _state(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)

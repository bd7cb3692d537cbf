"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node of each node's component, as (node, component).

    ``edges`` has a and b, both long. Nodes are pulled to the least node they know in
    alternating large and small stars until nothing moves, which takes few rounds for any
    shape of graph. No step gathers the neighbours of a node: their minimum is aggregated
    before the shuffle. Each round is stored, so losing an executor costs one round.
    """
    links = cut_lineage(edges.select("a", "b").filter("a != b").distinct(), "links")
    state = None
    while True:
        links = cut_lineage(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))


def _large_star(links: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the least of node and neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Join a node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).filter("a != b").distinct()

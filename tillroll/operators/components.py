"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named after its smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its smallest one, then its
    smaller neighbours. The number of edges never grows, and the rounds grow with the logarithm of the nodes.
    """
    a, b = F.col("a"), F.col("b")
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().transform(checkpointed)
    state = None
    while True:
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(b.alias("a"), F.col("least").alias("b")).where(a != b)
        edges = smaller.union(least.select("a", F.col("least").alias("b"))).distinct().transform(checkpointed)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(b.alias("node")).distinct()
    return edges.select(a.alias("node"), b.alias("component")).union(roots.select("node", F.col("node").alias("component")))

"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.tables import stored


def _nearest(links: DataFrame) -> DataFrame:
    """``links`` (u, v), each with ``low``: the smallest of u and all its neighbours.

    The join key is wrapped in a struct so that both sides are shuffled for
    the join itself: Spark splits a hot node's rows only then.
    """
    low = links.groupBy("u").agg(F.min("v").alias("low"))
    low = low.select(F.struct("u").alias("node"), F.least("u", "low").alias("low"))
    return links.withColumn("node", F.struct("u")).join(low, "node").drop("node")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``u``, ``v``).

    ``component`` is the smallest node reachable. Alternates two steps until
    nothing changes: every node hands its larger neighbours to its smallest
    neighbour, then its smaller ones. Each step keeps at most as many edges as
    before and the number of rounds grows with the logarithm of the longest
    path. Self-loops and repeated edges are allowed, null ends are ignored,
    and no edges give no rows.
    """
    edges = stored(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        near = _nearest(larger)
        smaller = near.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            near.select("u", F.col("low").alias("v"))
        )
        edges = stored(smaller.where("u != v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )

"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.session import materialize


def _with_neighbour_minimum(edges: DataFrame) -> DataFrame:
    """Each edge (node, neighbour) with the smallest of the node and its neighbours."""
    smallest = edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    return edges.join(smallest, "node").withColumn("smallest", F.least("smallest", "node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (node, neighbour); root is the smallest node it reaches.

    Large-star and small-star steps alternate until nothing changes, which
    takes a number of passes logarithmic in the longest path. Every pass is
    written to the shared folder, so a lost executor costs one pass at most.
    Self loops and repeated edges are allowed; nulls take no part. An edge
    table without rows gives no rows.
    """
    edges = materialize(edges.where("node <> neighbour").distinct(), "component-edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
        large = (
            _with_neighbour_minimum(both)
            .where("neighbour > node")
            .select(F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour"))
            .distinct()
        )
        small = _with_neighbour_minimum(large)
        edges = materialize(
            small.select(F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour"))
            .unionByName(small.select("node", F.col("smallest").alias("neighbour")))
            .where("node <> neighbour")
            .distinct(),
            "component-edges",
        )
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "neighbour").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select("node", F.col("neighbour").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())

"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the smallest v of each u.

    The minimum is combined before the shuffle, dealt anew and joined back, so
    Spark can split a node with very many edges among tasks.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("least")).repartition("least", "u")
    return edges.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of edges (u, v); component is the smallest node reachable.

    Alternates two rewrites that keep components: every node's larger neighbours,
    then its smaller ones, are linked to the smallest neighbour instead.  The
    edges end as stars around each component's smallest node after a number of
    rounds that grows with the logarithm of the longest path.  Loops, repeated
    edges and edges with a null end are ignored.
    """
    edges = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .filter("u > v").distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).filter("v > u").select(
            F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        small = _with_smallest(large)
        small = small.filter("v > least").select(F.col("v").alias("u"), F.col("least").alias("v")).union(
            small.select("u", F.col("least").alias("v"))).distinct()
        edges = stored(small, "components")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

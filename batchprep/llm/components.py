"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchprep.llm.common import join_lookup, materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For edges (``a``, ``b``): every ``b`` linked to the smallest of ``a`` and its neighbours."""
    smallest = materialize(
        edges.groupBy("a").agg(F.min("b").alias("least_b"), F.count(F.lit(1)).alias("n")), "component-minima"
    )
    joined = join_lookup(edges, smallest, "a", "n")
    return joined.withColumn("root", F.least("a", "least_b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node (``component``) for every ``node`` on an edge (``a``, ``b``).

    A pass first links the larger neighbours of every node to the smallest node
    around it, then does the same for its smaller neighbours. Passes stop when
    nothing changes, after about log2 of the longest chain. Nodes with very many
    neighbours do not gather in one task. Loops and repeated edges are harmless.
    """
    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = materialize(edges.where("a <> b").select(*down).distinct(), "component-edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        wide = materialize(wide.distinct(), "component-edges")
        near = _to_smallest(wide)
        links = near.select("a", F.col("root").alias("b")).unionByName(near.select(F.col("b").alias("a"), F.col("root").alias("b")))
        edges = materialize(links.where("a <> b").distinct(), "component-edges")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

"""Connected components of an edge table, without gathering any node's neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpace.llm.tables import written


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def _towards_smallest(edges: DataFrame, to: str) -> DataFrame:
    """Link the larger (``to`` = "larger") or all smaller neighbours of each node to its smallest neighbour."""
    if to == "larger":
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    near = edges.join(least, "a")
    if to == "larger":
        linked = near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = near.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        linked = linked.unionByName(least.select("a", F.col("least").alias("b")))
    return linked.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots; the root is the smallest node.

    Each step links neighbours to the smallest node in reach (large star, then small star), which
    needs a number of steps in the order of the logarithm of the number of nodes.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "edges")
    seen = _checksum(edges)
    while seen[0]:
        edges = written(_towards_smallest(_towards_smallest(edges, "larger"), "smaller"), "edges")
        now = _checksum(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

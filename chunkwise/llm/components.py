"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.text import written


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them all.

    ``edges`` are (u, v); the smallest neighbour is found by partial
    aggregation, so a node with very many edges is no bottleneck.
    """
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = edges.join(least, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))))
    return linked.select(F.col("col.v").alias("u"), F.col("col.m").alias("v")).where("u > v").distinct()


def _unsettled(edges: DataFrame) -> bool:
    """Whether some node has two parents or some parent has a parent."""
    twice = edges.groupBy("u").count().where("count > 1").select("u")
    return not twice.union(edges.select("v").distinct().join(edges.select(F.col("u").alias("v")), "v", "left_semi")).isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with an edge.

    ``edges`` has two columns of ids.  Rounds alternate between looking at all
    neighbours and at smaller ones only; trees get flatter each time, until
    every node points to its component's smallest.  Each round is a table in
    the shared scratch folder.
    """
    u, v = edges.columns
    now = written(edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u > v").distinct(), "edges")
    while _unsettled(now):
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        now = written(_to_smallest(_to_smallest(both)), "edges")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the component's smallest node.

    Each round links the larger neighbours of a node, then its smaller ones, to the
    smallest node near it, until every node hangs on its root.  A node's neighbours are
    only ever reduced to a minimum or joined one by one, never gathered in one place.
    """
    edges = saved(edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not _hangs_on_roots(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        near = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.filter("v > u").join(near, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        near = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = saved(edges.join(near, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .unionByName(near.select("u", F.col("m").alias("v"))).distinct())
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct())


def _hangs_on_roots(edges: DataFrame) -> bool:
    """Whether each larger node ``u`` has one edge and none of the smaller ones ``v`` is itself a ``u``."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not nodes.agg(F.count_if((F.col("up") > 1) | (F.col("up") > 0) & (F.col("down") > 0))).first()[0]

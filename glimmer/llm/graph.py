"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.settings import materialize as saved


def components(edges: DataFrame) -> DataFrame:
    """The nodes of ``edges`` (a, b: long) with a label that connected nodes share: (node, root).

    Every round sends each node to the one within two steps that comes first
    in an order drawn anew for the round, and replaces the edges by those
    between the nodes so reached.  Stars and dense groups end after one
    round, and chains shrink by a constant share.  A hub's edges are only
    compared, never gathered in a list.
    """
    edges = saved(edges.select("a", "b").where("a <> b").distinct())
    steps = []
    while not edges.isEmpty():
        near = edges.union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b")).toDF("a", "b")
        first = near.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", F.lit(len(steps))).alias("h"), "b")).alias("first"))
        second = near.join(first.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("first").alias("first"))
        step = saved(second.select(F.col("a").alias("node"), F.col("first.b").alias("root")))
        steps.append(step)
        edges = saved(
            edges.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct()
        )
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[0]
    for step in steps[1:]:
        found = found.join(step.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return found

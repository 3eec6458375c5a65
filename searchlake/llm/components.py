"""Connected components of a graph whose edges and labels stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.session import materialize

JUMPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; component is the smallest node reached.

    Each pass points every node at its smallest neighbour, follows those pointers
    a few steps, and replaces nodes by where they point; edges inside a merged
    group vanish. Passes grow with the logarithm of the longest path. Self-loops
    and repeated edges are allowed; an empty graph gives an empty result.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct() \
        .withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        points = materialize(both.groupBy(F.col("a").alias("node"))
                             .agg(F.least(F.col("node"), F.min("b")).alias("to")), "pointers")
        for _ in range(JUMPS):
            ahead = points.select(F.col("node").alias("to"), F.col("to").alias("further"))
            points = points.join(ahead, "to", "left").select("node", F.coalesce("further", "to").alias("to"))
        points = materialize(points, "pointers")
        labels = materialize(
            labels.join(points.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("to", "component").alias("component")), "labels")
        left, right = points.toDF("a", "to_a"), points.toDF("b", "to_b")
        edges = materialize(edges.join(left, "a").join(right, "b").where("to_a <> to_b")
                            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "edges")
    return labels

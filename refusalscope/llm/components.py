"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refusalscope.llm.rows import stored


def _follow(parents: DataFrame) -> DataFrame:
    """Point every node at the end of its chain of parents, doubling the step each time."""
    while True:
        onward = parents.select(F.col("node").alias("parent"), F.col("parent").alias("onward"))
        if parents.join(onward, "parent", "left_semi").isEmpty():
            return parents
        parents = stored(
            parents.join(onward, "parent", "left").select("node", F.coalesce("onward", "parent").alias("parent")),
            "component-parents",
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that has a smaller node in its component.

    ``edges`` has the columns ``a`` and ``b``. A root is the smallest node of its
    component; roots and nodes without edges are not listed. Each round every
    node joins its smallest neighbour, and the edges between the merged nodes go
    on to the next, so that rounds grow with the logarithm of the longest chain.
    """

    def normal(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()

    edges = stored(normal(edges), "component-edges")
    merged = []
    while not edges.isEmpty():
        parents = _follow(stored(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent")), "component-parents"))
        merged.append(parents)
        of_a = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        of_b = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        edges = stored(
            normal(
                edges.join(of_a, "a", "left")
                .join(of_b, "b", "left")
                .select(F.coalesce("pa", "a").alias("a"), F.coalesce("pb", "b").alias("b"))
            ),
            "component-edges",
        )
    if not merged:
        return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
    roots = merged.pop().select("node", F.col("parent").alias("root"))
    while merged:
        later = roots.select(F.col("node").alias("parent"), "root")
        roots = roots.unionByName(
            merged.pop().join(later, "parent", "left").select("node", F.coalesce("root", "parent").alias("root"))
        )
    return roots

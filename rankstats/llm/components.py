"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankstats.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links``, which has the columns ``a, b``.

    The component is its smallest node. In each round every node points to its smallest neighbour, chains of
    pointers are followed to their ends, and links are carried over to the ends they lead to. At least half
    of the nodes that still have links drop out each time, so rounds grow with the logarithm of the graph.
    No task needs the neighbours of a node together. Nodes must not be null.
    """
    links = stored(links.filter("a != b").distinct(), "links")
    found = None
    while found is None or links.take(1):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        points = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("b")), "pointers")
        moved = True
        while moved:
            further = points.select(F.col("a").alias("b"), F.col("b").alias("c"))
            jumped = stored(points.join(further, "b").select("a", F.col("c").alias("b"), (F.col("b") != F.col("c")).alias("moved")), "pointers")
            moved = bool(jumped.filter("moved").take(1))
            points = jumped.select("a", "b")
        if found is None:
            found = points
        else:
            last = points.select(F.col("a").alias("b"), F.col("b").alias("c"))
            found = found.join(last, "b", "left").select("a", F.coalesce("c", "b").alias("b"))
            found = stored(found, "components")
        ends_a = points.select("a", F.col("b").alias("to_a"))
        ends_b = points.select(F.col("a").alias("b"), F.col("b").alias("to_b"))
        carried = links.join(ends_a, "a").join(ends_b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        links = stored(carried.filter("a != b").distinct(), "links")
    return found.select(F.col("a").alias("node"), F.col("b").alias("component"))

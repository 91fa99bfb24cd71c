"""Connected components of links between 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (``a``, ``b``), as ``node`` and ``component``.

    In each round every node joins its smallest neighbour and the graph shrinks
    to the nodes joined.  Node ids must be hashes: on random ids the number of
    rounds grows with the logarithm of the longest path.
    """
    edges = edges.select("a", "b").where("a != b").distinct()
    found = None
    while True:
        edges = stored(edges, "edges")
        if edges.isEmpty():
            break
        both = edges.union(edges.select("b", "a"))
        joined = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "joined")
        if found is None:
            found = joined.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            step = joined.select(F.col("a").alias("component"), "to")
            found = found.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        edges = (
            edges.join(joined, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
            .join(joined, "a").select(F.col("x").alias("a"), F.col("to").alias("b"))
            .where("a != b").distinct()
        )
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found

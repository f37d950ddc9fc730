"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.llm.storage import stored


def _stars(edges: DataFrame, smaller: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them.

    With ``smaller``, only a node's smaller neighbours and the node itself
    move; otherwise only its larger ones.  Either way the graph keeps its
    components, and no list of neighbours is ever gathered.
    """
    if not smaller:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Edges run from a node (b) to a neighbour (a); least: the smallest of the node and its neighbours.
    least = edges.groupBy("b").agg(F.least(F.min("a"), "b").alias("least"))
    near = edges.join(least, "b")
    moved = near.select(F.col("least").alias("a"), F.col("a").alias("b"))
    moved = moved.union(least.select(F.col("least").alias("a"), "b")) if smaller else moved.where(near["a"] > near["b"])
    return moved.where("a < b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b, with a < b).

    Returns node and component, the smallest node it is connected with.
    Alternates two star operations until nothing changes: a number of rounds
    that grows with the logarithm of the longest path.
    """
    edges = stored(edges.select("a", "b").distinct(), "edges")
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).head()
        if summary == state:
            break
        state = summary
        edges = stored(_stars(_stars(edges, smaller=False), smaller=True), "edges")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())

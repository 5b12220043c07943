"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecgframe.llm.storage import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest of its ``b`` as column ``m``, beside every ``b``.

    The minimum is taken before the shuffle, so a node with very many edges
    costs one row per task there."""
    return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("m")), "a")


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of the undirected edges (a, b), each with the smallest node it reaches.

    Returns (node, root) for every node that has an edge to another one. Each
    round first ties the larger neighbours of every node to its smallest
    neighbour, then the smaller ones; the number of rounds grows with the
    logarithm of the longest path. Rounds are written to the shared folder.
    Self-loops, repeated edges and rows with a null end change nothing.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "edges")
    before = _state(edges)
    while before[0]:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_to_smallest(both).filter("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        smaller = _to_smallest(larger)
        edges = stored(smaller.select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").filter("a <> b").distinct(), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    # Every edge now leads from a node to the root of its component.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

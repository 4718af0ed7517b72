"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the node's smallest neighbour (or itself)."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    siblings = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return siblings.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest id that each node of ``edges`` (a, b) can reach.

    Alternates two star-forming steps until the edges no longer change, which
    takes a number of passes that grows with the logarithm of the node count.
    Minima are combined before shuffles, so a node with very many neighbours
    is not gathered in one task.  Loops, repeated edges and NULL ends are
    ignored; an empty table gives an empty result.
    """
    checkpoint_dir(edges.sparkSession)
    seen = None
    edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    while True:
        edges = _to_smallest_below(_to_smallest_neighbour(edges)).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b")).distinct())
        seen = now

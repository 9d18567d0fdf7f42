"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: (node, root).

    `links` has two columns of one comparable type. Alternates two steps that
    tie each node's larger, then its smaller neighbours to the smallest one,
    until every edge points at its component's root; the number of rounds
    grows with the logarithm of the component size. Each step is an aggregate
    and a join, so a node with very many links needs no task of its own.
    Null or self links are ignored.
    """
    a, b = links.columns
    edges = stored(_edges(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "component-edges")
    seen = None
    while (state := _state(edges)) != seen and state[0]:
        seen = state
        edges = stored(_small_star(_large_star(edges)), "component-edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct()
    )


def _edges(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller node."""
    larger, smaller = F.greatest("u", "v"), F.least("u", "v")
    return edges.where("u != v").select(larger.alias("u"), smaller.alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to its smallest neighbour or itself."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return _edges(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    tied = edges.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return _edges(tied.union(least))


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum of them, to see whether a round changed any."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

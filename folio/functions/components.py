"""Connected components of an edge table, as repeated joins and minimums.

Every round links each vertex to the smallest neighbour it knows (first from
the larger side, then from the smaller side), which turns each component into
a star around its smallest vertex in a number of rounds that grows with the
logarithm of its size. Minimums combine before the shuffle, so a vertex with
very many edges is no hot spot, and each round is written as a table, so a
lost executor never replays the earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(vertex, component)`` for every vertex that has an edge to another one.

    ``component`` is the smallest vertex that can be reached. Edges may be
    repeated and may point either way; self-loops and edges with a NULL end
    are ignored, and an empty edge table gives an empty result.
    """
    low, high = F.least(left, right), F.greatest(left, right)
    links = materialize(
        edges.filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .select(high.alias("v"), low.alias("u")).distinct(), "components")
    state = _fingerprint(links)
    while True:
        links = materialize(_small_star(_large_star(links)), "components")
        following = _fingerprint(links)
        if following == state:
            break
        state = following
    roots = links.select(F.col("u").alias("vertex")).distinct()
    return (links.select(F.col("v").alias("vertex"), F.col("u").alias("component"))
            .unionByName(roots.withColumn("component", F.col("vertex"))))


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free checksum, equal only when nothing changed."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each vertex to its smallest neighbour."""
    both = links.select(F.col("v").alias("at"), F.col("u").alias("to")).unionByName(
        links.select(F.col("u").alias("at"), F.col("v").alias("to")))
    lowest = both.groupBy("at").agg(F.min("to").alias("low"))
    return (both.filter("to > at").join(lowest, "at")
            .select(F.col("to").alias("v"), F.least("low", "at").alias("u")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("v").agg(F.min("u").alias("low"))
    moved = links.join(lowest, "v").filter("u != low").select(F.col("u").alias("v"), F.col("low").alias("u"))
    return moved.unionByName(lowest.select("v", F.col("low").alias("u"))).distinct()

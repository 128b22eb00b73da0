"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or its other) neighbours to the smallest one around it.

    ``edges`` have a > b.  Minima are aggregated before the shuffle and joined
    back, so a node with very many neighbours is no group in one task.
    """
    if large:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        linked = both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        # The node itself joins the smallest one too.
        linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.withColumnRenamed("m", "b"))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes with an edge.

    ``edges`` has two columns of one integer type; direction, loops and repeated
    edges don't matter.  Each round is checkpointed, so a lost executor costs
    one round at most.
    """
    first, second = edges.columns
    now = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where(
        "a > b").distinct().checkpoint()
    state = _state(now)
    for _ in range(rounds):
        now = _star(_star(now, large=True), large=False).checkpoint()
        before, state = state, _state(now)
        if state == before:
            break
    else:
        raise RuntimeError("components did not settle")
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.bit_xor(F.xxhash64("b", "a"))).first())

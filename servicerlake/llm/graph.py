"""Connected components of a large graph, as repeated joins over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicerlake.operators.materialize import materialize


def _relink(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of every node to its least neighbour.

    The least neighbour comes from a partial aggregate and is joined back, so a
    node with very many neighbours is spread over tasks.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = both.join(least, "a")
    if upward:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return (linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b long); the component is its least node.

    Alternates the two relinking steps until the edges are stars around the least
    nodes; the number of turns grows with the logarithm of the graph.  Each turn
    is checkpointed, so a lost executor repeats one turn at most.  Edges with a
    null end or equal ends are ignored; an empty graph gives no rows.
    """
    stars = materialize(edges.select("a", "b").where("a <> b").distinct())
    state = None
    while True:
        stars = materialize(_relink(_relink(stars, True), False))
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state or not now[0]:
            break
        state = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

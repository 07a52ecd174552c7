"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.tables import checkpoint

#: Links that one task takes; fewer make no more tasks and files than they need.
LINKS_A_TASK = 100_000


def _with_least(edges: DataFrame, tasks: int) -> DataFrame:
    """Edges (a, b) with the least node next to ``a``, itself included, in at most so many tasks."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a").coalesce(tasks)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b), named by the component's smallest node.

    Each round replaces a node's links by links to its least neighbour; the number of rounds follows the
    logarithm of the longest chain.  Rounds end in reliable checkpoints.
    """
    edges = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 999_983)).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        tasks = 1 + state[0] // LINKS_A_TASK
        both = edges.coalesce(tasks).selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        large = _with_least(both, tasks).where("b > a AND b > m").selectExpr("b AS a", "m AS b")
        stars = _with_least(large, tasks).selectExpr("inline(array(struct(a, m AS b), struct(b AS a, m AS b)))")
        edges = checkpoint(stars.where("a > b").distinct())

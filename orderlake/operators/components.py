"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b): the smallest id reachable from it.

    Each round points every node at the neighbour that comes first in an
    order by hash and merges the two, which leaves a fraction of the nodes
    whatever the shape of the graph, so long chains take few rounds.  Only
    joins and partial aggregates run; a node with very many links is no
    group that one task must hold.
    """
    both = links.select("a", "b").where("a <> b")
    edges = stored(both.union(both.select("b", "a")).distinct(), "edges")
    nodes = stored(edges.select(F.col("a").alias("id"), F.col("a").alias("at")).distinct(), "nodes")
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def rank(column: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), column).alias("h"), F.col(column).alias("id"))

        first = edges.groupBy("a").agg(F.min(rank("b")).alias("b"))
        to = stored(first.select("a", F.least(rank("a"), F.col("b"))["id"].alias("to")), "merged")
        nodes = stored(nodes.join(to, nodes["at"] == to["a"], "left")
                       .select("id", F.coalesce("to", "at").alias("at")), "nodes")
        ends = to.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = stored(edges.join(to, "a").join(ends, "b").where("to <> to_b")
                       .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(), "edges")
    least = nodes.groupBy("at").agg(F.min("id").alias("component"))
    return nodes.join(least, "at").select("id", "component")

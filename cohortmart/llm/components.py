"""Connected components of a graph whose edges don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.llm.storage import discard, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is named by its smallest node.

    Alternates two steps until all components are stars: each node hands its larger neighbours, then its smaller ones, to the
    smallest node that it knows. Components turn into stars in about log(nodes) rounds. Minima combine before they are
    shuffled, and joins on a node with very many edges can be split. Rounds are stored, so a lost task redoes only its own.
    """
    edges = stored(edges.where("a != b").distinct(), "edges")
    while not _are_stars(edges):
        both = edges.unionAll(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = stored(larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "edges")
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        smaller = down.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        discard(edges)
        edges = stored(smaller.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct(), "edges")
        discard(down)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour only, or larger ones only."""
    ends = edges.selectExpr("a as node", "1 as up", "int(a < b) as down").unionAll(edges.selectExpr("b", "0", "1"))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()

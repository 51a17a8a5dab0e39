"""Connected components of a graph of links, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.session import materialize_counted


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``links`` ``(a, b)``.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are hung on the smallest neighbour.
    Each step keeps the components and flattens their trees, so the number of
    rounds grows with the logarithm of a component's width.
    """
    def measured(df: DataFrame):
        return materialize_counted(df, mark=F.coalesce(F.sum(F.xxhash64("a", "b") % 1_000_003), F.lit(0)))

    edges, seen = measured(links.where(F.col("a") != F.col("b"))
                           .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while seen["rows"]:
        before = (seen["rows"], seen["mark"])
        edges, seen = measured(_hang_smaller(_hang_larger(edges)))
        if (seen["rows"], seen["mark"]) == before:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(edges.select("b", "b")).distinct())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()

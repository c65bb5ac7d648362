"""Connected components of a graph given by its links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.tables import written


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node but the roots.

    `links` has long columns a and b. Alternating large-star and small-star
    rounds hang every node on ever smaller neighbours until each hangs on the
    root. A round aggregates before it shuffles and joins the result back, so a
    node with very many links is no bottleneck.
    """
    edges = written(spark, _downward(links), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = written(spark, _small_star(_large_star(edges)), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b")
    return moved.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct()

"""Connected components of a graph held as a table of links.

Links are rewired towards the smallest node in sight, alternately over all
neighbours and over the smaller ones, until every node of a component points
at its smallest.  Each pass is a grouping and a join, so that a node with very
many links costs no single task more than its share, and only counts reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.stage import materialize


def _towards_smallest(links: DataFrame) -> DataFrame:
    """``links`` as ``(a, b)`` with a > b; every larger neighbour of a node is linked to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("n"))
    return larger.join(least, "a").select(F.col("n").alias("a"), F.col("m").alias("b"))


def _among_smaller(links: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node itself, are linked to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` of every linked node; ``root`` is the smallest node of its component.

    Direction, order and repetition of links don't matter; links of a node to
    itself and links with a null end are ignored.
    """
    ends = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNotNull() & F.col(b).isNotNull())
    now = materialize(ends.filter(ends[2]).filter("a > b").select("a", "b").distinct(), "links")
    state = None
    while True:
        told = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if told == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = told
        now = materialize(_among_smaller(_towards_smallest(now).distinct()).distinct(), "links")

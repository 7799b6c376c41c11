"""Connected components of a table of links, with Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.common import materialise


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) with b the smallest neighbour that a, or the node between them, knows."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def _unfinished(links: DataFrame) -> bool:
    """Whether a node has several smaller neighbours, or both smaller and larger ones."""
    ends = (links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
            .unionAll(links.select(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger"))))
    return not (ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
                .where("smaller > 0 AND smaller + larger > 1").isEmpty())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (a, b).

    Alternates two steps until every node is linked to the smallest one of its component
    only: every node points its larger neighbours, then its smaller ones, to the smallest
    node it knows.  The number of steps grows with the logarithm of a component's length,
    and a node with very many links only appears as the key of a join.
    """
    current = materialise(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a > b").distinct())
    while _unfinished(current):
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_towards_smallest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = _towards_smallest(large)
        current = materialise(
            small.select("a", F.col("least").alias("b"))
            .unionAll(small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct())
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)

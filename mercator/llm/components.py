"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.llm.stored import stored


def connect(links: DataFrame) -> DataFrame:
    """id and least (the smallest id it is linked to, over any number of links) of every id in `links` (a, b) but the least ones.

    Each round hangs every vertex's larger neighbours, and then its smaller
    ones, on the smallest neighbour it knows. That only ever moves links, so
    their number stays bounded by the input's, and a vertex with very many
    links is reduced before the shuffle. The rounds grow with the logarithm of
    the graph's size. Links end at a smallest id once no id is both hung and
    hung upon.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        # Done when every id hangs on one other, on which nothing but such ids hang.
        hung = links.groupBy("a").agg(F.count("*").alias("n"))
        unfinished = links.join(hung.withColumnRenamed("a", "b").select("b"), "b", "left_semi").select("a").union(hung.where("n > 1").select("a"))
        if unfinished.isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("least"))
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(_hang(both, both.where("b > a")), "graph")
        links = stored(_hang(links, links), "graph")


def _hang(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link each b of `moved` (a, b), and a itself, to the smallest of a and its neighbours."""
    least = neighbours.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    far = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return far.union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()

"""Reference table of commodity codes, from the descriptions and categories that deliveries give them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.operators import admission as A

#: Texts that a code has one of, in the order in which they are counted.
TEXTS = ("commodity", "category")


def commodity_codebook(trades: DataFrame) -> DataFrame:
    """Most frequent description and category of every code, and how many different ones it has.

    They are chosen apart from each other; ties go to the text that is first in
    byte order. Lines are combined by code and text before the shuffle, so a code
    on a large share of all lines costs no task more than its different texts.
    """
    used = trades.filter(A.value_base("comm_code", *TEXTS))
    texts = F.posexplode(F.array(*TEXTS)).alias("kind", "text")
    counts = used.select("comm_code", texts).groupBy("comm_code", "kind", "text").agg(F.count(F.lit(1)).alias("n"))

    def of(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == TEXTS.index(kind), value)

    def usual(kind: str) -> Column:
        return F.min(of(kind, F.struct((-F.col("n")).alias("rank"), "text")))["text"].alias(kind)

    return counts.groupBy("comm_code").agg(
        F.sum(of("commodity", F.col("n"))).alias("n_lines"), usual("commodity"), usual("category"),
        F.count(of("commodity", F.col("n"))).alias("n_commodities"), F.count(of("category", F.col("n"))).alias("n_categories"),
    )

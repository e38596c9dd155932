"""Connected components of a link table, as joins and minima over links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import saved


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node.

    ``links`` holds ``a > b``. With ``larger_only`` a node moves its larger neighbours, else itself and its smaller ones.
    """
    if larger_only:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = links.select(F.col("b").alias("a"), F.col("a").alias("far")).join(smallest, "a")
        return moved.select(F.col("far").alias("a"), F.col("m").alias("b")).distinct()
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a")
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", "m")).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest member, for every linked node but the smallest ones.

    ``links`` has integer columns ``a`` and ``b``; order, repeats and loops don't matter. The
    number of rounds grows with the logarithm of the longest chain.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        links = saved(_to_smallest(_to_smallest(links, True), False), "links")

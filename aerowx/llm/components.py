"""Connected components of a graph whose links are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.corpus import looked_up, settled


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected to (``component``), for every linked node.

    ``links`` has the columns ``a`` and ``b`` of one comparable type. Each round
    first ties all larger neighbours of a node to its smallest neighbour, then
    the node and its smaller neighbours likewise (large star, small star). The
    components never change, and after about log n rounds every node is tied
    directly to the smallest of its own. The links of a node with very many
    stay spread over all tasks.
    """
    state = settled(_ordered(links))
    seen = None
    while (now := state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = now
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = looked_up(both, least, "a", 2 * now[0]).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = looked_up(large, least, "a", now[0]).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        state = settled(_ordered(small))
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(state.select("b", "b").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

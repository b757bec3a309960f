"""Connected components of a graph given as links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.llm.common import cut


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the root itself; root is its component's smallest node.

    ``links`` has two columns of one type, in any order, repeats and loops
    included. Each step ties the neighbours of a node to the smallest of them:
    first the larger neighbours, then the smaller ones. Links never multiply,
    and the number of steps grows with the logarithm of the longest chain.
    Every step is kept in the shared folder, so a lost executor repeats one
    step at most.
    """
    first, second = links.columns
    pair = lambda x, y: (F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    links = cut(links.where(F.col(first) != F.col(second)).select(*pair(F.col(first), F.col(second))).distinct())
    seen = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or mark[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        both = links.union(links.select("b", "a"))
        low = F.least("a", "low")
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), low.alias("b")).distinct()
        near = _nearest(large)
        small = large.join(near, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut(small.union(near).distinct())

"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """Give every node that occurs in ``links`` (``a, b``) the smallest node it can reach.

    Each round ties every node to the smallest of its neighbours, first for the
    larger and then for the smaller ones, until all links point to the smallest
    node of their component.  The rounds grow with the logarithm of the longest
    chain.  Returns ``node, root`` without the roots themselves.
    """
    pairs = staged(_directed(links), "links")
    while True:
        # Large star: larger neighbours are tied to the smallest node around.
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _directed(both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b"))
        # Small star: a node and its smaller neighbours are tied to the smallest of them.
        least = large.groupBy("b").agg(F.min("a").alias("least"))
        joined = large.join(least, "b")
        small = joined.select(F.col("least").alias("a"), "b").unionByName(joined.select(F.col("least").alias("a"), F.col("a").alias("b")))
        after = staged(_directed(small), "links")
        if not after.exceptAll(pairs).limit(1).count() and after.count() == pairs.count():
            return after.select(F.col("b").alias("node"), F.col("a").alias("root"))
        pairs = after


def _directed(links: DataFrame) -> DataFrame:
    """Every link once, from the smaller to the larger node, without loops."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()

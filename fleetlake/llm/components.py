"""Connected components of a large set of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.scratch import discard, stored


def _hang(links: DataFrame) -> DataFrame:
    """One contraction: every node's neighbours are linked to the smallest node around it.

    The smallest neighbour is found with a plain aggregation and joined back, so a
    node with very many links is never gathered in one place.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    smaller = larger.groupBy("a").agg(F.min("b").alias("low"))
    hung = larger.join(smaller, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
    return hung.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Nodes with a link and the smallest node each can reach: columns ``node`` and ``root``.

    ``links`` has comparable columns ``a`` and ``b``; direction, repeats and links of
    a node to itself do not matter.  A node that is its own root is not listed.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = stored(ordered.where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a))")).first()
        if state == seen or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, before = state, now
        now = stored(_hang(before), "links")
        discard(before)

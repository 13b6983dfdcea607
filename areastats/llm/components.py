"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.operators.reuse import materialized


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for every node of ``links`` (``a``, ``b``).

    Each round ties all larger neighbours of a node to its smallest one and then all
    smaller neighbours likewise, which turns every component into a star around its
    smallest node in a few rounds.  A hub's links are combined before they are shuffled.
    """
    links = materialized(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Larger neighbours of a node, tied to the smallest of its neighbourhood.
        large = both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b").where("a != b").distinct()
        # Smaller neighbours of a node and itself, tied to the smallest.
        low = large.groupBy("b").agg(F.min("a").alias("low"))
        met = large.join(low, "b")
        small = met.select(F.col("low").alias("a"), "b").unionByName(met.select(F.col("low").alias("a"), F.col("a").alias("b")))
        tied = materialized(small.where("a != b").distinct())
        # Stars, and nothing else, are left as they are.
        if not tied.join(tied.select(F.col("b").alias("a")).distinct(), "a", "left_semi").head(1) and not (
            tied.groupBy("b").count().where("count > 1").head(1)
        ):
            hubs = tied.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            return hubs.unionByName(tied.select(F.col("b").alias("node"), F.col("a").alias("component")))
        links = tied

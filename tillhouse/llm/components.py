"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.rows import settled


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node in ``links`` (``a``, ``b``).

    Each round hangs all neighbours of a node on the smallest of them, first the larger
    ones and then the smaller ones, until nothing changes; chains shorten geometrically.
    Links of a node are never gathered: only their minimum is.
    """
    edges = settled(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        # Larger neighbours go to the smallest node around, the node itself included.
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("low"))
        kept = lower.select("a", F.col("low").alias("b"))
        moved = large.join(lower, "a").filter("b <> low").select("b", "low").toDF("a", "b")
        edges = settled(kept.union(moved).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b").distinct().select("b", F.col("b").alias("root")))

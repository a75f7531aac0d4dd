"""Connected components of a large graph, without holding it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node of
    the links ``a`` - ``b`` (longs); links to nothing (null) are left out.

    Alternates two steps that keep connectivity until nothing changes: every
    node hands its larger neighbours, then its smaller ones, to the smallest
    neighbour. Both are a grouped minimum and a join, so a node with very many
    links is never gathered. Each round is checkpointed."""
    shared_dir(links.sparkSession)
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = links.where("a != b").select(high, low).distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        handed = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("root").alias("low"))
        edges = handed.where("high != low").distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("root"))
        handed = edges.join(least, "high")
        edges = handed.select("high", F.col("root").alias("low")).union(handed.select("low", "root")).where("high != low").distinct()
        edges = edges.checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            break
        seen = state
    lows = edges.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(lows)

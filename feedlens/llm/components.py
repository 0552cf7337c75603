"""Connected components of a link table, computed by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import saved


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so the number of rounds grows with the logarithm of
    the longest path. Rounds are written to the shared folder.
    """
    # Written first: links that are computed twice may come out differently, and every link is needed both ways.
    pairs = saved(links.select(F.col(one).alias("node"), F.col(other).alias("near")).where("node != near"), "pairs")
    both = saved(pairs.union(pairs.select(F.col("near").alias("node"), F.col("node").alias("near"))).distinct(), "links")
    labels = saved(both.groupBy("node").agg(F.least("node", F.min("near")).alias("component")), "labels")
    while True:
        near = labels.select(F.col("node").alias("near"), F.col("component").alias("near component"))
        best = both.join(near.hint("merge"), "near").groupBy("node").agg(F.min("near component").alias("best"))
        merged = labels.join(best.hint("merge"), "node").select("node", F.col("component").alias("before"),
                                                  F.least("component", "best").alias("step"))
        ahead = labels.select(F.col("node").alias("step"), F.col("component").alias("ahead"))
        moved = merged.join(ahead.hint("merge"), "step").select("node", "before", F.least("step", "ahead").alias("component"))
        labels = saved(moved, "labels")
        if labels.where("component != before").isEmpty():
            return labels.select("node", "component")

"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.session import materialize


def _contract(edges: DataFrame, small: bool) -> DataFrame:
    """Connect each node's neighbours to the smallest node around it: the neighbours above it,
    or those below (``small``)."""
    both = edges if small else edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
    linked = both.join(least, "high")
    if small:
        # Every neighbour below, and the node itself, meet at the smallest one.
        moved = linked.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            linked.select("high", F.col("least").alias("low")))
    else:
        moved = linked.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.where("low < high").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of its component for every node of ``edges`` (columns ``a`` and ``b``)
    but the smallest itself: columns ``node`` and ``root``."""
    now = materialize(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                      .where("low < high").distinct(), "edges")
    state = None
    while True:
        now = materialize(_contract(_contract(now, small=False), small=True), "edges")
        after = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == state:
            return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = after

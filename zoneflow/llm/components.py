"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.storage import stored


def _large_stars(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = links.select("node", "other").unionByName(links.select(F.col("other").alias("node"),
                                                                  F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("node"),
                                                                 F.col("least").alias("other"))


def _small_stars(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    moved = links.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.unionByName(least.withColumnRenamed("least", "other")).where("node <> other").distinct()


def _done(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    uses = links.select("node", F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        links.select(F.col("other").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    uses = uses.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return uses.where("below > 1 or below > 0 and above > 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for all nodes but these smallest ones.

    ``links`` has two columns of one ordered type.  The number of rounds grows
    with the logarithm of the graph's size, and each leaves at most as many
    links as there were.
    """
    a, b = links.columns
    state = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    while not _done(state):
        state = stored(_small_stars(_large_stars(state)), "links")
    return state.withColumnRenamed("other", "component")

"""Previous value within a group of integers, without sending a group to one task.

Distinct (group, value) pairs are cut into fixed-width value blocks.  Each
block finds the previous value of its rows with a window over that block
alone (at most ``block`` rows); the first row of a block takes the greatest
value of the group's earlier blocks from a per-block summary, whose window
holds one row per non-empty block.  Blocks depend only on the values, so a
recomputed task always sees the same blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_distinct(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "prev",
                      block: int = 1 << 16) -> DataFrame:
    """Distinct (group, integer value) rows with ``out_col``: the next smaller value in the group, or null."""
    distinct = (df.select(*group_cols, value_col).where(F.col(value_col).isNotNull()).distinct()
                .withColumn("_block", F.floor(F.col(value_col) / block)))
    local = distinct.withColumn("_prev_local", F.lag(value_col).over(
        Window.partitionBy(*group_cols, "_block").orderBy(value_col)))
    summary = distinct.groupBy(*group_cols, "_block").agg(F.max(value_col).alias("_block_max"))
    summary = summary.withColumn("_prev_block_max", F.max("_block_max").over(
        Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)))
    joined = local.join(summary.select(*group_cols, "_block", "_prev_block_max"), [*group_cols, "_block"])
    return joined.select(*group_cols, value_col, F.coalesce("_prev_local", "_prev_block_max").alias(out_col))

"""Exact order statistics per group without holding a large group in one task.

Spark's exact percentile aggregates keep every distinct value of a group in
one buffer, and a window ordered within a group sends the group to one task;
either fails when one group holds a large share of the rows.

Here a first aggregation finds, per group, the count ``n`` and a narrow
bracket of values around the wanted rank with ``percentile_approx``, whose
rank error is at most ``n / accuracy``, a quarter of the room the bracket
leaves on either side.  A second aggregation counts, per
group, the values below the bracket and each distinct value inside it.  Only
those few in-bracket values are ordered per group to find the exact one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_quantile_exact(df: DataFrame, group_cols: list[str], value_col: str, q: float,
                         out_col: str = "value", accuracy: int = 10_000) -> DataFrame:
    """Per group, the value at 1-based position ``ceil(q * n)`` in ascending order (nulls ignored).

    Returns ``group_cols``, ``n`` and ``out_col``.  Should a bracket ever miss its
    value, the query fails rather than lose the group.
    """
    margin = 4.0 / accuracy
    vals = df.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).alias("_v"))
    approx = F.percentile_approx("_v", [max(q - margin, 0.0), min(q + margin, 1.0)], accuracy)
    stats = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), approx.alias("_b"))
    stats = stats.select(*group_cols, "n", F.greatest(F.lit(1), F.ceil(F.col("n") * q)).alias("_k"),
                         F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    tier = F.when(F.col("_v") < F.col("_lo"), 0).when(F.col("_v") > F.col("_hi"), 2).otherwise(1)
    bucketed = vals.join(stats, group_cols).select(
        *group_cols, "n", "_k", tier.alias("_tier"), F.when(tier == 1, F.col("_v")).alias("_v"))
    counted = bucketed.groupBy(*group_cols, "n", "_k", "_tier", "_v").agg(F.count(F.lit(1)).alias("_c"))
    in_order = Window.partitionBy(*group_cols).orderBy("_tier", "_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = counted.withColumn("_cum", F.sum("_c").over(in_order))
    hit = (F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))
    value = F.when(F.col("_tier") == 1, F.col("_v")).otherwise(F.raise_error(F.lit("quantile outside its bracket")))
    return cum.where(hit).select(*group_cols, "n", value.alias(out_col))


def lower_median(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Per group, the lower middle value: position ceil(n / 2) in ascending order."""
    return group_quantile_exact(df, group_cols, value_col, 0.5, out_col)

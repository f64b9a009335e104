"""Batches whose amounts are distributed unlike those before, as after a change of units at the source.

A batch is read once: for each currency a quantile sketch of its amounts is stored.
Sketches of earlier batches merge into one, so a new batch is judged from summaries
of bounded size, however much came before.  Distributions are compared by the
greatest difference of their shares (the two-sample test of Kolmogorov and
Smirnov), which does not depend on the currency's unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.functions.codes import currency_code
from zoneflow.operators.identity import dealt_by_content

#: Accuracy of the sketches: shares are off by about 0.001, and exact for batches of fewer amounts.
_SKETCH = 4000
_STEPS = 1000  # quantiles at which two distributions are compared


def batch_amounts(lines: DataFrame) -> DataFrame:
    """Batch, currency code and amount sold of each distinct staged row."""
    return dealt_by_content(lines).distinct().select("batch_date", currency_code("from_currency").alias("code"),
                                                     F.col("from_currency_amount").cast("long").alias("amount"))


def summarise_batches(lines: DataFrame, path: str) -> None:
    """Add the summaries of the batches in ``lines`` to those at ``path``: count and sketch per currency.

    Rows that repeat whole within a batch count once; rows without a valid
    currency or a positive amount don't count.  Summarise each batch once.
    """
    (batch_amounts(lines).where("code is not null and amount > 0").groupBy("batch_date", "code")
     .agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint("amount", _SKETCH).alias("sketch"))
     .write.mode("append").parquet(path))


def _distance(first: str, second: str) -> Column:
    """Greatest difference between the shares of two sketches' values that are at most some value."""
    ranks = F.lit([(i + 0.5) / _STEPS for i in range(_STEPS)])
    steps = lambda sketch, step: F.transform(F.kll_sketch_get_quantile_bigint(sketch, ranks),
                                             lambda x: F.struct(x.alias("value"), F.lit(step).alias("step")))
    # Walk along both: the steps that one is ahead of the other, seen once all equal values are passed.
    start = F.struct(F.lit(0).cast("long").alias("value"), F.lit(0).alias("ahead"), F.lit(0).alias("most"))
    walk = lambda s, x: F.struct(
        x["value"].alias("value"), (s["ahead"] + x["step"]).alias("ahead"),
        F.when(x["value"] == s["value"], s["most"]).otherwise(F.greatest(s["most"], F.abs(s["ahead"]))).alias("most"))
    return F.aggregate(F.sort_array(F.concat(steps(first, 1), steps(second, -1))), start, walk, lambda s: s["most"] / F.lit(float(_STEPS)))


def judge_batches(spark: SparkSession, path: str, since: str | None = None, alarm: float = 1.95) -> DataFrame:
    """Compare each summarised batch, from the date ``since`` on, with all earlier ones by currency.

    Returns ``n_batch``, ``n_earlier``, their ``distance`` and ``shifted``, which is
    true beyond ``alarm * sqrt(1 / n_batch + 1 / n_earlier)``; 1.95 gives a false
    alarm about once in a thousand.  A currency's first batch has no row.
    """
    before = Window.partitionBy("code").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    both = spark.read.parquet(path).select(
        "batch_date", "code", F.col("n").alias("n_batch"), "sketch", F.sum("n").over(before).alias("n_earlier"),
        F.kll_merge_agg_bigint("sketch", _SKETCH).over(before).alias("earlier")).where("n_earlier is not null")
    if since:
        both = both.where(F.col("batch_date") >= since)
    apart = both.withColumn("distance", _distance("sketch", "earlier"))
    limit = alarm * F.sqrt(1 / F.col("n_batch") + 1 / F.col("n_earlier"))
    return apart.select(
        "batch_date", "code", "n_batch", "n_earlier", "distance", (F.col("distance") > limit).alias("shifted"))

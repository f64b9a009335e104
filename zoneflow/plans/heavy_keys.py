"""The heaviest shuffle keys of any period, from sketches stored per staged batch.

A key that holds a large share of the rows decides how a load has to be split.
Each batch is read once, when it arrives; its sketch of frequent keys has a
bounded size, and sketches of several batches merge into that of all their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.schemas import STAGED_SHUFFLE_KEYS

TRACKED = 10_000  # keys that a sketch follows; a count is off by at most 3.5 / TRACKED of the rows


def sketch_batches(lines: DataFrame, path: str, keys: list[str] | None = None, tracked: int = TRACKED) -> None:
    """Add a sketch of the frequent ``keys`` of each batch in ``lines`` to the table at ``path``.

    Pass each batch once: a batch that is passed again counts twice.
    """
    key = F.to_json(F.struct(*(keys or STAGED_SHUFFLE_KEYS)), {"ignoreNullFields": "false"})
    # Sketched where the rows are, then merged per batch.
    (lines.select("batch_date", key.alias("key")).groupBy("batch_date")
     .agg(F.expr(f"approx_top_k_accumulate(key, {int(tracked)})").alias("sketch"), F.count("*").alias("n_rows"))
     .select("batch_date", "n_rows", "sketch.sketch", "sketch.maxItemsTracked", "sketch.itemDataType",
             "sketch.itemDataTypeDDL").write.mode("append").parquet(path))


def heaviest_keys(spark: SparkSession, path: str, first: str, last: str, k: int = 10, tracked: int = TRACKED) -> DataFrame:
    """The ``k`` heaviest keys of the batches from ``first`` to ``last``: ``key`` as JSON, ``n_rows`` and ``share``.

    Counts are estimates within ``3.5 / tracked`` of the period's rows; a key
    that holds more than that is never missed for a lighter one by more.
    """
    sketch = "named_struct('sketch', sketch, 'maxItemsTracked', maxItemsTracked, 'itemDataType', itemDataType, " \
             "'itemDataTypeDDL', itemDataTypeDDL)"
    # Grouped, as Spark cannot combine sketches in a task without any.
    merged = spark.read.parquet(path).where(F.col("batch_date").between(first, last)).groupBy(F.lit(1)).agg(
        F.expr(f"approx_top_k_combine({sketch}, {int(tracked)})").alias("sketch"), F.sum("n_rows").alias("total"))
    return merged.select("total", F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(k)})")).alias("x")).select(
        F.col("x.item").alias("key"), F.col("x.count").alias("n_rows"), (F.col("x.count") / F.col("total")).alias("share"))

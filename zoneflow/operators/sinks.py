"""Writers of rows to folder layouts (one folder per combination of column values)."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.storage import stored


def spread_by_folders(df: DataFrame, cols: list[str], tasks: int | None = None,
                      rows_per_task: int = 1_000_000) -> DataFrame:
    """Distribute rows for a write laid out in folders by ``cols``.

    Rows are hash-partitioned on the folder columns into ``tasks`` writers
    (default: enough for ``rows_per_task`` rows each, about 100 MB of documents,
    and at least the session's parallelism), so each folder gets one file and all writers
    work at once, however small or large the data.  A folder holding more than
    a writer's fair share of the rows is split over several writers in
    proportion to its size: folder sizes are counted first (a grouped count
    on the folder columns alone), and only folders above a quarter of a fair
    share are returned to the driver; there can be at most ``4 * tasks`` of
    them, so the list broadcast back to the write is bounded.
    """
    spark = df.sparkSession
    counts = stored(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows")), "folder-sizes")
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    n = tasks or max(spark.sparkContext.defaultParallelism, math.ceil(total / rows_per_task))
    fair = max(1, math.ceil(total / n))
    hot = counts.where(F.col("_rows") > fair / 4).collect() if total else []
    salted = df
    if hot:
        splits = spark.createDataFrame(
            [tuple(r[c] for c in cols) + (max(1, math.ceil(r["_rows"] / fair)),) for r in hot],
            counts.drop("_rows").schema.add("_splits", T.IntegerType()))
        s = splits.select(*[F.col(c).alias(f"_h_{c}") for c in cols], "_splits")
        on = reduce(lambda a, b: a & b, [df[c].eqNullSafe(s[f"_h_{c}"]) for c in cols])
        salted = df.join(F.broadcast(s), on, "left").drop(*[f"_h_{c}" for c in cols])
    else:
        salted = df.withColumn("_splits", F.lit(1))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.coalesce(F.col("_splits"), F.lit(1)))
    return salted.withColumn("_salt", salt).repartition(n, *cols, "_salt").drop("_splits", "_salt")


def partitioned_sink(df: DataFrame, path: str, partition_cols: list[str], file_format: str = "parquet",
                     tasks: int | None = None) -> None:
    """Write rows laid out in one folder per combination of ``partition_cols`` values.

    Null values get their own folder.  See :func:`spread_by_folders` for how
    rows reach the writers.
    """
    (spread_by_folders(df, partition_cols, tasks).write.mode("errorifexists")
     .partitionBy(*partition_cols).format(file_format).save(path))


def folder_counts(spark: SparkSession, path: str, partition_cols: list[str], file_format: str = "parquet") -> DataFrame:
    """Rows stored per folder of a partitioned layout, read back from the files."""
    return spark.read.format(file_format).load(path).groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("n_rows"))

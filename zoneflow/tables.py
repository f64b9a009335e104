"""Access to the zone's tables stored as Parquet files in one folder.

A tables folder holds ``<name>.parquet`` per table: ``trade_lines`` (staged
rows, typed), ``feed_text`` (raw staged lines), ``trade_docs`` (the raw
collection's documents), ``load_log`` (past load attempts) and ``reject_log``
(lines that past loads set aside).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

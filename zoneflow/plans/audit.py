"""The load audit table: one row per load attempt.

Rows are appended, never rewritten: each write of attempts has a folder of its
own, ``attempt=<load id>``, so concurrent loads never share one.  A failed load records status 101 before its error is re-raised, so
the table shows every attempt.
"""

from __future__ import annotations

import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zoneflow.operators.loading import LoadResult, failed_result, new_load_id

AUDIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("n_rows", T.LongType(), True),
    T.StructField("n_malformed", T.LongType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("seconds", T.DoubleType(), True),
    T.StructField("write_tag", T.StringType(), True),
    T.StructField("started_at", T.TimestampType(), True),
])


def append_audit(spark: SparkSession, audit_path: str, results: list[LoadResult]) -> None:
    """Add the rows of one or several loads, in a folder named for the first."""
    rows = [(r.load_id, r.source, r.n_rows, r.n_malformed, r.status, float(r.seconds), r.write_tag, r.started_at)
            for r in results]
    (spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("errorifexists")
     .parquet(f"{audit_path.rstrip('/')}/attempt={results[0].load_id}"))


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path).select(*AUDIT_SCHEMA.names)


def audited(spark: SparkSession, audit_path: str, source: str,
            load: Callable[[str], LoadResult]) -> LoadResult:
    """Run ``load(load_id)`` and append its audit row; on error append status 101 and re-raise."""
    import datetime as dt

    load_id = new_load_id()
    started = dt.datetime.now()
    t0 = time.perf_counter()
    try:
        result = load(load_id)
    except Exception:
        append_audit(spark, audit_path, [failed_result(load_id, source, started, time.perf_counter() - t0)])
        raise
    append_audit(spark, audit_path, [result])
    return result

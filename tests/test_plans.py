"""Physical plans: pushdown, pruning, no Python in the hot path, disjoint range pieces."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zoneflow import jobs
from zoneflow.sources.collection import range_clustered_write

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["daily_pair_volume", "rate_outliers", "seq_no_gaps", "document_id",
                                  "raw_schema_drift", "malformed_reason_counts", "collection_scan",
                                  "json_promote", "validate_staging_batch"])
def test_jobs_run_without_python_workers(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES)


def test_trade_filters_reach_the_scan(spark, sf01):
    plan = _plan(jobs.daily_pair_volume(spark, sf01))
    assert "PushedFilters: [IsNotNull(from_currency_amount)" in plan or "GreaterThan(from_currency_amount,0)" in plan


def test_range_pieces_are_disjoint(spark, sf01, tmp_path):
    docs = spark.read.parquet(f"{sf01}/trade_docs.parquet")
    path = str(tmp_path / "ranges")
    range_clustered_write(docs, path, "CustomerId", pieces=6)
    stored = spark.read.parquet(path).where(F.col("CustomerId").isNotNull())
    ranges = sorted((r["lo"], r["hi"]) for r in stored.groupBy("key_range")
                    .agg(F.min("CustomerId").alias("lo"), F.max("CustomerId").alias("hi")).collect())
    assert len(ranges) >= 2
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_frequent_key_is_written_by_several_tasks(spark, tmp_path):
    key = F.when(F.col("id") % 2 == 0, 11).otherwise(F.col("id"))
    docs = spark.range(0, 40000, 1, 8).select(
        F.md5(F.col("id").cast("string")).alias("doc_id"), F.lit("L").alias("load_id"),
        F.lit(None).cast("timestamp").alias("loaded_at"), F.to_json(F.struct(key.alias("CustomerId"))).alias("doc"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "200k")
    try:
        range_clustered_write(docs, str(tmp_path / "ranges"), "CustomerId", pieces=4)
    finally:
        spark.conf.unset(size)
    stored = spark.read.parquet(str(tmp_path / "ranges"))
    assert stored.count() == 40000
    files = stored.where("CustomerId = 11").groupBy(F.col("_metadata.file_path")).count().collect()
    assert len(files) >= 3 and max(r["count"] for r in files) < 10000

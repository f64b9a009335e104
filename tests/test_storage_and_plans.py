"""Collections, staged scans and the load jobs on small files the tests build."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from zoneflow import storage
from zoneflow.schemas import DOC_TABLE_SCHEMA
from zoneflow.sources.collection import DocumentCollection, range_clustered_write, range_split_scan

# Made-up staged lines: a clean batch and a dirty one.
CLEAN = ["1,11,USD,EUR,100,92,2026-03-02,2026,3,2", "2,10,GBP,JPY,7,1365,2026-03-02,2026,3,2",
         "3,12, usd ,EUR,5,4,2026-03-01,2026,3,1", "3,12, usd ,EUR,5,4,2026-03-01,2026,3,1"]
DIRTY = ["1,13,USD,EUR,100.50,92,2026-03-03,2026,3,3", "2,14,USD", "", "3,,USD,,1,2,2026-03-03,2026,3,3"]


@pytest.fixture()
def staging(tmp_path):
    root = tmp_path / "staging"
    for batch, lines in (("2026-03-02", CLEAN), ("2026-03-03", DIRTY)):
        (root / batch).mkdir(parents=True)
        (root / batch / "feed_1.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (root / "2026-03-04").mkdir()
    return str(root)


def test_range_split_scan_pushes_bounds(spark, tmp_path):
    docs = spark.createDataFrame([(f"d{i}", "L", None, f'{{"CustomerId": {i % 30}}}') for i in range(200)] +
                                 [("dn", "L", None, '{"CustomerId": null}')],
                                 "doc_id string, load_id string, loaded_at timestamp, doc string")
    path = str(tmp_path / "by-customer")
    range_clustered_write(docs, path, "CustomerId", pieces=4)
    df = range_split_scan(spark, path, "CustomerId", 11, 20)
    assert sorted({r["CustomerId"] for r in df.collect()}) == list(range(11, 20))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(CustomerId,11)" in plan


def test_scratch_root_comes_from_the_session(spark):
    root = storage.scratch_root(spark)
    path = storage.fresh_dir(spark, "t")
    assert path.startswith(root) and storage.exists(spark, path)


def test_resume_loads_only_files_not_done_and_nothing_twice(spark, tmp_path):
    import datetime as dt

    from zoneflow.plans.recovery import LOAD_LOG_SCHEMA, read_log, resume_unloaded_files

    cols = ("batch_date string, file_name string, received_at timestamp, seq_no int, customer_id int, "
            "from_currency string, to_currency string, from_currency_amount int, to_currency_amount int, "
            "trading_date string, trading_date_yyyy int, trading_date_mm int, trading_date_dd int")
    t = dt.datetime(2026, 3, 1)
    lines = spark.createDataFrame([
        ("b1", "f_done", t, 1, 11, "USD", "EUR", 1, 1, "2026-03-01", 2026, 3, 1),
        ("b1", "f_failed", t, 1, 12, "USD", "EUR", 1, 1, "2026-03-01", 2026, 3, 1),
        ("b1", "f_failed", t, 1, 12, "USD", "EUR", 1, 1, "2026-03-01", 2026, 3, 1),
        ("b2", "f_never", t, 1, 13, None, "EUR", 1, 1, "2026-03-01", 2026, 3, 1),
        ("b2", "f_retried", t, 1, 14, "USD", "EUR", 1, 1, "2026-03-01", 2026, 3, 1),
    ], cols)
    log_path = str(tmp_path / "log")
    spark.createDataFrame([
        ("l1", "b1", "f_done", "append", t, t, 100, 1, 0),
        ("l2", "b1", "f_failed", "append", t, t, 101, None, None),
        ("l3", "b2", "f_retried", "append", t, None, None, None, None),
        ("l4", "b2", "f_retried", "append", t + dt.timedelta(hours=1), t, 102, 1, 1),
    ], LOAD_LOG_SCHEMA).write.parquet(f"{log_path}/attempt=earlier")
    coll = DocumentCollection(str(tmp_path / "raw"))
    first = resume_unloaded_files(spark, lines, read_log(spark, log_path), coll, log_path)
    assert sorted((r["file_name"], r["CustomerId"]) for r in first.collect()) == [
        ("f_failed", 12), ("f_failed", 12), ("f_never", 13)]
    second = resume_unloaded_files(spark, lines, read_log(spark, log_path), coll, log_path)
    assert second.count() == 0 and coll.read(spark).count() == 3
    assert read_log(spark, log_path).count() == 6
    attempts = {r["file_name"]: (r["batch_date"], r["status"], r["n_rows"])
                for r in read_log(spark, log_path).where("load_id not like 'l_'").collect()}
    assert attempts == {"f_failed": ("b1", 100, 2), "f_never": ("b2", 100, 1)}

    log_path = str(tmp_path / "failing")
    broken = lines.withColumn("seq_no", F.raise_error(F.lit("made-up failure for the test")).cast("int"))
    with pytest.raises(Exception, match="made-up failure"):
        resume_unloaded_files(spark, broken, spark.createDataFrame([], LOAD_LOG_SCHEMA), coll, log_path)
    assert [r["status"] for r in read_log(spark, log_path).collect()] == [101] * 4
    assert coll.read(spark).count() == 3


def _files_by_folder(root):
    return {os.path.basename(d): sum(f.endswith(".parquet") for f in files) for d, _, files in os.walk(root)
            if any(f.endswith(".parquet") for f in files)}


def test_spread_by_folders_splits_a_hot_folder_and_keeps_rows(spark):
    from collections import Counter

    from zoneflow.operators.sinks import spread_by_folders

    rows = [("hot", i) for i in range(900)] + [(f"c{i % 50}", i) for i in range(100)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = spread_by_folders(df, ["k"], tasks=4).withColumn("p", F.spark_partition_id())
    got = out.collect()
    assert Counter((r["k"], r["v"]) for r in got) == Counter(rows)
    hot_tasks = {r["p"] for r in got if r["k"] == "hot"}
    assert len(hot_tasks) >= 2
    cold_tasks = {}
    for r in got:
        if r["k"] != "hot":
            cold_tasks.setdefault(r["k"], set()).add(r["p"])
    assert all(len(t) == 1 for t in cold_tasks.values())


def test_writers_of_folders_grow_with_the_rows(spark):
    from zoneflow.operators.sinks import spread_by_folders

    n = spark.sparkContext.defaultParallelism + 3
    rows = spark.range(n * 1_000_000).selectExpr("id % 100 as k")
    plan = spread_by_folders(rows, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert f", {n}), REPARTITION_BY_NUM" in plan


def test_an_upsert_leaves_no_more_files_than_loads(spark, tmp_path):
    coll = DocumentCollection(str(tmp_path / "raw"))
    for load in ("a", "b", "c"):
        docs = spark.range(0, 800, 1, 8).select(
            F.concat(F.lit(load), "id").alias("doc_id"), F.lit(load).alias("load_id"),
            F.lit(None).cast("timestamp").alias("loaded_at"), F.lit('{"CustomerId": 1}').alias("doc"))
        coll.append(spark, docs, load)
    coll.replace(spark, coll.docs(spark))
    assert sum(_files_by_folder(coll.current_path(spark)).values()) == 3
    assert coll.docs(spark).count() == 2400


def test_promoted_document_values(spark):
    import json

    from zoneflow.functions.documents import encode_document

    df = spark.createDataFrame([("20260315", '{"k": 1}', "12 abc", None)], "a string, b string, c string, d string")
    doc = json.loads(df.select(encode_document(["a", "b", "c", "d"], names={}, promote=["a", "b", "c", "d"])).first()[0])
    assert doc == {"a": 20260315, "b": {"k": 1}, "c": "12 abc", "d": None}


def test_loads_and_rewrites_at_the_same_time_lose_nothing(spark, tmp_path, monkeypatch):
    coll = DocumentCollection(str(tmp_path / "raw"))

    def load(name):
        return spark.createDataFrame([(name, name, None, "{}")], DOC_TABLE_SCHEMA)

    coll.append(spark, load("a"), "a")
    prepare = DocumentCollection._prepare

    def with_a_load_between(self, docs):
        self.append(spark, load("b"), "b")
        return prepare(self, docs)

    monkeypatch.setattr(DocumentCollection, "_prepare", with_a_load_between)
    with pytest.raises(RuntimeError, match="changed while it was rewritten"):
        coll.replace(spark, coll.docs(spark))
    monkeypatch.undo()
    assert {r.doc_id for r in coll.docs(spark).collect()} == {"a", "b"}
    old = coll.current_path(spark)
    coll.replace(spark, coll.docs(spark))
    monkeypatch.setattr(DocumentCollection, "ensure_snapshot", lambda self, spark: old)  # began before the rewrite
    coll.append(spark, load("c"), "c")
    assert {r.doc_id for r in coll.docs(spark).collect()} == {"a", "b", "c"}


def test_files_in_work_folders_are_no_data(spark, tmp_path):
    from zoneflow.storage import has_data_files

    part = tmp_path / "_temporary" / "0" / "part-0.csv"
    part.parent.mkdir(parents=True)
    part.write_text("1")
    assert not has_data_files(spark, str(tmp_path))
    (tmp_path / "part-0.csv").write_text("1")
    assert has_data_files(spark, str(tmp_path))

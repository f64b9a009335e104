"""Files skipped by the curve layout and the Bloom filters; nested types inferred; rows made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest

from tests.oracle import compare
from zoneflow import jobs
from zoneflow.sources.clustered import CUSTOMER_DAY_SCAN_SQL, clustered_docs, clustered_scan, clustered_write
from zoneflow.sources.typed import inferred_schema, typed_reading
from zoneflow.storage import fresh_dir

AT = dt.datetime(2026, 3, 2, 12)
DOCS = "doc_id string, load_id string, loaded_at timestamp, doc string"


def _scanned(df):
    """Rows of the result, and rows that the scan read to find them."""
    n = len(df.select("doc_id", "customer", "trade_day").collect())
    plan = df.select("doc_id", "customer", "trade_day")._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    leaf = (plan.finalPhysicalPlan() if "Adaptive" in plan.getClass().getName() else plan).collectLeaves().head()
    return n, leaf.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def layout(spark):
    rows = []
    for i in range(32_000):
        customer = 11 if i % 4 == 0 else i * 7919 % 500  # a quarter belongs to one customer
        doc = {"CustomerId": customer if i % 997 else None, "Trading_Date_YYYY": 2026,
               "Trading_Date_MM": i // 40 % 4 + 1, "Trading_Date_DD": i // 160 % 28 + 1}
        rows.append((hashlib.md5(str(i).encode()).hexdigest()[:24], "ld-1", AT, json.dumps(doc)))
    path = fresh_dir(spark, "curve-test") + "/docs"
    clustered_write(spark.createDataFrame(rows, DOCS), path, rows_per_file=500)
    return rows, path


def test_filters_on_either_field_skip_most_files(spark, layout):
    rows, path = layout
    docs = [json.loads(r[3]) for r in rows]
    day = lambda d: dt.date(d["Trading_Date_YYYY"], d["Trading_Date_MM"], d["Trading_Date_DD"])
    n, read = _scanned(clustered_docs(spark, path, customers=(200, 203)))
    assert n == sum(200 <= (d["CustomerId"] or 0) <= 203 for d in docs) and read < len(rows) / 4
    first, last = dt.date(2026, 3, 5), dt.date(2026, 3, 6)
    n, read = _scanned(clustered_docs(spark, path, days=(first, last)))
    assert n == sum(first <= day(d) <= last for d in docs) and read < len(rows) / 4
    n, read = _scanned(clustered_docs(spark, path, customers=(11, 11), days=(first, last)))
    assert n == sum(d["CustomerId"] == 11 and first <= day(d) <= last for d in docs) and read < len(rows) / 16


def test_ids_are_found_without_reading_all_files(spark, layout):
    rows, path = layout
    n, read = _scanned(clustered_docs(spark, path, ids=[rows[5][0], rows[-1][0], "absent"]))
    assert n == 2 and read < len(rows) / 8
    assert sorted(map(tuple, clustered_docs(spark, path).select("doc_id", "load_id", "loaded_at", "doc").collect())) == sorted(rows)


def test_curve_layout_of_few_and_fieldless_documents(spark):
    for texts in ([], ["no json", "{}", None]):
        path = fresh_dir(spark, "curve-test") + "/docs"
        clustered_write(spark.createDataFrame([(str(i), "l", AT, t) for i, t in enumerate(texts)], DOCS), path)
        assert clustered_scan(spark, path).count() == len(texts)


def test_customer_day_scan_matches_sql(spark, sf01):
    compare(jobs.customer_day_scan(spark, sf01), CUSTOMER_DAY_SCAN_SQL, sf01)


def test_nested_types_are_merged(spark):
    texts = ['{"n": 1, "x": 1.0, "ok": true, "tags": [1, 2], "who": {"id": 3, "at": {"city": "Oslo"}}, "mix": 5}',
             '{"n": 2, "x": 2, "ok": null, "tags": [2.5], "who": {"id": 4, "name": "é"}, "mix": {"k": [1]}, "none": null}',
             '{"mix": "text"}', "no json", "[1]", None]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "doc_id string, doc string")
    assert inferred_schema(docs).simpleString() == (
        "struct<mix:string,n:bigint,none:string,ok:boolean,tags:array<double>,"
        "who:struct<at:struct<city:string>,id:bigint,name:string>,x:double>")
    got = {r["_id"]: r.asDict(recursive=True) for r in typed_reading(docs).collect()}
    assert len(got) == 6 and [got[i]["mix"] for i in "012"] == ["5", '{"k":[1]}', "text"]
    assert got["0"]["who"] == {"id": 3, "name": None, "at": {"city": "Oslo"}} and got["1"]["tags"] == [2.5]
    assert (got["0"]["x"], got["1"]["x"], got["0"]["ok"], got["5"]["n"]) == (1.0, 2.0, True, None)
    assert typed_reading(docs.limit(0)).columns == ["_id"]

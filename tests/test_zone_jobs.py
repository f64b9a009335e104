"""Erasure, analytics zone and quarantine reconciliation on small rows, all made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from zoneflow.plans.analytics import current_build, refresh_analytics, update_analytics, zone_trades
from zoneflow.plans.erasure import erase_customers
from zoneflow.plans.recovery import reconcile_quarantine
from zoneflow.sources.collection import DocumentCollection
from zoneflow.storage import fresh_dir

AT = dt.datetime(2026, 3, 2, 12)


def _docs(spark, texts):
    return spark.createDataFrame([(f"{i:024x}", "ld-1", AT, t) for i, t in enumerate(texts)],
                                 "doc_id string, load_id string, loaded_at timestamp, doc string")


def test_erasure_finds_ids_as_numbers_and_strings_only(spark):
    erased = ['{"CustomerId": 3}', '{"CustomerId": 3.0}', '{"CustomerId": " 3\\t"}', '{"CustomerId": "11", "x": 1}']
    kept = ['{"CustomerId": 33}', '{"CustomerId": "03"}', '{"CustomerId": [3]}', '{"CustomerId": {"CustomerId": 3}}',
            '{"SeqNo": 3}', '{"CustomerId": null}', '{"CustomerId": 3.5}', '{"CustomerId": true}', '{"CustomerId":  4}',
            '{"CustomerId":  4}', 'no json']
    work = fresh_dir(spark, "erasure-test")
    target = DocumentCollection(f"{work}/new")
    out = erase_customers(spark, _docs(spark, erased + kept), [3, 11, 5], target, f"{work}/report")
    assert sorted(r["doc"] for r in out.collect()) == sorted(kept)
    report = {r["customer_id"]: r["n_erased"] for r in spark.read.parquet(f"{work}/report").collect()}
    assert report == {3: 3, 11: 1, 5: 0}
    with pytest.raises(ValueError):
        erase_customers(spark, out, [3], target, f"{work}/second")
    again = erase_customers(spark, out, [3, 11], DocumentCollection(f"{work}/again"), f"{work}/third")
    assert again.count() == len(kept)


def _trade(**changes):
    trade = {"SeqNo": 1, "CustomerId": 7, "FromCurrency": "USD", "ToCurrency": " eur\n", "FromCurrencyAmount": 10,
             "ToCurrencyAmount": 9, "Trading_Date_YYYY": 2026, "Trading_Date_MM": 2, "Trading_Date_DD": 28}
    return json.dumps(trade | changes)


def test_analytics_counts_like_trades_once_and_sets_the_rest_aside(spark):
    big = 2 ** 63 - 1
    docs = _docs(spark, [
        _trade(), _trade(SeqNo="1", FromCurrencyAmount="+10"), _trade(SeqNo=None), _trade(SeqNo=None, Note="x"),
        _trade(FromCurrencyAmount=big), _trade(FromCurrencyAmount=big + 1), _trade(Trading_Date_DD=29),
        _trade(ToCurrency="uſd"), _trade(CustomerId=7.0), _trade(ToCurrencyAmount=0), _trade(SeqNo=" 1"), "{", "[]"])
    zone = fresh_dir(spark, "analytics-test")
    assert current_build(spark, zone) is None
    trades = refresh_analytics(spark, docs, zone).collect()
    assert sorted((int(r["_id"], 16), r["seq_no"], r["sold"]) for r in trades if r["seq_no"]) == [(0, 1, 10), (4, 1, big)]
    assert [int(r["_id"], 16) for r in trades if r["seq_no"] is None] == [2]
    first = current_build(spark, zone)
    pairs = spark.read.parquet(f"{first}/daily_pairs").collect()
    assert [(r["to_code"], r["n_trades"], int(r["sold_total"])) for r in pairs] == [("EUR", 3, big + 20)]
    aside = {int(r["doc_id"], 16) for r in spark.read.parquet(f"{first}/set_aside").collect()}
    assert aside == {5, 6, 7, 8, 9, 11, 12}
    refresh_analytics(spark, docs.limit(0), zone)
    assert current_build(spark, zone) > first


def test_updates_of_the_analytics_zone_equal_a_full_refresh(spark):
    trades = [_trade(), _trade(SeqNo=None), _trade(SeqNo=2), _trade(), _trade(SeqNo=None, Note="x"), "{",
              _trade(Trading_Date_DD=27), _trade(FromCurrencyAmount=2 ** 63 - 1), _trade(SeqNo=2), _trade(SeqNo=3)]
    docs = _docs(spark, trades).selectExpr(
        "doc_id", "load_id", "loaded_at + make_dt_interval(0, cast(conv(doc_id, 16, 10) as int) div 3) as loaded_at", "doc")
    seen = lambda n: docs.where(docs.doc_id < f"{n:024x}")
    zone, whole = fresh_dir(spark, "analytics-test"), fresh_dir(spark, "analytics-test")
    with pytest.raises(ValueError):
        update_analytics(spark, docs, zone)
    refresh_analytics(spark, docs.limit(0), zone)
    pairs = lambda z: sorted(map(tuple, spark.read.parquet(f"{current_build(spark, z)}/daily_pairs").collect()))
    for n in (3, 6, 9, 10):
        before = {r[:3]: r[3:] for r in pairs(zone)}
        changed = {tuple(r)[:3]: tuple(r)[3:] for r in update_analytics(spark, seen(n), zone).collect()}
        refresh_analytics(spark, seen(n), whole)
        assert sorted(map(tuple, zone_trades(spark, zone).collect())) == sorted(map(tuple, zone_trades(spark, whole).collect()))
        assert pairs(zone) == pairs(whole)
        after = {r[:3]: r[3:] for r in pairs(zone)}
        zero = (0, 0, 0)
        assert changed == {k: tuple(x for two in zip(before.get(k, zero), v) for x in two)
                           for k, v in after.items() if before.get(k) != v}
        last = current_build(spark, zone)
        assert update_analytics(spark, seen(n), zone).count() == 0 and current_build(spark, zone) == last
    broken = docs.selectExpr("doc_id", "load_id", "loaded_at + interval 9 days as loaded_at",
                             "if(doc = '', doc, raise_error('stopped')) as doc")
    with pytest.raises(Exception, match="stopped"):
        update_analytics(spark, broken, zone)
    assert current_build(spark, zone) == last and pairs(zone) == pairs(whole)


def test_reconciliation_loads_and_quarantines_once(spark):
    good = ",7,USD,EUR,10,9,2026-02-28,2026,2,28"
    feed = spark.createDataFrame(
        [("a", 1, "1" + good), ("a", 2, "2" + good), ("a", 3, "x" + good), ("a", 4, "4,7"), ("a", 5, "  ")],
        "file_name string, line_no int, line string")
    rejects = spark.createDataFrame(
        [("l1", "a", 2, AT), ("l1", "a", 2, AT), ("l2", "a", 2, AT + dt.timedelta(days=1)), ("l1", "a", 4, AT),
         ("l1", "a", 5, AT), ("l1", "b", 1, AT)],
        "load_id string, file_name string, line_no int, rejected_at timestamp")
    work = fresh_dir(spark, "reconcile-test")
    raw = DocumentCollection(f"{work}/raw")
    for _ in range(2):
        out = reconcile_quarantine(spark, feed, rejects, raw, f"{work}/quarantine").collect()
        assert sorted((r["file_name"], r["line_no"], r["outcome"], r["n_loads"]) for r in out) == [
            ("a", 2, "repaired", 2), ("a", 3, "new", 0), ("a", 4, "open", 1), ("a", 5, "gone", 1), ("b", 1, "gone", 1)]
        lines = {(r["file_name"], r["line_no"]): (r["line"], r["last_rejected_at"]) for r in out}
        assert lines["a", 2][1] == AT + dt.timedelta(days=1)
        assert lines["a", 5] == ("  ", AT) and lines["b", 1] == (None, AT) and lines["a", 3][1] is None
        assert [r["SeqNo"] for r in raw.read(spark).collect()] == [2]
        assert [r["line"] for r in spark.read.parquet(f"{work}/quarantine").collect()] == ["x" + good]

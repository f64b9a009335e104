"""Operators checked against brute-force versions on small hand-built rows, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from zoneflow.operators.identity import with_document_ids
from zoneflow.operators.ordering import previous_distinct
from zoneflow.operators.quantiles import group_quantile_exact, lower_median

ROWS = [(1, "a", None), (1, "a", None), (1, "a", None), (2, None, "x"), (None, "a", "x"), (None, "a", "x"),
        (3, "", "y")]


def test_document_ids_unique_repeatable_and_partition_independent(spark):
    df = spark.createDataFrame(ROWS * 5, "k int, s string, t string")
    a = with_document_ids(df, "L1", chunk=4).collect()
    b = with_document_ids(df.repartition(7), "L1", chunk=4, spread=3).collect()
    ids = [r["_id"] for r in a]
    assert len(ids) == len(set(ids)) == len(ROWS) * 5
    assert all(re.fullmatch("[0-9a-f]{24}", i) for i in ids)
    assert Counter(tuple(r) for r in a) == Counter(tuple(r) for r in b)
    assert Counter(tuple(r)[1:] for r in a) == Counter(ROWS * 5)
    c = with_document_ids(df, "L2", chunk=4).collect()
    assert not set(ids) & {r["_id"] for r in c}


def test_document_ids_split_a_large_group_of_copies(spark):
    df = spark.createDataFrame([(7, "hot")] * 1000 + [(8, "cold")], "k int, s string")
    out = with_document_ids(df, "L1", chunk=64, spread=4)
    assert out.count() == 1001 and out.select("_id").distinct().count() == 1001


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id string, load_id string, loaded_at timestamp, doc string")


def _incoming(spark, rows):
    return spark.createDataFrame(rows, "batch_date string, SeqNo int, CustomerId int, FromCurrency string, "
                                       "ToCurrency string, FromCurrencyAmount int, ToCurrencyAmount int, "
                                       "Trading_Date string, Trading_Date_YYYY int, Trading_Date_MM int, "
                                       "Trading_Date_DD int")


@pytest.mark.parametrize("q", [0.5, 0.9, 0.01, 1.0])
def test_exact_group_quantile_matches_brute_force(spark, q):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(3000)]
    rows += [("small", float(v)) for v in (5, 1, 3, 3)] + [("one", 2.0), ("nulls", None), ("nulls", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["value"] for r in group_quantile_exact(df, ["g"], "v", q, accuracy=50).collect()}
    import math

    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        k = max(1, math.ceil(q * len(vals)))
        assert got[g] == vals[k - 1], g


def test_lower_median(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), ("b", 9.0)], "g string, v double")
    assert {r["g"]: r["median"] for r in lower_median(df, ["g"], "v").collect()} == {"a": 2.0, "b": 9.0}


def test_previous_distinct_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("f1", rnd.randint(1, 300)) for _ in range(400)] + [("f2", 5), ("f2", 5), ("f2", None), ("f3", -2)]
    df = spark.createDataFrame(rows, "f string, s int")
    got = {(r["f"], r["s"]): r["prev"] for r in previous_distinct(df, ["f"], "s", block=16).collect()}
    for f in {r[0] for r in rows}:
        vals = sorted({s for k, s in rows if k == f and s is not None})
        for i, s in enumerate(vals):
            assert got[(f, s)] == (vals[i - 1] if i else None)


def test_keys_of_a_repartition_are_counted_in_more_tasks_than_it_has_partitions(spark):
    from zoneflow.operators.checks import hash_repartition_report

    lines = spark.range(200).selectExpr("cast(id % 50 as int) customer_id", "'2026-03-01' trading_date",
                                        "'USD' from_currency", "'EUR' to_currency")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        report = hash_repartition_report(lines)
        assert report.rdd.getNumPartitions() == 7
        assert {tuple(r)[4:] for r in report.collect()} == {(4, 1, 3)} and report.count() == 50
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _staged_lines(spark, n):
    return spark.range(n).selectExpr(
        "'2026-03-01' batch_date", "'a.csv' file_name", "timestamp_ntz '2026-03-01 05:00:00' received_at",
        "cast(id as int) seq_no", "cast(id % 50 as int) customer_id", "'USD' from_currency", "'EUR' to_currency",
        "5 from_currency_amount", "4 to_currency_amount", "'2026-03-01' trading_date", "2026 trading_date_yyyy",
        "3 trading_date_mm", "1 trading_date_dd")


def _first_step_after_the_scan(df):
    steps = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "Aggregate" in line or "Exchange" in line]
    return "Exchange" if "Exchange" in steps[-1] else "Aggregate"


def test_trades_are_not_grouped_before_they_are_dealt_out(spark):
    from zoneflow.operators import trades

    lines = _staged_lines(spark, 200)
    for report in (trades.daily_pair_volume, trades.currency_net_flow, trades.customer_activity_span,
                   trades.daily_rate_stats, trades.customer_daily_turnover, trades.top_customers_by_trades):
        assert _first_step_after_the_scan(report(lines)) == "Exchange"
    assert [r.n_trades for r in trades.daily_pair_volume(lines.unionAll(lines)).collect()] == [200]


def test_copies_of_a_frequent_row_are_dealt_to_several_tasks(spark):
    from zoneflow.operators.identity import dealt_by_content

    copies = spark.range(0, 4000, 1, 40).selectExpr("1 a", "'x' b")
    dealt = dealt_by_content(copies)
    assert dealt.columns == ["a", "b"] and dealt.count() == 4000
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert dealt_by_content(copies).selectExpr("spark_partition_id() p").distinct().count() > 3
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_repeated_lines_are_not_dropped_before_they_are_dealt_out(spark):
    from zoneflow.operators.checks import resent_line_dedupe

    lines = _staged_lines(spark, 200)
    assert _first_step_after_the_scan(resent_line_dedupe(lines)) == "Exchange"
    assert resent_line_dedupe(lines.unionAll(lines)).count() == 200


def test_copies_of_lines_are_not_counted_before_they_are_dealt_out(spark):
    from zoneflow.operators.checks import validate_staging_batch

    lines = _staged_lines(spark, 200)
    assert _first_step_after_the_scan(validate_staging_batch(lines)) == "Exchange"
    assert [(r.n_rows, r.n_repeats) for r in validate_staging_batch(lines.unionAll(lines)).collect()] == [(400, 200)]


def test_amounts_of_batches_are_not_made_distinct_before_they_are_dealt_out(spark):
    from zoneflow.plans.drift import batch_amounts

    lines = _staged_lines(spark, 200)
    assert _first_step_after_the_scan(batch_amounts(lines)) == "Exchange"
    assert batch_amounts(lines.unionAll(lines)).count() == 200

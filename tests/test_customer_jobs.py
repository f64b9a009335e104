"""Bundled trades, upgraded documents, exports and cross rates, against plain Python on made-up and stored rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.oracle import duck
from zoneflow import jobs
from zoneflow.operators.cross_rates import daily_cross_rates
from zoneflow.plans.bundles import BUNDLE_SCHEMA, bundle_trades, load_bundles
from zoneflow.plans.export import CUSTOMER_DATA_EXPORT_SQL, customer_records, export_customers
from zoneflow.plans.upgrade import upgrade_documents
from zoneflow.schemas import FEED_COLUMNS, STAGED_FEED_COLUMNS, STAGED_UPSERT_KEYS
from zoneflow.sources.collection import DocumentCollection
from zoneflow.sqlref import STAGED_DAY, code_sql
from zoneflow.storage import fresh_dir
from zoneflow.tables import read_table

AT = dt.datetime(2026, 3, 2, 12)
LINES = ("batch_date string, file_name string, received_at timestamp, seq_no int, customer_id int, from_currency string, "
         "to_currency string, from_currency_amount int, to_currency_amount int, trading_date string, "
         "trading_date_yyyy int, trading_date_mm int, trading_date_dd int")


def _bundled(rows, most):
    """Plain version of the bundling, from dictionaries of staged rows."""
    listed = [c for c in STAGED_FEED_COLUMNS if c not in STAGED_UPSERT_KEYS]
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[k] for k in STAGED_UPSERT_KEYS)].append(row)
    order = lambda r: [(r[c] is not None, r[c].encode() if isinstance(r[c], str) else r[c] or 0) for c in (
        "batch_date", "file_name", "seq_no", "from_currency", "to_currency", "from_currency_amount",
        "to_currency_amount", "trading_date")]
    for key, own in groups.items():
        own.sort(key=order)
        for start in range(0, len(own), most):
            part = [tuple(r[c] for c in listed) for r in own[start:start + most]]
            yield (*key, start // most + 1, len(part), part)


def _plain(df):
    return sorted(((*r[:-1], [tuple(t) for t in r[-1]]) for r in df.collect()), key=repr)


def test_bundles_hold_every_trade_in_order(spark):
    pick = random.Random(5).choice
    rows = [("2026-03-0" + pick("12"), pick("ab"), AT, pick([None, 1, 2, 70000, 200000]), pick([7, 7, 7, None]),
             pick([None, "", "USD", "é", "z"]), "EUR", pick([None, 5]), 6, None, 2026, pick([3, None]), 1)
            for _ in range(600)] + [("2026-03-02", "b", AT, 2, 7, "USD", "EUR", 5, 6, None, 2026, 3, 1)] * 250
    lines = spark.createDataFrame(rows, LINES)
    work = fresh_dir(spark, "bundle-test")
    target = DocumentCollection(f"{work}/a")
    got = load_bundles(spark, lines, target, most=7)
    assert got.schema.simpleString() == BUNDLE_SCHEMA.simpleString()
    assert _plain(got) == sorted(_bundled([r.asDict() for r in lines.collect()], 7), key=repr)
    again = DocumentCollection(f"{work}/b")
    load_bundles(spark, lines.repartition(5), again, most=7)
    texts = lambda c: sorted((r["doc_id"], r["doc"]) for r in c.docs(spark).collect())
    assert texts(again) == texts(target) and len({i for i, _ in texts(again)}) == got.count()
    with pytest.raises(ValueError):
        load_bundles(spark, lines, target)
    assert load_bundles(spark, lines.limit(0), DocumentCollection(f"{work}/c")).count() == 0
    for busy in (0, 200):  # all keys, then some of them, are ordered by several tasks
        assert _plain(bundle_trades(lines, 7, busy)) == _plain(got)
    assert bundle_trades(lines, 7)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_bundles_of_stored_trades(spark, sf01):
    rows = [r.asDict() for r in read_table(spark, sf01, "trade_lines").collect()]
    assert _plain(jobs.customer_day_documents(spark, sf01)) == sorted(_bundled(rows, 100), key=repr)


def test_upgrade_unwraps_values_and_keeps_what_fits(spark):
    # Field values as stored, then as upgraded; LOST marks a value that fits no declared type.
    lost = object()
    integers = {"5": 5, '"5"': 5, '"+5"': 5, '"-007"': -7, "null": None, '" 5"': lost, "5.0": lost, '"5.0"': lost,
                "2147483648": lost, '"2147483647"': 2147483647, "true": lost, '{"a": 5}': 5, '[["5"]]': 5, "[5, 6]": lost,
                "{}": lost, "[]": lost, "[null]": None, '[{"a": [7]}]': 7, '{"a": 1, "b": 2}': lost, '""': lost,
                '"٣"': lost, "-3": -3, '"5\\n"': lost}
    strings = {'"x"': "x", '""': "", "20260315": "20260315", "1.5": lost, "true": lost, '"true"': "true", '"null"': "null",
               "null": None, '{"code": "A\\"U"}': 'A"U', '["é\\u00e9"]': "éé", '{"a": {"b": 12}}': "12", '"[1]"': "[1]",
               '["a", "b"]': lost, '[" {\\"k\\": 1} "]': ' {"k": 1} ', "[false]": lost, '{"a]": "b"}': "b", "[1.0]": lost,
               '["a\\\\"]': "a\\", '[[]]': lost, "99999999999999999999": "99999999999999999999"}
    cases = [("SeqNo", *x) for x in integers.items()] + [("ToCurrency", *x) for x in strings.items()]
    texts = [f'{{"Extra": [1, 2], "{name}": {value}}}' for name, value, _ in cases] + ["no json", "{}"]
    docs = spark.createDataFrame([(f"{i:024x}", "ld-1", AT, t) for i, t in enumerate(texts)],
                                 "doc_id string, load_id string, loaded_at timestamp, doc string")
    work = fresh_dir(spark, "upgrade-test")
    target = DocumentCollection(f"{work}/raw")
    target.replace(spark, docs)
    out = {int(r["_id"], 16): r for r in upgrade_documents(spark, target.docs(spark), target, f"{work}/aside").collect()}
    for i, (name, value, want) in enumerate(cases):
        assert (out[i][name], out[i]["n_lost"]) == ((None, 1) if want is lost else (want, 0)), (name, value)
    assert [out[len(cases) + i]["n_lost"] for i in (0, 1)] == [0, 0]
    aside = {r["doc"] for r in spark.read.parquet(f"{work}/aside").collect()}
    assert aside == {text for text, (_, _, want) in zip(texts, cases) if want is lost}
    read = sorted(map(tuple, target.read(spark).collect()))
    assert read == sorted(tuple(r)[:-1] for r in out.values())
    assert all(list(json.loads(r["doc"])) == FEED_COLUMNS for r in target.docs(spark).collect())
    again = upgrade_documents(spark, target.docs(spark), target, f"{work}/second").collect()
    assert sorted(tuple(r)[:-1] for r in again) == read and not any(r["n_lost"] for r in again)


def test_export_finds_ids_in_every_table(spark, sf01):
    con = duck(sf01)
    got = sorted(map(tuple, jobs.customer_data_export(spark, sf01).collect()))
    assert got and got == sorted(con.sql(CUSTOMER_DATA_EXPORT_SQL).fetchall())


def test_records_of_customers_are_found_without_moving_the_tables(spark, sf01):
    tables = [jobs.read_table(spark, sf01, t) for t in ("trade_lines", "feed_text", "reject_log", "trade_docs")]
    plan = customer_records(spark, [3, 17], *tables)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_export_of_odd_lines(spark):
    texts = ["1, 3 ,x", '1,"3",x', "1;3;x", "1;3,3", "1,33", "3,4", "3", "", None, "1,03", '1," 17\t"\r', "1;x;3", "1,3.0"]
    feed = spark.createDataFrame([("f", t) for t in texts], "file_name string, line string")
    docs = spark.createDataFrame([("d1", '{"CustomerId": " 3 "}'), ("d2", '{"CustomerId": [3]}'), ("d3", None)],
                                 "doc_id string, doc string")
    lines = spark.createDataFrame([("b", "f", AT, None, 17, "", None, 1, 2, "x", 3, 4, 5)], LINES)
    path = fresh_dir(spark, "export-test") + "/out"
    found = export_customers(spark, [17, 3, 3, 99], path, lines, feed, feed.limit(0), docs).collect()
    assert sorted(map(tuple, found)) == sorted(
        [(3, "feed_text", "f", t) for t in ("1, 3 ,x", '1,"3",x', "1;3;x", "1;3,3")]
        + [(17, "feed_text", "f", '1," 17\t"\r'), (3, "trade_docs", "d1", '{"CustomerId": " 3 "}'),
           (17, "trade_lines", "f", ",17,,,1,2,x,3,4,5")])
    assert spark.read.parquet(f"{path}/customer_id=17").count() == 2


def test_cross_rates_fit_all_pairs(spark, sf01):
    con = duck(sf01)
    pairs = con.sql(f"""WITH t AS (
        SELECT {STAGED_DAY} AS day, {code_sql('from_currency')} AS sold, {code_sql('to_currency')} AS bought,
            to_currency_amount::DOUBLE / from_currency_amount AS rate
        FROM (SELECT DISTINCT * FROM trade_lines) WHERE from_currency_amount > 0 AND to_currency_amount > 0)
        SELECT day, sold, bought, count(*), quantile_disc(rate, 0.5) FROM t
        WHERE day IS NOT NULL AND sold <> bought GROUP BY day, sold, bought""").fetchall()
    days = defaultdict(list)
    for day, *pair in pairs:
        days[day].append(pair)
    want = {}
    for day, own in days.items():
        linked = {"USD"} & {c for p in own for c in p[:2]}
        while more := {c for p in own if linked & set(p[:2]) for c in p[:2]} - linked:
            linked |= more
        own, codes = [p for p in own if p[0] in linked], sorted(linked - {"USD"})
        design = np.array([[(c == p[0]) - (c == p[1]) for c in codes] for p in own], float).reshape(len(own), len(codes))
        weight = np.sqrt([p[2] for p in own])
        logs = np.linalg.lstsq(design * weight[:, None], np.log([p[3] for p in own]) * weight, rcond=None)[0] if own else []
        for code, log in [*zip(codes, logs), *[("USD", 0.0)] * bool(linked)]:
            want[day, code] = (np.exp(log), sum(p[2] for p in own if code in p[:2]))
    got = {(r["trade_day"], r["code"]): (r["usd_price"], r["n_trades"]) for r in jobs.daily_cross_rates(spark, sf01).collect()}
    assert got.keys() == want.keys() and len(got) > 100
    for key, (price, trades) in want.items():
        assert got[key][1] == trades and got[key][0] == pytest.approx(price, rel=1e-9)


def test_cross_rates_leave_out_unlinked_codes(spark):
    trade = lambda sold, bought, a, b, day=1, who=None: ("b", "f", AT, 1, who, sold, bought, a, b, "", 2026, 3, day)
    rows = [trade("USD", "eur", 10, 5), trade("EUR", " GBP", 10, 20), trade("JPY", "CHF", 1, 1), trade("USD", "usd", 3, 4),
            trade("EUR", "GBP", 10, 20, 2), trade("USD", "EUR", 0, 1, 3), trade("USD", None, 1, 1, 3)]
    found = daily_cross_rates(spark.createDataFrame(rows * 2, LINES)).collect()
    assert {(r["trade_day"].day, r["code"]): (round(r["usd_price"], 9), r["n_trades"]) for r in found} == {
        (1, "USD"): (1.0, 1), (1, "EUR"): (2.0, 2), (1, "GBP"): (1.0, 1)}
    assert daily_cross_rates(spark.createDataFrame([], LINES)).count() == 0

"""Column functions: code and date cleaning, feed-line parsing, JSON documents."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from zoneflow.functions.codes import currency_code, parts_date, trading_date_text
from zoneflow.functions.documents import canonical_json, declared_fields, json_kind, strict_json_value


def test_currency_code(spark):
    vals = ["USD", " usd ", "\tEur\r\n", "", None, "US DOLLAR", "ＵＳＤ", "ЕUR", "us", "GBPX"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(currency_code("v")).collect()]
    assert got == ["USD", "USD", "EUR", None, None, None, None, None, None, None]


def test_parts_date(spark):
    rows = [(2026, 2, 28), (2026, 2, 29), (2024, 2, 29), (2026, 13, 1), (2026, 4, 31), (None, 1, 1), (0, 1, 1)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = [str(r[0]) if r[0] else None for r in df.select(parts_date("y", "m", "d")).collect()]
    assert got == ["2026-02-28", None, "2024-02-29", None, None, None, None]


def test_trading_date_text(spark):
    vals = [" 2026-03-15 ", "03/15/2026", "20260315", "2026-02-30", "TBD", "2026-3-15", None, "15/03/2026"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [str(r[0]) if r[0] else None for r in df.select(trading_date_text("v")).collect()]
    assert got == ["2026-03-15", "2026-03-15", "2026-03-15", None, None, None, None, None]


# Made-up feed lines with deliberate defects, one per case.
LINES = [
    "1,11,USD,EUR,100,92,2024-05-12,2024,05,12",
    "2,10,USD,EUR,100,92,2024-05-12,2024,5,12",
    "4,12,USD,EUR,100.50,92,2024-05-12,2024,5,12",
    "5,13,USD,EUR,2147483648,92,2024-05-12,2024,5,12",
    "6,,USD,,100,92,2024-05-12,2024,5,12",
    "7,14,USD",
    "8,15,USD,EUR,100,92,2024-05-12,2024,5,12,extra",
    "9, 16,USD,EUR,100,92,2024-05-12,2024,5,12",
    "",
    '10,17,"U,SD","",-5,+6,not-a-date,2024,13,40',
    "SeqNo,CustomerId,FromCurrency,ToCurrency,FromCurrencyAmount,ToCurrencyAmount,Trading_Date,A,B,C",
    "11,18,USD,EUR,1,2,2024-05-12,2024,5,12\r",
    "12;18;USD;EUR;1;2;2024-05-12;2024;5;12",
]


# Made-up raw documents in the shapes different loader versions left.
DOCS = [
    '{"SeqNo": 1, "CustomerId": 12, "FromCurrency": "USD", "Trading_Date": "2026-03-15"}',
    '{"SeqNo": "83", "CustomerId": 2147483648, "FromCurrency": 20260315, "ToCurrency": {"a": [1, 2]}}',
    '{"Trading_Date": null, "SourceFile": "x.csv", "Trading_Date_YYYY": 1.0, "seqno": 5}',
]


def test_declared_reading(spark):
    df = spark.createDataFrame([(d,) for d in DOCS], "doc string")
    rows = df.select(declared_fields("doc").alias("f")).select("f.*").collect()
    assert rows[0]["SeqNo"] == 1 and rows[0]["CustomerId"] == 12 and rows[0]["Trading_Date"] == "2026-03-15"
    assert rows[1]["SeqNo"] is None and rows[1]["CustomerId"] is None
    assert rows[1]["FromCurrency"] == "20260315" and json.loads(rows[1]["ToCurrency"]) == {"a": [1, 2]}
    assert rows[2]["SeqNo"] is None and rows[2]["Trading_Date"] is None and rows[2]["Trading_Date_YYYY"] is None


def test_strict_json_value_and_kind(spark):
    vals = ["USD", '"x"', "20260315", "12 abc", "  [1, 2] ", "null", "", "1.5", "true", "{k: 1}", '{"k": 69}',
            "01234", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    v = strict_json_value(F.col("v"))
    got = [r[0] for r in df.select(json_kind(v)).collect()]
    assert got == [None, "string", "number", None, "array", "null", None, "number", "boolean", None, "object",
                   None, None]


def test_canonical_json(spark):
    pairs = [('{"a": 1, "b": 2}', '{"b":2,"a":1}', True), ('{"a": 1}', '{"a": 1.0}', False),
             ('[1, 2.0]', '[1.0, 2]', False), ('{"a": [1, -2.5e3, {"b": 0}]}', '{"a":[1,-2.5e3,{"b":0}]}', True),
             ('{"a \\\\": 1, "b": "x\\"1"}', '{"b":"x\\"1", "a \\\\":1}', True), ('{"a": 01}', '{"a":01}', False),
             ('{"a": "1"}', '{"a": 1}', False), ("[" + "1, " * 50000 + "1]", "[" + "1," * 50000 + "1]", True),
             ('{"a": "\\u00e9"}', '{"a": "é"}', True)]
    df = spark.createDataFrame(pairs, "x string, y string, same boolean")
    for r in df.select((canonical_json("x") == canonical_json("y")).alias("eq"), "same").collect():
        assert r["eq"] == r["same"]


def test_currency_codes_are_ascii_letters_only(spark):
    from zoneflow.functions.codes import currency_code

    raw = [" usd\t", "u\u017fd", "USD\u2028", "US", "USDX", None]
    rows = spark.createDataFrame([(x,) for x in raw], "c string").select(currency_code("c")).collect()
    assert [r[0] for r in rows] == ["USD", None, None, None, None, None]

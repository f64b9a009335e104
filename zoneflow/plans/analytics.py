"""The analytics zone: clean, unique trades made from the raw collection.

Each refresh builds a numbered folder with three tables and marks it when all
are complete; readers take the newest marked one, so they never see half a
refresh:

* ``trades``: one row per distinct trade that this refresh found first
* ``daily_pairs``: trade count and totals per trade day and currency pair
* ``set_aside``: ids and loads of the documents that are no trade

A full refresh reads the whole collection.  An update reads the documents loaded
since the last refresh, adds the trades that are new and brings the totals up to
date; its mark names the refreshes whose trades, with its own, make up the zone.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import storage
from zoneflow.functions.codes import currency_code, parts_date
from zoneflow.functions.documents import fields_as_text
from zoneflow.sqlref import code_sql, parts_date_sql

_BUILD = re.compile(r"build-(\d{6})")
_PAIR = ["trade_day", "from_code", "to_code"]
_TOTALS = ["n_trades", "sold_total", "bought_total"]
_TRADE = ["seq_no", "customer_id", "trade_day", "from_code", "to_code", "sold", "bought"]


def _integer(text: Column, kind: str = "bigint") -> Column:
    """The integer that a field's text writes out, or null; numbers and strings of digits read alike."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint").try_cast(kind))


def typed_documents(docs: DataFrame) -> DataFrame:
    """Every document with its trade fields typed, whichever loader version wrote it, and ``is_trade``."""
    parsed = docs.select("doc_id", "load_id", fields_as_text("doc").alias("f"))
    day = parts_date(*[_integer(F.col(f"f.Trading_Date_{part}"), "int") for part in ("YYYY", "MM", "DD")])
    rows = parsed.select(
        "doc_id", "load_id", _integer(F.col("f.SeqNo")).alias("seq_no"),
        _integer(F.col("f.CustomerId")).alias("customer_id"), day.alias("trade_day"),
        currency_code(F.col("f.FromCurrency")).alias("from_code"), currency_code(F.col("f.ToCurrency")).alias("to_code"),
        _integer(F.col("f.FromCurrencyAmount")).alias("sold"), _integer(F.col("f.ToCurrencyAmount")).alias("bought"))
    whole = F.expr("customer_id is not null and trade_day is not null and from_code is not null and to_code is not null")
    return rows.withColumn("is_trade", whole & F.coalesce((F.col("sold") > 0) & (F.col("bought") > 0), F.lit(False)))


def _builds(spark: SparkSession, zone: str) -> list[str]:
    return sorted(name for name, is_dir in storage.list_dir(spark, zone) if is_dir and _BUILD.fullmatch(name))


def current_build(spark: SparkSession, zone: str) -> str | None:
    """Folder of the newest complete refresh, or None."""
    done = [b for b in _builds(spark, zone) if storage.exists(spark, f"{zone}/{b}/_COMPLETE")]
    return f"{zone}/{done[-1]}" if done else None


def _next_build(spark: SparkSession, zone: str) -> str:
    builds = _builds(spark, zone)
    return f"build-{int(_BUILD.fullmatch(builds[-1])[1]) + 1 if builds else 1:06d}"


def _complete(spark: SparkSession, zone: str, builds: list[str], until: int | None) -> None:
    """Mark the last of ``builds``: the zone now holds the trades of all of them, loaded up to ``until``."""
    storage.write_text_file(spark, f"{zone}/{builds[-1]}/_COMPLETE", json.dumps({"builds": builds, "until": until}))


def _latest_load(docs: DataFrame) -> int | None:
    """Microseconds of the last load time."""
    return docs.agg(F.max(F.unix_micros(F.col("loaded_at").cast("timestamp")))).first()[0]


def _distinct_trades(rows: DataFrame) -> DataFrame:
    return rows.where("is_trade").groupBy(*_TRADE).agg(F.min("doc_id").alias("_id")).select("_id", *_TRADE)


def _daily_pairs(trades: DataFrame) -> DataFrame:
    # Amounts may take all 64 bits, so their totals need more.
    return trades.groupBy(*_PAIR).agg(
        F.count("*").alias("n_trades"), F.sum(F.col("sold").cast("decimal(20,0)")).alias("sold_total"),
        F.sum(F.col("bought").cast("decimal(20,0)")).alias("bought_total"))


def refresh_analytics(spark: SparkSession, docs: DataFrame, zone: str) -> DataFrame:
    """Build the zone's tables from all documents of the raw collection and return the trades.

    Trades alike in all fields count once, also across loads, and carry the
    smallest of their documents' ids.
    """
    build = _next_build(spark, zone)
    path, until = f"{zone}/{build}", _latest_load(docs)
    rows = typed_documents(docs)
    _distinct_trades(rows).write.mode("errorifexists").parquet(f"{path}/trades")
    rows.where("not is_trade").select("doc_id", "load_id").write.mode("errorifexists").parquet(f"{path}/set_aside")
    trades = spark.read.parquet(f"{path}/trades")
    _daily_pairs(trades).write.mode("errorifexists").parquet(f"{path}/daily_pairs")
    _complete(spark, zone, [build], until)
    return trades


def zone_trades(spark: SparkSession, zone: str) -> DataFrame:
    """All trades of the zone, of its last full refresh and the updates since."""
    state = json.loads(storage.read_text_file(spark, f"{current_build(spark, zone)}/_COMPLETE"))
    return spark.read.parquet(*[f"{zone}/{b}/trades" for b in state["builds"]])


def update_analytics(spark: SparkSession, docs: DataFrame, zone: str) -> DataFrame:
    """Add the documents loaded since the last refresh, and return the daily totals that changed.

    Reads those documents only, and of the zone's trades the days they fall on.
    The zone then equals that of a full refresh, but that a trade keeps the id
    it got first.  Returns one row per trade day and currency pair with the
    number of trades and both totals ``before`` and ``after``.  Without new
    documents nothing is written.  Load times must ascend: run it while no load
    is under way, or documents that appear later with an earlier time are missed.
    """
    last = current_build(spark, zone)
    if last is None:
        raise ValueError(f"{zone!r} holds no complete refresh to update")
    state = json.loads(storage.read_text_file(spark, f"{last}/_COMPLETE"))
    new = docs
    if state["until"] is not None:
        new = docs.where(F.col("loaded_at") > F.timestamp_micros(F.lit(state["until"])))
    until = _latest_load(new)
    if until is None:
        return _changes(spark.read.parquet(f"{last}/daily_pairs"), spark.read.parquet(f"{last}/daily_pairs").limit(0))
    build = _next_build(spark, zone)
    path = f"{zone}/{build}"
    rows = storage.stored(typed_documents(new), "typed-documents")
    found = _distinct_trades(rows)
    first, end = rows.where("is_trade").agg(F.min("trade_day"), F.max("trade_day")).first()
    known = zone_trades(spark, zone).where(F.col("trade_day").between(first, end)).select(
        *[F.col(c).alias(f"known_{c}") for c in _TRADE])
    alike = [F.col(c).eqNullSafe(F.col(f"known_{c}")) if c == "seq_no" else F.col(c) == F.col(f"known_{c}") for c in _TRADE]
    found.join(known, alike, "left_anti").write.mode("errorifexists").parquet(f"{path}/trades")
    rows.where("not is_trade").select("doc_id", "load_id").write.mode("errorifexists").parquet(f"{path}/set_aside")
    before = spark.read.parquet(f"{last}/daily_pairs")
    added = storage.stored(_daily_pairs(spark.read.parquet(f"{path}/trades")), "added-totals")
    totals = [F.sum(c).cast(before.schema[c].dataType).alias(c) for c in _TOTALS]
    before.unionByName(added).groupBy(*_PAIR).agg(*totals).write.mode("errorifexists").parquet(f"{path}/daily_pairs")
    _complete(spark, zone, [*state["builds"], build], until)
    return _changes(before, added)


def _changes(before: DataFrame, added: DataFrame) -> DataFrame:
    """Totals of the pairs that trades were added to, before and after."""
    old = before.select(*_PAIR, *[F.col(c).alias(f"old_{c}") for c in _TOTALS])
    columns = []
    for c, name, kind in zip(_TOTALS, ("n", "sold", "bought"), ("bigint", "decimal(38,0)", "decimal(38,0)")):
        was = F.coalesce(F.col(f"old_{c}"), F.lit(0)).cast(kind)
        columns += [was.alias(f"{name}_before"), (was + F.col(c)).cast(kind).alias(f"{name}_after")]
    return added.join(old, _PAIR, "left").select(*_PAIR, *columns)


def _integer_sql(field: str) -> str:
    text = f"json_extract_string(doc, '$.{field}')"
    return (f"(CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'VARCHAR') "
            f"AND regexp_full_match({text}, '[+-]?[0-9]+') "
            f"THEN try_cast(regexp_replace({text}, '^[+]', '') AS BIGINT) END)")


def _code_sql(field: str) -> str:
    return f"(CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN json_extract_string(doc, '$.{field}') END)"


_TYPED_SQL = f"""f AS (
    SELECT doc_id, loaded_at, {_integer_sql('SeqNo')} AS seq_no, {_integer_sql('CustomerId')} AS customer_id,
           {_integer_sql('Trading_Date_YYYY')} AS y, {_integer_sql('Trading_Date_MM')} AS m,
           {_integer_sql('Trading_Date_DD')} AS d, {_code_sql('FromCurrency')} AS f, {_code_sql('ToCurrency')} AS t,
           {_integer_sql('FromCurrencyAmount')} AS sold, {_integer_sql('ToCurrencyAmount')} AS bought
    FROM trade_docs),
typed AS (SELECT doc_id, loaded_at, seq_no, customer_id, {parts_date_sql('y', 'm', 'd')} AS trade_day,
                 {code_sql('f')} AS from_code, {code_sql('t')} AS to_code, sold, bought FROM f),
valid AS (SELECT * FROM typed
          WHERE customer_id IS NOT NULL AND trade_day IS NOT NULL AND from_code IS NOT NULL AND to_code IS NOT NULL
            AND sold > 0 AND bought > 0)"""

# Reference SQL (DuckDB) of the trades made from trade_docs.
ANALYTICS_TRADES_SQL = f"""WITH {_TYPED_SQL}
SELECT min(doc_id) AS _id, seq_no, customer_id, trade_day, from_code, to_code, sold, bought FROM valid GROUP BY ALL"""

# Totals that change when documents loaded after the middle load time join the earlier ones.
ANALYTICS_CHANGES_SQL = f"""WITH {_TYPED_SQL},
cut AS (SELECT loaded_at AS until FROM trade_docs ORDER BY loaded_at
        LIMIT 1 OFFSET (SELECT (greatest(count(*), 1) - 1) // 2 FROM trade_docs)),
trades AS (SELECT min(loaded_at) <= (SELECT until FROM cut) AS old, seq_no, customer_id, trade_day, from_code, to_code,
                  sold, bought FROM valid GROUP BY ALL)
SELECT trade_day, from_code, to_code, count(*) FILTER (WHERE old) AS n_before, count(*) AS n_after,
       coalesce(sum(sold) FILTER (WHERE old), 0) AS sold_before, sum(sold) AS sold_after,
       coalesce(sum(bought) FILTER (WHERE old), 0) AS bought_before, sum(bought) AS bought_after
FROM trades GROUP BY ALL HAVING count(*) FILTER (WHERE NOT old) > 0"""

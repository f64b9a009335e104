"""Sketches and sampling checked against exact answers on the sf0.01 tables."""

from __future__ import annotations

import math

import duckdb

from zoneflow import jobs


def test_distinct_customers_within_five_percent(spark, sf01):
    est = {r[0]: r[1] for r in jobs.approx_distinct_customers_per_day(spark, sf01).collect()}
    exact = dict(duckdb.sql(f"""
        SELECT try_strptime(printf('%04d-%02d-%02d', trading_date_yyyy, trading_date_mm, trading_date_dd), '%Y-%m-%d')::DATE d,
               count(DISTINCT customer_id) FROM '{sf01}/trade_lines.parquet'
        WHERE customer_id IS NOT NULL AND trading_date_yyyy BETWEEN 1 AND 9999 GROUP BY d HAVING d IS NOT NULL""").fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_amount_quantiles_within_rank_error(spark, sf01):
    rows = jobs.approx_amount_quantiles(spark, sf01).collect()
    amounts = {}
    for code, amt in duckdb.sql(f"""
            SELECT upper(trim(from_currency, ' ' || chr(9) || chr(13) || chr(10))) c, from_currency_amount
            FROM '{sf01}/trade_lines.parquet' WHERE from_currency_amount > 0""").fetchall():
        if code and len(code) == 3 and code.isascii() and code.isalpha() and code.isupper():
            amounts.setdefault(code, []).append(amt)
    assert {r["from_code"] for r in rows} == set(amounts)
    for r in rows:
        vals = sorted(amounts[r["from_code"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
